"""Batch jobs over a folder of timing tables.

Each job takes a session and the folder holding the tables, reads what it
needs with the declared schemas, and returns one DataFrame with a fixed
column list. Little runs before the result is consumed: the joins count the
races and drivers first, and the ratings are worked out step by step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapline.operators import duels as D
from lapline.operators import laps as L
from lapline.operators import pace as P
from lapline.operators import races as R
from lapline.operators import reports as X
from lapline.operators import scoring as C
from lapline.operators import stints as S
from lapline.operators import strategy as T
from lapline.operators.ratings import driver_pace_ratings as _ratings
from lapline.operators.repair import repaired_lap_times
from lapline.operators.wear import tyre_wear, wear_samples
from lapline.sources.tables import TimingTables, timing_scan as _scan


def _clean(t: TimingTables) -> DataFrame:
    return L.clean_laps(t.laps, t.drivers, t.races)


def _samples(t: TimingTables) -> DataFrame:
    return S.stint_fit_sample(S.stint_segments(_clean(t)))


def _rollup(t: TimingTables) -> DataFrame:
    return S.stint_rollup(_samples(t))


def timing_scan(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root)


def laps_with_meta(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return L.laps_with_meta(t.laps, t.drivers, t.races)


def laps_with_grid(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return L.laps_with_grid(t.laps, t.drivers, t.races, t.starterfields).select(
        "race_id", "driver_id", "driver_code", "lap", "position", "laptime",
        "gridposition", "resultposition", "team", "status",
    )


def clean_laps(spark: SparkSession, root: str) -> DataFrame:
    return _clean(TimingTables(spark, root)).select(*L.CLEAN_COLUMNS)


def lap_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return L.lap_quarantine(t.laps, t.drivers, t.races)


def season_list(spark: SparkSession, root: str) -> DataFrame:
    return R.season_list(TimingTables(spark, root).races)


def season_races(spark: SparkSession, root: str, season: int = 2019) -> DataFrame:
    return R.season_races(TimingTables(spark, root).races, season)


def race_pick(spark: SparkSession, root: str, pattern: str | None = "%Marina%") -> DataFrame:
    return R.race_pick(TimingTables(spark, root).races, pattern)


def caution_phases(spark: SparkSession, root: str) -> DataFrame:
    return R.caution_phases(TimingTables(spark, root).fcyphases)


def caution_phase_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.caution_phase_summary(TimingTables(spark, root).fcyphases)


def race_tag_collisions(spark: SparkSession, root: str) -> DataFrame:
    return R.race_tag_collisions(TimingTables(spark, root).races)


def driver_laps(spark: SparkSession, root: str, codes: Sequence[str] = ("BOT", "HAR", "DOR")) -> DataFrame:
    return L.driver_laps(_clean(TimingTables(spark, root)), codes).select(
        "race_id", "driver_code", "lap", "position", "lap_time_s", "compound", "tireage", "is_pit"
    )


def lap_preview(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    return L.lap_preview(_clean(TimingTables(spark, root)), n).select(
        "race_id", "row_no", "driver_code", "lap", "lap_time_s", "compound", "tireage", "is_pit"
    )


def driver_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.driver_totals(_clean(TimingTables(spark, root)))


def unkeyed_laps(spark: SparkSession, root: str) -> DataFrame:
    return L.unkeyed_laps(_clean(TimingTables(spark, root)))


def driver_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    return L.driver_code_collisions(_clean(TimingTables(spark, root)))


def duplicate_lap_keys(spark: SparkSession, root: str) -> DataFrame:
    return L.duplicate_lap_keys(TimingTables(spark, root).laps)


def lap_count_check(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return L.lap_count_check(t.laps, t.starterfields)


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    return L.fastest_lap_per_race(_clean(TimingTables(spark, root)))


def fastest_drivers(spark: SparkSession, root: str, k: int = P.DEFAULT_K) -> DataFrame:
    return P.fastest_drivers(_clean(TimingTables(spark, root)), k)


def fastest_driver_traces(spark: SparkSession, root: str, k: int = P.DEFAULT_K) -> DataFrame:
    clean = _clean(TimingTables(spark, root))
    return P.fastest_driver_traces(clean, P.fastest_drivers(clean, k))


def _trace(t: TimingTables) -> DataFrame:
    return P.driver_trace(_clean(t), t.fcyphases, P.race_lap_range(t.laps, "lapno"))


def driver_trace(spark: SparkSession, root: str) -> DataFrame:
    return _trace(TimingTables(spark, root))


def caution_lap_share(spark: SparkSession, root: str) -> DataFrame:
    return P.caution_lap_share(_trace(TimingTables(spark, root)))


def lap_time_distribution(spark: SparkSession, root: str, skip_laps: int = P.DEFAULT_SKIP_LAPS) -> DataFrame:
    return P.lap_time_distribution(_clean(TimingTables(spark, root)), skip_laps)


def lap_time_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return P.lap_time_quartiles_approx(_clean(TimingTables(spark, root)))


def race_median_lap_approx(spark: SparkSession, root: str) -> DataFrame:
    return P.race_median_lap_approx(_clean(TimingTables(spark, root)))


def grid_vs_pace(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return P.grid_vs_pace(_clean(t), t.starterfields)


def team_race_pace(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return P.team_race_pace(_clean(t), t.starterfields).select(
        "race_id", "team", "n_drivers", "n_laps", "mean_lap_s"
    )


def compound_lap_share(spark: SparkSession, root: str) -> DataFrame:
    return P.compound_lap_share(_clean(TimingTables(spark, root)))


def pit_loss_estimate(spark: SparkSession, root: str, window: int = S.DEFAULT_WINDOW) -> DataFrame:
    return S.pit_loss_estimate(_clean(TimingTables(spark, root)), window).select(
        "race_id", "driver_code", "lap", "position", "lap_time_s", "is_pit", "rolling_med", "pit_loss_est_s"
    )


def stint_segments(spark: SparkSession, root: str) -> DataFrame:
    return S.stint_segments(_clean(TimingTables(spark, root))).select(
        "race_id", "driver_code", "lap", "position", "lap_time_s", "compound", "tireage", "is_pit", "stint_no"
    )


def stint_boundary_reasons(spark: SparkSession, root: str) -> DataFrame:
    return S.stint_boundary_reasons(S.stint_segments(_clean(TimingTables(spark, root)), keep_flags=True))


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.stint_summary(_rollup(TimingTables(spark, root)))


def stint_table(spark: SparkSession, root: str) -> DataFrame:
    return S.stint_table(_rollup(TimingTables(spark, root)))


def stint_laps(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    clean = _clean(t)
    return S.stint_laps(S.stint_rollup(S.stint_fit_sample(S.stint_segments(clean))), clean)


def stint_fit_sample(spark: SparkSession, root: str) -> DataFrame:
    return _samples(TimingTables(spark, root)).filter(F.col("in_fit")).select(
        "race_id", "driver_code", "stint_no", "idx", "lap", "lap_time_s"
    )


def stint_pace_fit(spark: SparkSession, root: str) -> DataFrame:
    return S.stint_pace_fit(_rollup(TimingTables(spark, root)))


def stint_fit_residuals(spark: SparkSession, root: str) -> DataFrame:
    return S.stint_fit_residuals(_samples(TimingTables(spark, root)))


def stint_models(spark: SparkSession, root: str) -> DataFrame:
    return S.stint_models(_rollup(TimingTables(spark, root)))


def predicted_laps(spark: SparkSession, root: str, index_origin: int = 0) -> DataFrame:
    return C.predicted_laps(S.stint_models(_rollup(TimingTables(spark, root))), index_origin)


def predicted_race_time(spark: SparkSession, root: str) -> DataFrame:
    return C.predicted_race_time(C.predicted_laps(S.stint_models(_rollup(TimingTables(spark, root)))))


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    return C.actual_vs_predicted(_samples(TimingTables(spark, root)))


def backtest_totals(spark: SparkSession, root: str) -> DataFrame:
    return C.backtest_totals(_rollup(TimingTables(spark, root)))


def backtest_totals_fitted_line(spark: SparkSession, root: str) -> DataFrame:
    return C.backtest_totals(_rollup(TimingTables(spark, root)), index_origin=1)


def stint_backtest(spark: SparkSession, root: str) -> DataFrame:
    return C.stint_backtest(_rollup(TimingTables(spark, root)))


def pit_loss_what_if(spark: SparkSession, root: str, loss_s: float = 22.0) -> DataFrame:
    return C.pit_loss_what_if(_rollup(TimingTables(spark, root)), loss_s)


def pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return X.pit_stops(S.stint_segments(_clean(TimingTables(spark, root))))


def driver_race_summary(spark: SparkSession, root: str) -> DataFrame:
    return X.driver_race_summary(S.stint_segments(_clean(TimingTables(spark, root))))


def stop_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return X.stop_count_distribution(X.driver_race_summary(S.stint_segments(_clean(t))), t.races)


def deg_rate_by_compound(spark: SparkSession, root: str) -> DataFrame:
    return X.deg_rate_by_compound(_rollup(TimingTables(spark, root)))


def pit_loss_by_location(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return X.pit_loss_by_location(X.pit_stops(S.stint_segments(_clean(t))), t.races)


def backtest_accuracy_by_race(spark: SparkSession, root: str) -> DataFrame:
    return X.backtest_accuracy_by_race(C.backtest_totals(_rollup(TimingTables(spark, root))))


def season_backtest_accuracy(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return X.season_backtest_accuracy(C.backtest_totals(_rollup(t)), t.races)


def stint_length_by_compound(spark: SparkSession, root: str) -> DataFrame:
    return X.stint_length_by_compound(_rollup(TimingTables(spark, root)))


def qualifying_vs_race_pace(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return X.qualifying_vs_race_pace(_clean(t), t.qualifyings)


def retirement_rates(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return X.retirement_rates(t.retirements, t.starterfields, t.races)


def unseen_driver_backtest(spark: SparkSession, root: str) -> DataFrame:
    return C.unseen_driver_backtest(_samples(TimingTables(spark, root)))


def race_strategy_search(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return T.search_strategies(T.pace_lines(_samples(t)), t.races)


def strategy_review(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return T.review_strategies(_clean(t), T.pace_lines(_samples(t)))


def driver_pace_ratings(spark: SparkSession, root: str) -> DataFrame:
    return _ratings(_clean(TimingTables(spark, root)))


def lap_time_repair(spark: SparkSession, root: str) -> DataFrame:
    return repaired_lap_times(TimingTables(spark, root).laps)


def undercut_duels(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return D.undercut_duels(_clean(t), L.lap_tasks(t.laps))


def pit_rejoin_places(spark: SparkSession, root: str, loss_s: float = S.DEFAULT_PIT_LOSS_S) -> DataFrame:
    return D.pit_rejoin_places(TimingTables(spark, root).laps, loss_s)


def teammate_duels(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return D.teammate_duels(_clean(t), t.races, t.starterfields, t.qualifyings)


def track_passes(spark: SparkSession, root: str) -> DataFrame:
    return D.track_passes(TimingTables(spark, root).laps)


def tyre_wear_model(spark: SparkSession, root: str) -> DataFrame:
    return tyre_wear(wear_samples(_clean(TimingTables(spark, root))))
