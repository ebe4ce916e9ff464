"""The fit-and-validate run: clean, estimate pit losses, cut stints, fit, predict, compare.

The lap-level chain (series windows, stint windows) runs once on one hash
exchange of the series key and is kept (memory, spilling to disk) while the
lap-by-lap comparison is written and the per-stint table is built; the
per-stint table is checkpointed to the shared checkpoint folder, and the stint
table, the model table and the totals are written from that checkpoint. The
laps are read once; a lost executor recomputes lost blocks from lineage, and
nothing after the per-stint checkpoint depends on the raw scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lapline.operators import laps as L
from lapline.operators import scoring as C
from lapline.operators import stints as S
from lapline.plans.exploration import EmptySelectionError, pick_one_race
from lapline.session import checkpoint_root, work_dir
from lapline.sinks.exports import write_by_season
from lapline.sources.tables import TimingTables


def backtest_all(spark: SparkSession, root: str, out: str, index_origin: int = 0) -> DataFrame:
    """Backtest every race and driver; store stint table, models and lap pairs; return totals.

    Writes ``stint_table``, ``stint_models``, ``actual_vs_predicted`` and
    ``backtest_totals`` under ``out``.
    """
    checkpoint_root(spark)
    t = TimingTables(spark, root)
    samples = S.stint_fit_sample(S.stint_segments(L.clean_laps(t.laps, t.drivers, t.races)))
    samples = samples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        C.actual_vs_predicted(samples, index_origin=index_origin).write.parquet(
            f"{out}/actual_vs_predicted")
        rollup = S.stint_rollup(samples).checkpoint()
    finally:
        samples.unpersist()
    S.stint_table(rollup).write.parquet(f"{out}/stint_table")
    S.stint_models(rollup).write.parquet(f"{out}/stint_models")
    C.backtest_totals(rollup, index_origin).write.parquet(f"{out}/backtest_totals")
    return spark.read.parquet(f"{out}/backtest_totals")


def model_backtest_run(spark: SparkSession, root: str) -> DataFrame:
    return backtest_all(spark, root, work_dir(spark, "model_backtest_run"))


def backtest_one_driver(spark: SparkSession, root: str, season: int = 2018, pattern: str | None = "%YasMarina%",
                        code: str = "BOT") -> DataFrame:
    """Backtest one driver code in the race chosen by season and location pattern.

    Stints are cut for every driver of that race (the race filter reaches the
    scan), and only ``code`` is returned. An unknown season, a race without
    clean laps or a driver without clean laps in it raises
    :class:`EmptySelectionError`.
    """
    t = TimingTables(spark, root)
    race_id, matched = pick_one_race(t.races, season, pattern)
    clean = L.clean_laps(t.laps.filter(F.col("race_id") == race_id), t.drivers, t.races)
    if clean.limit(1).count() == 0:
        raise EmptySelectionError(f"race {race_id} has no clean laps")
    totals = C.backtest_totals(S.stints(clean)).filter(F.col("driver_code") == code)
    result = totals.select(
        "race_id", F.lit(matched).alias("matched"), "driver_code", "real_s", "predicted_s", "diff_s", "pct"
    ).checkpoint()
    if result.limit(1).count() == 0:
        raise EmptySelectionError(f"driver {code!r} has no clean laps in race {race_id}")
    return result


def store_stint_models(spark: SparkSession, root: str, path: str, seasons: Iterable[int] | None = None) -> None:
    """Compute stint models (with their season) and store them split by season.

    With ``seasons``, only those seasons' laps are read (the filter reaches the
    race scan and, through the join, the laps) and only those stored seasons
    are replaced.
    """
    t = TimingTables(spark, root)
    races = t.races if seasons is None else t.races.filter(F.col("season").isin(list(seasons)))
    rollup = S.stints(L.clean_laps(t.laps, t.drivers, races))
    models = rollup.select("season", *S.MODEL_COLUMNS)
    write_by_season(models, path, seasons)


def stint_model_store(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store all seasons' models split by season and return the stored table read back."""
    path = path or work_dir(spark, "stint_model_store")
    store_stint_models(spark, root, path)
    return spark.read.parquet(path).select(F.col("season").cast("long"), *S.MODEL_COLUMNS)


__all__ = [
    "EmptySelectionError", "backtest_all", "backtest_one_driver", "model_backtest_run", "stint_model_store",
    "store_stint_models",
]
