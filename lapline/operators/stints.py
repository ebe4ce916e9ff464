"""Tyre stints, pit-loss estimates and per-stint pace models.

All of this is windows over the series ``(race_id, driver_code)`` and over
stints ``(race_id, driver_code, stint_no)``. Both are satisfied by one hash
exchange on the series key, and the stint windows share one sort. A series is
one car's race, or that of all cars in it that share initials; in a race with a
very large field the largest series grows with the field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapline.functions import positive
from lapline.operators.keys import ORDER, SERIES, STINT, ordered, running, whole
from lapline.operators.laps import series_laps

DEFAULT_WINDOW = 5
DEFAULT_SLOW_MARGIN_S = 3.0
DEFAULT_PIT_LOSS_S = 22.0


def _median(c: str) -> Column:
    return F.percentile(F.col(c), F.lit(0.5))


def rolling_median(value: str, keys: list[str], window: int = DEFAULT_WINDOW) -> Column:
    """Median of ``value`` over the rows from ``window // 2`` before to ``(window - 1) // 2`` after.

    The frame counts rows and shrinks at the partition ends; an even count
    interpolates halfway between the middle pair. The neighbours come from
    ``lag``/``lead`` on the series order and are sorted as a small array, which
    stays inside generated code instead of re-aggregating a sliding frame.
    ``value`` must not be NULL inside the partition.
    """
    w = ordered(keys)
    before, after = window // 2, (window - 1) // 2
    neighbours = [F.lag(value, k).over(w) for k in range(before, 0, -1)]
    neighbours += [F.col(value)] + [F.lead(value, k).over(w) for k in range(1, after + 1)]
    present = F.array_sort(F.filter(F.array(*neighbours), lambda v: v.isNotNull()))
    n = F.size(present)
    low = F.element_at(present, F.floor((n + 1) / 2).cast("int"))
    high = F.element_at(present, F.floor(n / 2).cast("int") + 1)
    return low + (high - low) * F.lit(0.5)


def pit_loss_estimate(clean: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Centred rolling median of lap time per series, and the pit loss against it.

    The frame counts rows (``window // 2`` before, ``(window - 1) // 2`` after),
    shrinks at the ends and crosses stints. On pit laps ``pit_loss_est_s`` is the
    lap time minus the rolling median; elsewhere it is NULL.
    """
    return (
        series_laps(clean)
        .withColumn("rolling_med", rolling_median("lap_time_s", SERIES, window))
        .withColumn("pit_loss_est_s", F.when(F.col("is_pit"), F.col("lap_time_s") - F.col("rolling_med")))
    )


def _boundary_flags(df: DataFrame) -> DataFrame:
    """Compare each series row with the previous one (the previous surviving row)."""
    w = ordered(SERIES)
    age = F.coalesce(F.col("tireage"), F.lit(-1.0))
    return (
        df.withColumn("is_first", F.lag(F.lit(1)).over(w).isNull())
        .withColumn("compound_change", F.coalesce(F.col("compound") != F.lag("compound").over(w), F.lit(False)))
        .withColumn("age_drop", F.coalesce(age < F.lag(age).over(w), F.lit(False)))
        .withColumn("after_pit", F.coalesce(F.lag("is_pit").over(w), F.lit(False)))
    )


def stint_segments(clean: DataFrame, window: int = DEFAULT_WINDOW, keep_flags: bool = False) -> DataFrame:
    """Number each series' stints from 1 on every clean lap.

    A stint starts on the first row, when the compound differs from the
    previous row (``UNK`` included), when tyre age drops (missing age counts
    as -1; equal age is no boundary), or after a pit lap. ``n_stints`` (the
    series' stint count) rides along for the model step.
    """
    flagged = _boundary_flags(pit_loss_estimate(clean, window))
    new_stint = (
        F.col("is_first") | F.col("compound_change") | F.col("age_drop") | F.col("after_pit")
    ).cast("long")
    out = (
        flagged.withColumn("stint_no", F.sum(new_stint).over(running(SERIES)))
        .withColumn("seq", F.row_number().over(ordered(SERIES)).cast("long"))
        .withColumn("n_stints", F.max("stint_no").over(whole(SERIES)))
    )
    if not keep_flags:
        out = out.drop("is_first", "compound_change", "age_drop", "after_pit")
    return out


def stint_boundary_reasons(segments: DataFrame) -> DataFrame:
    """For each stint, which rule opened it (from ``stint_segments(keep_flags=True)``).

    Exactly one row of each stint raised the stint counter, so the opening
    rows are a filter, not a grouping; this stays exact when the opening lap
    arrives twice, since only the first copy raised the counter.
    """
    opened = F.col("is_first") | F.col("compound_change") | F.col("age_drop") | F.col("after_pit")
    return segments.filter(opened).select(
        *STINT, F.col("lap").alias("start_lap"), "is_first", "compound_change", "age_drop", "after_pit"
    )


def stint_fit_sample(segments: DataFrame, slow_margin_s: float = DEFAULT_SLOW_MARGIN_S) -> DataFrame:
    """Mark the laps that feed each stint's pace fit and number them 1..n.

    The stint median is taken over all its rows, pit laps included. Kept rows
    are non-pit laps strictly faster than median + margin; when none survive,
    every row of the stint is kept. ``idx`` numbers kept rows in series order
    and is NULL on the others. ``i`` numbers every row of the stint.
    """
    all_rows = whole(STINT)
    keep = (~F.col("is_pit")) & (F.col("lap_time_s") < F.col("_stint_med") + F.lit(slow_margin_s))
    fit = F.col("_keep") | (F.col("_n_keep") == 0)
    return (
        segments.withColumn("_stint_med", _median("lap_time_s").over(all_rows))
        .withColumn("_keep", keep)
        .withColumn("_n_keep", F.sum(F.col("_keep").cast("long")).over(all_rows))
        .withColumn("in_fit", fit)
        .withColumn("idx", F.when(F.col("in_fit"), F.sum(F.col("in_fit").cast("long")).over(running(STINT))))
        .withColumn("i", F.row_number().over(ordered(STINT)).cast("long"))
        .drop("_stint_med", "_keep", "_n_keep")
    )


def _fit_columns(n: Column, slope: Column, intercept: Column, single_y: Column) -> list[Column]:
    """Least-squares line with the one-point fall-back (pace = that lap, slope 0)."""
    return [
        n.alias("n_points"),
        F.when(n >= 2, intercept).otherwise(single_y).alias("base_pace"),
        F.when(n >= 2, slope).otherwise(F.lit(0.0)).alias("deg_rate"),
    ]


def _fit_aggregates() -> list[Column]:
    y = F.when(F.col("in_fit"), F.col("lap_time_s"))
    x = F.col("idx").cast("double")
    return _fit_columns(
        F.count(y),
        F.regr_slope(y, x),
        F.regr_intercept(y, x),
        F.max(y),
    )


def _pit_loss(last_stop: Column, is_last_stint: Column, default_pit_loss_s: float) -> Column:
    """NULL on a series' last stint; else the stop duration when above 0; else the default."""
    return (
        F.when(is_last_stint, F.lit(None).cast("double"))
        .when(positive(last_stop), last_stop)
        .otherwise(F.lit(default_pit_loss_s))
    )


def stint_rollup(samples: DataFrame, default_pit_loss_s: float = DEFAULT_PIT_LOSS_S,
                 further: dict[str, Column] | None = None) -> DataFrame:
    """One row per stint with summary, stop facts of its last row, fit and pit loss.

    ``further`` names more aggregates over a stint's rows.

    ``samples`` is the output of :func:`stint_fit_sample`. The grouping keys
    contain the series key, so the aggregation reuses the series exchange.
    The last row is taken with ``max_by`` in series order, so a repeated last
    lap still gives one row per stint.
    """
    last = F.max_by(
        F.struct("pitstopduration", "pit_loss_est_s", "nextcompound"),
        F.struct(*ORDER),
    )
    agg = samples.groupBy(*STINT).agg(
        F.first("season").alias("season"),
        F.first("location").alias("location"),
        F.first("compound").alias("compound"),
        F.min("lap").alias("start_lap"),
        F.max("lap").alias("end_lap"),
        F.count(F.lit(1)).alias("total_laps"),
        F.avg("lap_time_s").alias("avg_lap_s"),
        F.sum("lap_time_s").alias("real_s"),
        F.max("n_stints").alias("n_stints"),
        last.alias("_last"),
        *_fit_aggregates(),
        *(column.alias(name) for name, column in (further or {}).items()),
    )
    return agg.select(
        "race_id", "season", "location", "driver_code", "stint_no", "compound",
        "start_lap", "end_lap", "total_laps", "avg_lap_s", "real_s",
        F.col("end_lap").alias("pit_lap"),
        F.col("_last.pitstopduration").alias("pitstopduration"),
        F.col("_last.pit_loss_est_s").alias("pit_loss_est_s"),
        F.col("_last.nextcompound").alias("nextcompound"),
        "n_points", "base_pace", "deg_rate",
        _pit_loss(F.col("_last.pitstopduration"), F.col("stint_no") == F.col("n_stints"),
                  default_pit_loss_s).alias("pit_loss"),
        "n_stints", *(further or {}),
    )


def stints(clean: DataFrame, window: int = DEFAULT_WINDOW, slow_margin_s: float = DEFAULT_SLOW_MARGIN_S,
           default_pit_loss_s: float = DEFAULT_PIT_LOSS_S) -> DataFrame:
    """Clean laps to the per-stint rollup in one chain."""
    return stint_rollup(stint_fit_sample(stint_segments(clean, window), slow_margin_s), default_pit_loss_s)


SUMMARY_COLUMNS = [
    "race_id", "season", "location", "driver_code", "stint_no", "compound",
    "start_lap", "end_lap", "total_laps", "avg_lap_s",
]
TABLE_COLUMNS = SUMMARY_COLUMNS + ["pit_lap", "pitstopduration", "pit_loss_est_s", "nextcompound"]
MODEL_COLUMNS = ["race_id", "driver_code", "stint_no", "total_laps", "base_pace", "deg_rate", "pit_loss"]
FIT_COLUMNS = ["race_id", "driver_code", "stint_no", "n_points", "base_pace", "deg_rate"]


def stint_summary(rollup: DataFrame) -> DataFrame:
    return rollup.select(*SUMMARY_COLUMNS)


def stint_table(rollup: DataFrame) -> DataFrame:
    return rollup.select(*TABLE_COLUMNS)


def stint_models(rollup: DataFrame) -> DataFrame:
    return rollup.select(*MODEL_COLUMNS)


def stint_pace_fit(rollup: DataFrame) -> DataFrame:
    return rollup.select(*FIT_COLUMNS)


def stint_laps(rollup: DataFrame, clean: DataFrame) -> DataFrame:
    """Range lookup: each stint with the clean laps of its series inside its lap range.

    A stint is first spread over the lap numbers of its series that its range
    holds, and then meets the laps on equal numbers. So no lap is tried against
    a stint elsewhere in the race, and a series that many cars share is split
    over tasks by lap. The rows themselves still grow with the square of the
    cars that share initials, as their stints overlap.
    """
    laps = series_laps(clean).select(*SERIES, "lap", "position", "lap_time_s", "is_pit")
    numbers = laps.groupBy(*SERIES).agg(F.collect_set("lap").alias("_laps"))
    inside = F.filter("_laps", lambda lap: lap.between(F.col("start_lap"), F.col("end_lap")))
    covered = rollup.select(*STINT, "start_lap", "end_lap").join(numbers, SERIES).select(*STINT, F.explode(inside).alias("lap"))
    return laps.join(covered, [*SERIES, "lap"]).select(*STINT, "lap", "position", "lap_time_s", "is_pit")


def stint_fit_residuals(samples: DataFrame) -> DataFrame:
    """Residual spread of each stint's straight line over its own fit sample.

    The line is fitted with window aggregates over the stint, so residuals are
    computed in the same pass without joining the fit back.
    """
    all_rows = whole(STINT)
    y = F.when(F.col("in_fit"), F.col("lap_time_s"))
    x = F.col("idx").cast("double")
    fitted = samples.select(
        *STINT, "in_fit", "idx", "lap_time_s",
        *[c.over(all_rows).alias(name) for c, name in (
            (F.count(y), "_n"), (F.regr_slope(y, x), "_slope"),
            (F.regr_intercept(y, x), "_icpt"), (F.max(y), "_y1"))],
    ).filter(F.col("in_fit"))
    base = F.when(F.col("_n") >= 2, F.col("_icpt")).otherwise(F.col("_y1"))
    deg = F.when(F.col("_n") >= 2, F.col("_slope")).otherwise(F.lit(0.0))
    resid = F.col("lap_time_s") - (base + deg * F.col("idx"))
    return fitted.withColumn("_r", resid).groupBy(*STINT).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rmse"),
        F.max(F.abs("_r")).alias("max_abs"),
    )


__all__ = [
    "DEFAULT_PIT_LOSS_S", "DEFAULT_SLOW_MARGIN_S", "DEFAULT_WINDOW", "FIT_COLUMNS", "MODEL_COLUMNS",
    "SUMMARY_COLUMNS", "TABLE_COLUMNS", "pit_loss_estimate", "rolling_median", "stint_boundary_reasons",
    "stint_fit_residuals", "stint_fit_sample", "stint_laps", "stint_models", "stint_pace_fit", "stint_rollup",
    "stint_segments", "stint_summary", "stint_table", "stints",
]
