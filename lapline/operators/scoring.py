"""Scoring stint models against the real lap times.

A model row ``(total_laps, base_pace, deg_rate, pit_loss)`` predicts lap
``i = 1..total_laps`` at ``base_pace + deg_rate * (i - 1 + index_origin)``, with
a positive ``pit_loss`` added to its last lap. ``index_origin = 0`` keeps
the single-race tool's reading, in which every predicted lap sits one
``deg_rate`` below the fitted line; ``1`` predicts on the line itself.

Totals use the closed form of that arithmetic series, so scoring a whole
season needs no row expansion; :func:`predicted_laps` expands rows only where
lap-by-lap output is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapline.functions import positive
from lapline.operators.keys import ORDER, SERIES, STINT
from lapline.operators.stints import stint_rollup


def _zero() -> Column:
    return F.lit(0.0)


def _pit_add(pit_loss: Column) -> Column:
    return F.when(positive(pit_loss), pit_loss).otherwise(_zero())


def lap_prediction(i: Column, base_pace: Column, deg_rate: Column, pit_loss: Column, total_laps: Column,
                   index_origin: int = 0) -> Column:
    """Predicted time of lap ``i`` of a stint."""
    lap = base_pace + deg_rate * (i - F.lit(1 - index_origin)).cast("double")
    return lap + F.when(i == total_laps, _pit_add(pit_loss)).otherwise(_zero())


def stint_prediction_total(base_pace: Column, deg_rate: Column, pit_loss: Column, total_laps: Column,
                           index_origin: int = 0) -> Column:
    """Sum of a stint's predicted laps; 0.0 when ``total_laps <= 0``."""
    n = total_laps.cast("double")
    offsets = n * (n - F.lit(1.0)) / F.lit(2.0) + n * F.lit(float(index_origin))
    total = n * base_pace + deg_rate * offsets + _pit_add(pit_loss)
    return F.when(total_laps > 0, total).otherwise(_zero())


def predicted_laps(models: DataFrame, index_origin: int = 0) -> DataFrame:
    """Expand every model with ``total_laps > 0`` into its predicted laps."""
    expanded = models.filter(F.col("total_laps") > 0).withColumn(
        "i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("total_laps")))
    )
    return expanded.select(
        *STINT, "i",
        lap_prediction(F.col("i"), F.col("base_pace"), F.col("deg_rate"), F.col("pit_loss"),
                       F.col("total_laps"), index_origin).alias("predicted_s"),
    )


def predicted_race_time(pred_laps: DataFrame) -> DataFrame:
    """Cumulative predicted time after each predicted lap, and the series total."""
    w = Window.partitionBy(*SERIES).orderBy("stint_no", "i")
    return (
        pred_laps.withColumn("seq", F.row_number().over(w).cast("long"))
        .withColumn("cum_s", F.sum("predicted_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total_s", F.sum("predicted_s").over(Window.partitionBy(*SERIES)))
        .select(*SERIES, "seq", "stint_no", "i", "predicted_s", "cum_s", "total_s")
    )


def actual_vs_predicted(samples: DataFrame, default_pit_loss_s: float = 22.0, index_origin: int = 0) -> DataFrame:
    """The i-th clean lap of each series against the i-th predicted lap.

    A stint's ``total_laps`` counts its own rows and stints are contiguous in
    series order, so the n-th predicted lap of a series is lap ``i`` of the
    stint holding the n-th clean row. The model is therefore evaluated on each
    lap row directly from window aggregates over its stint, with no join.
    ``samples`` is the output of ``stint_fit_sample``.
    """
    stint = Window.partitionBy(*STINT)
    y = F.when(F.col("in_fit"), F.col("lap_time_s"))
    x = F.col("idx").cast("double")
    n_fit = F.count(y).over(stint)
    base = F.when(n_fit >= 2, F.regr_intercept(y, x).over(stint)).otherwise(F.max(y).over(stint))
    deg = F.when(n_fit >= 2, F.regr_slope(y, x).over(stint)).otherwise(_zero())
    total = F.count(F.lit(1)).over(stint)
    return (
        with_stint_pit_loss(samples, default_pit_loss_s)
        .withColumn("_base", base)
        .withColumn("_deg", deg)
        .withColumn("_total", total)
        .withColumn("_pit", F.col("_pit_stop"))
        .select(
            *SERIES, "seq", "lap",
            F.col("lap_time_s").alias("actual_s"),
            lap_prediction(F.col("i"), F.col("_base"), F.col("_deg"), F.col("_pit"), F.col("_total"),
                           index_origin).alias("predicted_s"),
        )
        .withColumn("residual_s", F.col("predicted_s") - F.col("actual_s"))
    )


def with_stint_pit_loss(samples: DataFrame, default_pit_loss_s: float) -> DataFrame:
    """Attach each stint's charged pit loss to its lap rows (for lap-level scoring)."""
    stint_all = Window.partitionBy(*STINT)
    last_stop = F.max_by(F.col("pitstopduration"), F.struct(*ORDER)).over(stint_all)
    charged = (
        F.when(F.col("stint_no") == F.col("n_stints"), F.lit(None).cast("double"))
        .when(positive(last_stop), last_stop)
        .otherwise(F.lit(default_pit_loss_s))
    )
    return samples.withColumn("_pit_stop", charged)


def series_prediction(models: DataFrame, index_origin: int = 0) -> DataFrame:
    """Per series: the summed prediction of its models (closed form)."""
    total = stint_prediction_total(F.col("base_pace"), F.col("deg_rate"), F.col("pit_loss"),
                                   F.col("total_laps"), index_origin)
    return models.groupBy(*SERIES).agg(F.sum(total).alias("predicted_s"))


def _score(real: DataFrame, predicted: DataFrame) -> DataFrame:
    joined = real.join(predicted, SERIES, "left").withColumn("predicted_s", F.coalesce("predicted_s", _zero()))
    return joined.select(
        *SERIES, "real_s", "predicted_s",
        (F.col("predicted_s") - F.col("real_s")).alias("diff_s"),
        ((F.try_divide(F.col("predicted_s"), F.col("real_s")) - F.lit(1.0)) * F.lit(100.0)).alias("pct"),
    )


def backtest_totals(rollup: DataFrame, index_origin: int = 0) -> DataFrame:
    """Per series: real total against the predicted total, as a difference and a percentage.

    ``rollup`` is the per-stint table from ``stint_rollup``; both totals are
    sums over its stints, so this is one aggregation on the series key that
    reuses the existing partitioning.
    """
    total = stint_prediction_total(F.col("base_pace"), F.col("deg_rate"), F.col("pit_loss"),
                                   F.col("total_laps"), index_origin)
    per_series = rollup.groupBy(*SERIES).agg(
        F.sum("real_s").alias("real_s"),
        F.sum(total).alias("predicted_s"),
    )
    return per_series.select(
        *SERIES, "real_s", "predicted_s",
        (F.col("predicted_s") - F.col("real_s")).alias("diff_s"),
        ((F.try_divide(F.col("predicted_s"), F.col("real_s")) - F.lit(1.0)) * F.lit(100.0)).alias("pct"),
    )


def score_plans(real: DataFrame, plans: DataFrame, index_origin: int = 0) -> DataFrame:
    """Score any table of stint plans (model columns) against per-series real totals."""
    return _score(real, series_prediction(plans, index_origin))


def stint_backtest(rollup: DataFrame, index_origin: int = 0) -> DataFrame:
    """Per stint: real time against the model's predicted time."""
    total = stint_prediction_total(F.col("base_pace"), F.col("deg_rate"), F.col("pit_loss"),
                                   F.col("total_laps"), index_origin)
    return rollup.select(
        *STINT, "total_laps", "pit_loss", "real_s", total.alias("predicted_s"),
    ).withColumn("diff_s", F.col("predicted_s") - F.col("real_s"))


def unseen_driver_backtest(samples: DataFrame) -> DataFrame:
    """Per series: real total against a prediction from the other series' laps on the same compounds.

    ``samples`` is the output of ``stint_fit_sample``. A line needs only sums
    over its sample, so the sums of a race's compound less those of the series
    give the line of all others, without a fit per series. Indexes are whole
    numbers and their sums exact, which shows whether the others have at least
    two different ones. Stints without such a line are not scored.
    """
    y = F.when(F.col("in_fit"), F.col("lap_time_s"))
    whole = F.col("idx").cast("decimal(38,0)")
    sums = {"_n": F.count("idx").cast("decimal(38,0)"), "_x": F.sum(whole), "_xx": F.sum(whole * whole), "_y": F.sum(y), "_xy": F.sum(y * F.col("idx"))}
    per_stint = stint_rollup(samples, further=sums)
    own = per_stint.groupBy(*SERIES, "compound").agg(
        *(F.sum(c).alias(c) for c in sums),
        F.collect_list(F.struct("total_laps", "pit_loss", "real_s")).alias("_stints"),
    )
    every = own.groupBy("race_id", "compound").agg(*(F.sum(c).alias(f"{c}_all") for c in sums))
    rest = own.join(every, ["race_id", "compound"]).select(*SERIES, "_stints", *((F.col(f"{c}_all") - F.col(c)).alias(c) for c in sums))
    spread = F.col("_n") * F.col("_xx") - F.col("_x") * F.col("_x")
    n, x = F.col("_n").cast("double"), F.col("_x").cast("double")
    slope = F.when(spread > 0, (n * F.col("_xy") - x * F.col("_y")) / spread.cast("double"))
    lines = rest.withColumn("deg_rate", slope).withColumn("base_pace", (F.col("_y") - F.col("deg_rate") * x) / n)
    stints = lines.select(*SERIES, "deg_rate", "base_pace", F.inline("_stints"))
    scored = F.col("deg_rate").isNotNull()
    total = stint_prediction_total(F.col("base_pace"), F.col("deg_rate"), F.col("pit_loss"), F.col("total_laps"))
    laps = lambda which: F.coalesce(F.sum(F.when(which, F.col("total_laps"))), F.lit(0))
    totals = stints.groupBy(*SERIES).agg(
        laps(scored).alias("n_laps"), laps(~scored).alias("n_unscored"),
        F.sum(F.when(scored, F.col("real_s"))).alias("real_s"), F.sum(F.when(scored, total)).alias("predicted_s"),
    )
    return totals.withColumn("ratio", F.col("predicted_s") / F.col("real_s"))


def pit_loss_what_if(rollup: DataFrame, loss_s: float = 22.0) -> DataFrame:
    """Re-score every series with ``loss_s`` charged at every stop instead of the recorded one.

    The plans keep each model's laps, pace and slope; every stint except the
    series' last is charged ``loss_s``.
    """
    charged = F.when(F.col("stint_no") == F.col("n_stints"), F.lit(None).cast("double")).otherwise(F.lit(loss_s))
    plan_total = stint_prediction_total(F.col("base_pace"), F.col("deg_rate"), charged, F.col("total_laps"))
    model_total = stint_prediction_total(F.col("base_pace"), F.col("deg_rate"), F.col("pit_loss"),
                                         F.col("total_laps"))
    per_series = rollup.groupBy(*SERIES).agg(
        F.sum("real_s").alias("real_s"),
        F.sum(plan_total).alias("predicted_s"),
        F.sum(model_total).alias("_model_s"),
    )
    return per_series.select(
        *SERIES, "real_s", "predicted_s",
        (F.col("predicted_s") - F.col("real_s")).alias("diff_s"),
        (F.col("predicted_s") - F.col("_model_s")).alias("delta_vs_model_s"),
    )


__all__ = [
    "actual_vs_predicted", "backtest_totals", "lap_prediction", "pit_loss_what_if", "predicted_laps",
    "predicted_race_time", "score_plans", "series_prediction", "stint_backtest", "stint_prediction_total",
    "unseen_driver_backtest", "with_stint_pit_loss",
]
