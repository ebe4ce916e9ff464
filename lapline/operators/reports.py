"""Season, track and race reports built on the stint and scoring operators.

Each report is an aggregation over per-stint or per-series rows, which are
already orders of magnitude fewer than laps; grouping by season or track uses
partial aggregation, so a hot season or track is summarised map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapline.functions import nan_to_null, positive
from lapline.operators.keys import SERIES


def pit_stops(segments: DataFrame) -> DataFrame:
    """Every pit lap with its stint, compounds before and after, stop duration and estimated loss."""
    return segments.filter(F.col("is_pit")).select(
        "race_id", "driver_code", "lap", "stint_no", "compound", "nextcompound",
        "pitstopduration", "rolling_med", "pit_loss_est_s",
    )


def driver_race_summary(segments: DataFrame) -> DataFrame:
    """One line per series: laps, stops, stints, best, mean and total lap time, driver ids."""
    return segments.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_laps"),
        F.count_if("is_pit").alias("n_pits"),
        F.max("stint_no").alias("n_stints"),
        F.min("lap_time_s").alias("best_lap_s"),
        F.avg("lap_time_s").alias("mean_lap_s"),
        F.sum("lap_time_s").alias("total_s"),
        F.count_distinct("driver_id").alias("n_driver_ids"),
    )


def stop_count_distribution(summary: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: how many series had each number of pit stops, and the share."""
    seasons = races.select(F.col("id").alias("race_id"), "season")
    per = summary.join(seasons, "race_id").groupBy("season", "n_pits").agg(
        F.count(F.lit(1)).alias("n_series")
    )
    return per.withColumn("share", F.col("n_series") / F.sum("n_series").over(Window.partitionBy("season")))


def deg_rate_by_compound(rollup: DataFrame) -> DataFrame:
    """Per season and compound: stints, multi-point fits and their mean slope and pace."""
    multi = F.col("n_points") >= 2
    return rollup.groupBy("season", "compound").agg(
        F.count(F.lit(1)).alias("n_stints"),
        F.count_if(multi).alias("n_multi"),
        F.avg(F.when(multi, F.col("deg_rate"))).alias("mean_deg_rate"),
        F.avg(F.when(multi, F.col("base_pace"))).alias("mean_base_pace"),
    )


def pit_loss_by_location(stops: DataFrame, races: DataFrame) -> DataFrame:
    """Per track (as stored) and season: stops, mean estimated loss and mean stop duration."""
    facts = races.select(F.col("id").alias("race_id"), "season", "location")
    return stops.join(facts, "race_id").groupBy("location", "season").agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.avg("pit_loss_est_s").alias("mean_pit_loss_est_s"),
        F.avg(nan_to_null("pitstopduration")).alias("mean_stop_duration"),
    )


def backtest_accuracy_by_race(totals: DataFrame) -> DataFrame:
    """Per race: how far the predicted totals miss over its series."""
    return totals.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n_drivers"),
        F.avg(F.abs("pct")).alias("mean_abs_pct"),
        F.max(F.abs("pct")).alias("max_abs_pct"),
        F.avg("diff_s").alias("mean_diff_s"),
    )


def season_backtest_accuracy(totals: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: series scored, mean absolute percentage miss, share within 2 %."""
    seasons = races.select(F.col("id").alias("race_id"), "season")
    return totals.join(seasons, "race_id").groupBy("season").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg(F.abs("pct")).alias("mean_abs_pct"),
        (F.count_if(F.abs("pct") <= 2) / F.count(F.lit(1))).alias("share_within_2pct"),
    )


def stint_length_by_compound(rollup: DataFrame) -> DataFrame:
    """Per season and compound: stint count, mean and longest length, stints ending in a stop."""
    return rollup.groupBy("season", "compound").agg(
        F.count(F.lit(1)).alias("n_stints"),
        F.avg("total_laps").alias("mean_total_laps"),
        F.max("total_laps").alias("max_total_laps"),
        F.count_if(positive("pitstopduration")).alias("n_ending_in_pit"),
    )


def qualifying_vs_race_pace(clean: DataFrame, qualifyings: DataFrame) -> DataFrame:
    """Per car and race: best qualifying time against best and mean clean race lap.

    The best qualifying time is the quickest of the car's Q1-Q3 times (NaN
    and NULL skipped). Cars without a qualifying row are left out; a car with
    several qualifying rows (a feed error) keeps its quickest. ``race_gap_s``
    is the best race lap minus the best qualifying lap.
    """
    quali = qualifyings.select(
        "race_id", "driver_id", "position",
        F.least(nan_to_null("q1laptime"), nan_to_null("q2laptime"), nan_to_null("q3laptime")).alias("_best"),
    ).groupBy("race_id", "driver_id").agg(
        F.min("_best").alias("best_quali_s"), F.min("position").alias("quali_position")
    )
    race = clean.groupBy("race_id", "driver_id").agg(
        F.first("driver_code").alias("driver_code"),
        F.min("lap_time_s").alias("best_race_lap_s"),
        F.avg("lap_time_s").alias("mean_race_lap_s"),
        F.count(F.lit(1)).alias("n_laps"),
    )
    return race.join(quali, ["race_id", "driver_id"], "inner").select(
        "race_id", "driver_id", "driver_code", "quali_position", "best_quali_s", "best_race_lap_s",
        "mean_race_lap_s", "n_laps", (F.col("best_race_lap_s") - F.col("best_quali_s")).alias("race_gap_s"),
    )


def retirement_rates(retirements: DataFrame, starterfields: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: starters, retirements from accidents and failures, and both per starter.

    Starters are distinct drivers with a starter row in a race of the season.
    """
    starters = (
        starterfields.join(races.select(F.col("id").alias("race_id"), "season"), "race_id")
        .groupBy("season").agg(F.count_distinct("driver_id").alias("n_drivers"))
    )
    counts = retirements.groupBy("season").agg(
        F.sum("accidents").alias("accidents"), F.sum("failures").alias("failures")
    )
    both = starters.join(counts, "season", "full")
    return both.select(
        "season",
        F.coalesce("n_drivers", F.lit(0)).alias("n_drivers"),
        F.coalesce("accidents", F.lit(0)).alias("accidents"),
        F.coalesce("failures", F.lit(0)).alias("failures"),
        F.try_divide(F.col("accidents"), F.col("n_drivers")).alias("accidents_per_driver"),
        F.try_divide(F.col("failures"), F.col("n_drivers")).alias("failures_per_driver"),
    )
