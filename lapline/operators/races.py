"""Race calendar and caution-phase operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapline.functions import like_ignore_case, race_tag

RACE_COLUMNS = ["race_id", "season", "date", "location", "nolaps", "tracklength", "availablecompounds"]


def season_list(races: DataFrame) -> DataFrame:
    """Distinct seasons of the calendar, ascending, NULL first."""
    return races.select("season").distinct().orderBy(F.col("season").asc_nulls_first())


def season_races(races: DataFrame, season: int) -> DataFrame:
    """One season's races in date order (text order, NULL first), then by id."""
    return (
        races.filter(F.col("season") == F.lit(season))
        .select(F.col("id").alias("race_id"), *RACE_COLUMNS[1:])
        .orderBy(F.col("date").asc_nulls_first(), "race_id")
    )


def race_pick(races: DataFrame, pattern: str | None) -> DataFrame:
    """Per season: the earliest race whose location matches ``pattern``, else the earliest race.

    ``pattern`` is SQL LIKE text (``%`` and ``_``, no escape character), matched
    ignoring case; ``None`` or ``''`` skips matching. ``matched`` says which
    rule chose the race. One small window over the calendar, no collect.
    """
    if pattern:
        matched = F.coalesce(like_ignore_case("location", pattern), F.lit(False))
    else:
        matched = F.lit(False)
    w = Window.partitionBy("season").orderBy(
        F.col("_m").desc(), F.col("date").asc_nulls_first(), F.col("id")
    )
    return (
        races.filter(F.col("season").isNotNull())
        .withColumn("_m", matched)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("season", F.col("id").alias("race_id"), F.col("_m").alias("matched"), "date", "location")
    )


def caution_phases(fcyphases: DataFrame) -> DataFrame:
    """Caution periods as lap ranges with their type, ordered by race and start lap."""
    return fcyphases.select(
        "race_id", F.col("startlap").alias("start_lap"), F.col("endlap").alias("end_lap"), "type"
    ).orderBy("race_id", "start_lap")


def caution_phase_summary(fcyphases: DataFrame) -> DataFrame:
    """Per race: SC and VSC counts, open phases and distinct laps covered.

    Covered laps come from merging overlapping or touching ranges (gaps and
    islands over the phases sorted by start), so no lap range is expanded.
    """
    bounded = fcyphases.filter(F.col("startlap").isNotNull() & F.col("endlap").isNotNull()
                               & (F.col("startlap") <= F.col("endlap")))
    w = Window.partitionBy("race_id").orderBy("startlap", "endlap", "id")
    prev_reach = F.max("endlap").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        bounded.withColumn("_reach", prev_reach)
        .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("startlap") > F.col("_reach")), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("race_id", "_island")
        .agg((F.max("endlap") - F.min("startlap") + 1).alias("_laps"))
        .groupBy("race_id")
        .agg(F.sum("_laps").alias("covered_laps"))
    )
    counts = fcyphases.groupBy("race_id").agg(
        F.count_if(F.col("type") == "SC").alias("n_sc"),
        F.count_if(F.col("type") == "VSC").alias("n_vsc"),
        F.count_if(F.col("startlap").isNull() | F.col("endlap").isNull()).alias("n_open"),
    )
    # Phases without a race id form a group of their own, which must find its islands too.
    islands = islands.withColumnRenamed("race_id", "_race_id")
    return counts.join(islands, F.col("race_id").eqNullSafe(F.col("_race_id")), "left").select(
        "race_id", "n_sc", "n_vsc", "n_open",
        F.coalesce("covered_laps", F.lit(0)).cast("long").alias("covered_laps"),
    )


def lap_cautions(fcyphases: DataFrame, lap_range: DataFrame) -> DataFrame:
    """Per ``(race_id, lap)`` covered by any phase: the sorted distinct phase types.

    Ranges are expanded only between the race's first and last recorded lap
    (``lap_range``: ``race_id, min_lap, max_lap``), so a malformed range
    cannot blow up the expansion. Phases with a NULL bound or type cover
    nothing. The result is keyed by ``(race_id, lap)``, which spreads a long
    race across many join keys.
    """
    phases = fcyphases.filter(F.col("startlap").isNotNull() & F.col("endlap").isNotNull()).join(
        lap_range, "race_id"
    )
    hi = F.least(F.col("endlap"), F.col("max_lap"))
    lo = F.greatest(F.col("startlap"), F.col("min_lap"))
    return (
        phases.filter(lo <= hi)
        .select("race_id", "type", F.explode(F.sequence(lo, hi)).alias("lap"))
        .groupBy("race_id", "lap")
        .agg(F.sort_array(F.collect_set("type")).alias("cautions"))
    )


def race_tag_collisions(races: DataFrame) -> DataFrame:
    """Export folder names (location and season) shared by two or more races."""
    return (
        races.withColumn("race_tag", race_tag())
        .filter(F.col("race_tag").isNotNull())
        .groupBy("race_tag")
        .agg(F.count(F.lit(1)).alias("n_races"), F.sort_array(F.collect_list("id")).alias("race_ids"))
        .filter(F.col("n_races") > 1)
    )
