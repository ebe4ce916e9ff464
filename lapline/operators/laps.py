"""Lap loading, joining and cleaning.

Laps meet ``races`` and ``drivers`` in one of two ways, chosen by a bounded
row count of the two dimensions:

* both hold at most ``BROADCAST_ROWS`` rows: each is broadcast and joined to
  the laps map-side, so the laps are not shuffled for the join at all;
* otherwise the laps join a *car dimension*: the distinct
  ``(race_id, driver_id)`` pairs of the laps (a partial aggregation over two
  columns, about one row per car and race) joined to both tables. The laps
  then shuffle once, on a key whose largest group is one car's race, instead
  of once per dimension with a whole race (possibly a large share of all
  laps) on one key.

A streaming lap source always uses the plain stream-static joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapline.functions import parse_decimal, positive, positive_number_text
from lapline.operators.keys import ORDER, SERIES

META_COLUMNS = [
    "race_id", "season", "date", "location", "nolaps", "tracklength",
    "driver_id", "driver_code", "driver_name", "lap", "position",
    "laptime", "racetime", "gap", "interval", "compound", "tireage", "pitintime",
    "pitstopduration", "nextcompound",
    "startlapprog_vsc", "endlapprog_vsc", "age_vsc", "startlapprog_sc", "endlapprog_sc", "age_sc",
]

CLEAN_COLUMNS = [
    "race_id", "season", "location", "driver_id", "driver_code", "driver_name", "lap", "position",
    "lap_time_s", "race_time_s", "tireage", "compound", "nextcompound", "pitstopduration", "is_pit",
]

# Carried by clean_laps for the per-race export; pruned away when unused.
CLEAN_EXTRA = ["date", "nolaps", "tracklength"]


def _race_facts(races: DataFrame) -> DataFrame:
    return races.select(
        F.col("id").alias("race_id"), "season", "date", "location", "nolaps", "tracklength"
    )


def _driver_facts(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        F.col("id").alias("driver_id"),
        F.col("initials").alias("driver_code"),
        F.col("name").alias("driver_name"),
    )


# Largest dimension (rows) sent whole to every task.
BROADCAST_ROWS = 1_000_000


def fit_broadcast(frames: list[DataFrame], max_rows: int) -> bool:
    """True when every frame has at most ``max_rows`` rows; each task sends one count."""
    return all(df.count() <= max_rows for df in frames)


# Laps that one task groups and sorts at a time, where a step fixes its number of tasks.
LAPS_PER_TASK = 500_000


def lap_tasks(laps: DataFrame) -> int:
    """How many tasks share the laps so that each gets about :data:`LAPS_PER_TASK` at most."""
    return laps.count() // LAPS_PER_TASK + 1


def join_facts(laps: DataFrame, race_facts: DataFrame, driver_facts: DataFrame, how: str = "inner",
               max_rows: int | None = None) -> DataFrame:
    """Join laps to per-race and per-driver facts, broadcasting them only when their size allows.

    ``max_rows`` defaults to :data:`BROADCAST_ROWS`.
    """
    max_rows = BROADCAST_ROWS if max_rows is None else max_rows
    if laps.isStreaming:
        return laps.join(race_facts, "race_id", how).join(driver_facts, "driver_id", how)
    if fit_broadcast([race_facts, driver_facts], max_rows):
        return laps.join(F.broadcast(race_facts), "race_id", how).join(F.broadcast(driver_facts), "driver_id", how)
    cars = (
        laps.select("race_id", "driver_id").distinct()
        .join(race_facts, "race_id", how)
        .join(driver_facts, "driver_id", how)
    )
    return laps.join(cars, ["race_id", "driver_id"], "inner")


def laps_with_meta(laps: DataFrame, drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Every lap with its race and driver facts; laps without either drop.

    ``initials`` becomes ``driver_code``, ``name`` becomes ``driver_name`` and
    ``lapno`` becomes ``lap``. Text columns stay text.
    """
    joined = join_facts(laps.withColumnRenamed("lapno", "lap"), _race_facts(races), _driver_facts(drivers))
    return joined.select(*META_COLUMNS)


def _parsed(kept: DataFrame) -> DataFrame:
    """Parse the text columns of rows whose lap time already passed the filter."""
    return kept.select(
        *[c for c in META_COLUMNS],
        F.col("laptime").try_cast("double").alias("lap_time_s"),
        parse_decimal("racetime").alias("race_time_s"),
        parse_decimal("tireage").alias("tireage_num"),
    )


def _finish(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "race_id", "season", "location", "driver_id", "driver_code", "driver_name", "lap", "position",
        "lap_time_s", "race_time_s",
        F.col("tireage_num").alias("tireage"),
        F.coalesce("compound", F.lit("UNK")).alias("compound"),
        F.coalesce("nextcompound", F.lit("")).alias("nextcompound"),
        "pitstopduration",
        positive("pitstopduration").alias("is_pit"),
        *CLEAN_EXTRA,
    )


def clean_laps(laps: DataFrame, drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Joined laps with parsed times, invalid lap times dropped, pit laps flagged.

    Cleaning comes first: a stop recorded on a dropped lap is lost. ``is_pit``
    is true when the stop duration is a number above 0. A missing compound
    becomes ``UNK`` and a missing next compound ``''``. Repeated rows stay.
    """
    kept = laps_with_meta(laps, drivers, races).filter(positive_number_text("laptime"))
    return _finish(_parsed(kept))


def laps_with_grid(laps: DataFrame, drivers: DataFrame, races: DataFrame, starterfields: DataFrame) -> DataFrame:
    """Joined laps plus grid slot, result, team and status (NULL without a starter row)."""
    starters = starterfields.select("race_id", "driver_id", "gridposition", "resultposition", "team", "status")
    return laps_with_meta(laps, drivers, races).join(starters, ["race_id", "driver_id"], "left")


def _known_laps(laps: DataFrame, drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Every laps row, marked where its race and its driver are known."""
    race_ids = races.select(F.col("id").alias("race_id"), F.lit(True).alias("_race_known"))
    driver_ids = drivers.select(F.col("id").alias("driver_id"), F.lit(True).alias("_driver_known"))
    return join_facts(laps, race_ids, driver_ids, "left")


def _with_reason(known: DataFrame) -> DataFrame:
    t = parse_decimal("laptime")
    return known.withColumn(
        "reason",
        F.when(F.col("_race_known").isNull(), "unknown_race")
        .when(F.col("_driver_known").isNull(), "unknown_driver")
        .when(t.isNull(), "bad_laptime")
        .when(t <= 0, "not_positive"),
    ).drop("_race_known", "_driver_known")


def tag_lap_outcomes(laps: DataFrame, drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Every laps row with the first reason cleaning drops it, or NULL when kept.

    Reasons, in order: ``unknown_race``, ``unknown_driver``, ``bad_laptime`` (not
    a plain finite number), ``not_positive``.
    """
    return _with_reason(_known_laps(laps, drivers, races))


def lap_quarantine(laps: DataFrame, drivers: DataFrame, races: DataFrame) -> DataFrame:
    """The laps rows that cleaning drops, each with its reason.

    The filter that cleaning uses finds them, so that only these few rows go
    through the costlier search for the reason.
    """
    kept = (
        F.col("_race_known").isNotNull() & F.col("_driver_known").isNotNull()
        & F.coalesce(positive_number_text("laptime"), F.lit(False))
    )
    return _with_reason(_known_laps(laps, drivers, races).filter(~kept)).select(
        "race_id", "lapno", "position", "driver_id", "laptime", "reason"
    )


def driver_laps(clean: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Clean laps of the given driver codes (exact match), in race, code and lap order."""
    return clean.filter(F.col("driver_code").isin(list(codes))).orderBy("race_id", "driver_code", "lap", "position")


def lap_preview(clean: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` clean laps of each race in driver-code and lap order.

    A per-race ``row_number`` with a limit plans as a window group limit, so
    each task keeps at most ``n`` rows per race before the exchange completes.
    """
    w = Window.partitionBy("race_id").orderBy(F.col("driver_code").asc_nulls_first(), *ORDER)
    return (
        clean.withColumn("row_no", F.row_number().over(w))
        .filter(F.col("row_no") <= n)
    )


def series_laps(clean: DataFrame) -> DataFrame:
    """Clean laps that belong to a series (driver code set)."""
    return clean.filter(F.col("driver_code").isNotNull())


def driver_totals(clean: DataFrame) -> DataFrame:
    """Per series: first and last clean lap, lap count and summed lap time."""
    return series_laps(clean).groupBy(*SERIES).agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("n_laps"),
        F.sum("lap_time_s").alias("total_s"),
    )


def unkeyed_laps(clean: DataFrame) -> DataFrame:
    """Per race: clean laps without a driver code, which no per-driver result uses."""
    return clean.filter(F.col("driver_code").isNull()).groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n_laps"),
        F.countDistinct("driver_id").alias("n_driver_ids"),
    )


def driver_code_collisions(clean: DataFrame) -> DataFrame:
    """Series whose laps come from more than one driver id."""
    ids = series_laps(clean).select(*SERIES, "driver_id").distinct()
    return (
        ids.groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("n_driver_ids"), F.sort_array(F.collect_list("driver_id")).alias("driver_ids"))
        .filter(F.col("n_driver_ids") > 1)
    )


def duplicate_lap_keys(laps: DataFrame) -> DataFrame:
    """Lap keys ``(race_id, lapno, position)`` delivered more than once.

    The distinct-row count compares whole rows with NULL equal to NULL and NaN
    equal to NaN, which is how ``distinct`` treats them. Keys are counted first,
    from three columns, so only the few rows that share one are compared whole.
    """
    key = ["race_id", "lapno", "position"]
    repeated = laps.groupBy(*(F.col(k).alias(f"_{k}") for k in key)).count().filter("count > 1")
    shared = laps.join(repeated, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left_semi")
    variants = shared.groupBy(*laps.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy(*key)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.count_distinct(F.coalesce(F.concat(F.lit("v"), "laptime"), F.lit("n"))).alias("n_laptimes"),
        )
        .withColumn("conflicting", F.col("n_distinct_rows") > 1)
    )


def lap_count_check(laps: DataFrame, starterfields: DataFrame) -> DataFrame:
    """Recorded laps per car against the completed laps its starter row states."""
    recorded = laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("lapno").alias("n_lapnos"),
        F.max("lapno").alias("max_lapno"),
    )
    starters = starterfields.select("race_id", "driver_id", "completedlaps", F.lit(True).alias("_starter"))
    both = recorded.join(starters, ["race_id", "driver_id"], "full")
    return both.select(
        "race_id", "driver_id",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_lapnos", F.lit(0)).alias("n_lapnos"),
        "max_lapno",
        "completedlaps",
        F.when(F.col("_starter").isNull(), "no_starter_row")
        .when(F.col("n_rows").isNull(), "no_laps")
        .when(F.col("n_lapnos") == F.col("completedlaps"), "match")
        .otherwise("mismatch")
        .alias("status"),
    )


def fastest_lap_per_race(clean: DataFrame) -> DataFrame:
    """The quickest clean lap of each race, ties by lap then position.

    ``min_by`` over a struct keeps it a single partial aggregation per race,
    so a race holding many laps is reduced map-side before the shuffle.
    """
    best = F.min_by(
        F.struct("lap", "driver_id", "driver_code"),
        F.struct("lap_time_s", *ORDER),
    )
    return clean.groupBy("race_id").agg(
        F.min("lap_time_s").alias("best_lap_s"), best.alias("_best")
    ).select("race_id", "best_lap_s", "_best.lap", "_best.driver_id", "_best.driver_code")


__all__ = [
    "CLEAN_COLUMNS", "META_COLUMNS", "ORDER", "clean_laps", "driver_code_collisions", "driver_laps",
    "driver_totals", "duplicate_lap_keys", "fastest_lap_per_race", "lap_count_check", "lap_preview",
    "lap_quarantine", "lap_tasks", "laps_with_grid", "laps_with_meta", "series_laps", "tag_lap_outcomes",
    "unkeyed_laps",
]
