"""The race exploration run, for every race at once or for one chosen race.

The run cleans the laps once and stores them as a table in the output
folder; every later product (preview, cautions, rankings, traces, box
statistics, CSV folders) reads that table, so the raw laps are scanned and
parsed once and the lineage of each product starts at a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapline.functions import race_tag
from lapline.operators import laps as L
from lapline.operators import pace as P
from lapline.operators import races as R
from lapline.session import work_dir
from lapline.sinks.exports import race_csv_rows, write_race_csv
from lapline.sources.tables import TimingTables


class EmptySelectionError(LookupError):
    """A chosen season, race or driver has nothing to work on."""


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def explore_races(spark: SparkSession, root: str, out: str, k: int = P.DEFAULT_K,
                  preview_rows: int = 12, race_ids: list[int] | None = None) -> DataFrame:
    """Run the exploration for every race (or the given ones); return the ranked drivers.

    Writes under ``out``: ``clean_laps``, ``lap_preview``, ``caution_phases``,
    ``fastest_drivers``, ``fastest_trace`` (the fastest driver's laps with
    caution types), ``fastest_driver_traces``, ``lap_time_distribution`` (of
    the ranked drivers) and the per-race CSV folders under ``csv``. A race
    without clean laps ranks nobody and writes no CSV folder.
    """
    t = TimingTables(spark, root)
    laps, fcy = t.laps, t.fcyphases
    if race_ids is not None:
        laps = laps.filter(F.col("race_id").isin(race_ids))
        fcy = fcy.filter(F.col("race_id").isin(race_ids))
    clean = _store(L.clean_laps(laps, t.drivers, t.races), f"{out}/clean_laps")

    _store(L.lap_preview(clean, preview_rows).select(
        "race_id", "row_no", "driver_code", "lap", "lap_time_s", "compound", "tireage", "is_pit"
    ), f"{out}/lap_preview")
    _store(R.caution_phases(fcy), f"{out}/caution_phases")
    fastest = _store(P.fastest_drivers(clean, k), f"{out}/fastest_drivers")
    top = fastest.filter(F.col("rank") == 1).select("race_id", "driver_code")
    _store(P.driver_trace(clean.join(top, ["race_id", "driver_code"], "left_semi"), fcy), f"{out}/fastest_trace")
    _store(P.fastest_driver_traces(clean, fastest), f"{out}/fastest_driver_traces")
    ranked = clean.join(fastest.select("race_id", "driver_code"), ["race_id", "driver_code"], "left_semi")
    _store(P.lap_time_distribution(ranked), f"{out}/lap_time_distribution")
    write_race_csv(race_csv_rows(clean, t.starterfields), f"{out}/csv")
    return fastest


def race_exploration(spark: SparkSession, root: str) -> DataFrame:
    """Exploration of every race into a fresh folder under the checkpoint root."""
    return explore_races(spark, root, work_dir(spark, "race_exploration"))


def pick_one_race(races: DataFrame, season: int, pattern: str | None) -> tuple[int, bool]:
    """The race ``race_pick`` chooses for ``season``; an error when the season has no race."""
    row = R.race_pick(races.filter(F.col("season") == season), pattern).first()
    if row is None:
        raise EmptySelectionError(f"season {season} has no races")
    return int(row["race_id"]), bool(row["matched"])


def explore_one_race(spark: SparkSession, root: str, out: str, season: int = 2019,
                     pattern: str | None = "%Marina%", k: int = P.DEFAULT_K) -> DataFrame:
    """Rank the fastest drivers of the race chosen by season and pattern; write its CSV folder.

    The CSV write replaces the race's tag folder under ``out``. Races of one
    track and season share that folder, so all of them are written; only the
    chosen race is ranked, and its filter reaches the Parquet scan of ``laps``.
    """
    t = TimingTables(spark, root)
    race_id, matched = pick_one_race(t.races, season, pattern)
    tagged = t.races.withColumn("_tag", race_tag())
    tag = tagged.filter(F.col("id") == race_id).select("_tag")
    same_tag = tagged.join(F.broadcast(tag.withColumnRenamed("_tag", "_own")), F.col("_tag").eqNullSafe(F.col("_own")), "left_semi")
    in_folder = L.clean_laps(t.laps, t.drivers, same_tag.drop("_tag"))
    write_race_csv(race_csv_rows(in_folder, t.starterfields), f"{out}/csv")
    clean = L.clean_laps(t.laps.filter(F.col("race_id") == race_id), t.drivers, t.races)
    return P.fastest_drivers(clean, k).select(
        "race_id", F.lit(matched).alias("matched"), "rank", "driver_code", "mean_lap_s"
    )


def single_race_exploration(spark: SparkSession, root: str) -> DataFrame:
    return explore_one_race(spark, root, work_dir(spark, "single_race_exploration"))


__all__ = [
    "EmptySelectionError", "explore_one_race", "explore_races", "pick_one_race", "race_exploration",
    "single_race_exploration",
]
