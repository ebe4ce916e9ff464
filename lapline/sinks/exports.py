"""Writers: per-race CSV folders, incremental export, the season-split model store.

The CSV and season writers use dynamic partition overwrite, so a rewrite
replaces only the partitions (race tags, seasons) present in the data written
and leaves the others; other writers refuse to write into an existing folder. Files become visible only when Spark's commit protocol moves them out
of the job's staging folder, so a failed job leaves no partial file behind in
the visible folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from lapline.functions import race_tag
from lapline.operators.laps import BROADCAST_ROWS, fit_broadcast
from lapline.session import work_dir

CSV_COLUMNS = [
    "race_tag", "season", "date", "location", "nolaps", "tracklength", "driver_id", "driver_code",
    "driver_name", "lap", "position", "lap_time_s", "race_time_s", "compound", "tireage", "is_pit",
    "pitstopduration", "nextcompound", "gridposition", "resultposition", "race_id",
]

_TYPES = {
    "season": LongType(), "nolaps": LongType(), "tracklength": DoubleType(), "driver_id": LongType(),
    "lap": LongType(), "position": LongType(), "lap_time_s": DoubleType(), "race_time_s": DoubleType(),
    "tireage": DoubleType(), "is_pit": BooleanType(), "pitstopduration": DoubleType(),
    "gridposition": LongType(), "resultposition": LongType(), "race_id": LongType(),
}

# File schema of the export (the tag is the folder name, not a file column).
CSV_FILE_SCHEMA = StructType(
    [StructField(c, _TYPES.get(c, StringType()), True) for c in CSV_COLUMNS if c != "race_tag"]
    + [StructField("race_tag", StringType(), True)]
)

# Quote with '"' and escape by doubling it; keep spaces; NULL is an empty
# field and an empty string is a quoted empty field, so both round-trip.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def race_csv_rows(clean: DataFrame, starterfields: DataFrame) -> DataFrame:
    """Clean laps with grid and result from the starting field, tagged by location and season."""
    starters = starterfields.select("race_id", "driver_id", "gridposition", "resultposition")
    return (
        clean.join(starters, ["race_id", "driver_id"], "left")
        .withColumn("race_tag", race_tag())
        .select(*CSV_COLUMNS)
    )


def write_race_csv(rows: DataFrame, path: str) -> None:
    """Write one headed CSV folder per race tag, rows sorted by driver code then lap.

    Range partitioning on ``(race_tag, driver_code, lap)`` spreads a large
    race over several tasks; each writes one sorted file of the tag folder, and
    the files follow each other in range order. Only the tags present in
    ``rows`` are replaced.
    """
    ordered = rows.repartitionByRange("race_tag", "driver_code", "lap").sortWithinPartitions(
        "race_tag", "driver_code", "lap"
    )
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("race_tag")
        .csv(path)
    )


_EMPTY_MARK = "\u0001"


def read_race_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported folders back with the export's declared types.

    The reader turns a quoted empty field into a marker (an unquoted empty
    field is NULL), and the marker becomes ``''`` again, so NULL and empty
    strings stay apart.
    """
    raw = spark.read.schema(CSV_FILE_SCHEMA).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    cols = [
        F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
        if isinstance(CSV_FILE_SCHEMA[c].dataType, StringType) else F.col(c)
        for c in CSV_COLUMNS
    ]
    return raw.select(*cols)


def export_fingerprints(rows: DataFrame) -> DataFrame:
    """Per race tag: an order-independent fingerprint of its rows and its race ids.

    The fingerprint is a sum of 64-bit row hashes (with NULL markers), so it
    is a plain partial aggregation; a changed, added or removed row changes
    it with overwhelming probability.
    """
    marked = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in CSV_COLUMNS]
    row_hash = F.xxhash64(*marked)
    return rows.groupBy("race_tag").agg(
        F.sum(row_hash.cast("decimal(38,0)")).cast("string").alias("fingerprint"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def latest_exports(spark: SparkSession, progress_path: str) -> DataFrame:
    """The last recorded fingerprint of each race tag; NULL for a tag that has left the input."""
    latest = F.max_by("fingerprint", F.struct("run", "recorded_at")).alias("fingerprint")
    return spark.read.parquet(progress_path).groupBy("race_tag").agg(latest)


def rows_of_tags(rows: DataFrame, tags: DataFrame) -> DataFrame:
    """The rows whose race tag is among ``tags``; these are sent to every task if few enough, so that the rows stay in place."""
    tags = tags.select(F.col("race_tag").alias("_tag"))
    if fit_broadcast([tags], BROADCAST_ROWS):
        tags = F.broadcast(tags)
    return rows.join(tags, F.col("race_tag").eqNullSafe(F.col("_tag")), "left_semi")


def export_incrementally(spark: SparkSession, rows: DataFrame, path: str, progress_path: str,
                         n_batches: int = 4, stop_after: int | None = None) -> int:
    """Export race tags in batches, recording each finished batch; resumable.

    The rows are stored once, and fingerprints and batches are read from there.
    Tags are assigned to ``n_batches`` batches by a hash of the tag. A tag is
    written unless its latest record has the current fingerprint; after the
    batch's files are committed, its tags and fingerprints are recorded. A stop
    between the two steps only repeats that batch's write, which replaces the
    same tag folders, so nothing is lost or doubled. A tag that is no longer in
    the input is recorded as gone, and readers leave its folder out.
    ``stop_after`` ends the run after that many written batches (a planned
    stop). Returns the number of batches written in this run.
    """
    stored = work_dir(spark, "export-rows")
    rows.write.parquet(stored)
    rows = spark.read.parquet(stored)
    prints = export_fingerprints(rows).withColumn(
        "batch", F.pmod(F.xxhash64(F.coalesce("race_tag", F.lit(""))), F.lit(n_batches))
    )
    record = "race_tag string, fingerprint string, run long, recorded_at timestamp"
    spark.createDataFrame([], record).write.mode("append").parquet(progress_path)
    run = (spark.read.parquet(progress_path).agg(F.max("run")).first()[0] or 0) + 1
    done = latest_exports(spark, progress_path).select(F.col("race_tag").alias("_tag"), F.col("fingerprint").alias("_done")).checkpoint()
    same_tag = F.col("race_tag").eqNullSafe(F.col("_tag"))
    pending = prints.join(done, same_tag & (F.col("fingerprint") == F.col("_done")), "left_anti").checkpoint()
    stamp = [F.lit(run).cast("long").alias("run"), F.current_timestamp().alias("recorded_at")]
    gone = done.filter("_done is not null").join(prints.select("race_tag"), same_tag, "left_anti")
    gone.select(F.col("_tag").alias("race_tag"), F.lit(None).cast("string").alias("fingerprint"), *stamp).write.mode("append").parquet(progress_path)
    batches = sorted(r["batch"] for r in pending.select("batch").distinct().collect())
    written = 0
    for batch in batches:
        if stop_after is not None and written >= stop_after:
            break
        todo = pending.filter(F.col("batch") == batch).select("race_tag", "fingerprint")
        write_race_csv(rows_of_tags(rows, todo), path)
        todo.select("*", *stamp).write.mode("append").parquet(progress_path)
        written += 1
    return written


def write_by_season(df: DataFrame, path: str, seasons: Iterable[int] | None = None) -> None:
    """Store ``df`` split by season; replaces exactly the seasons written.

    With ``seasons`` given, each of their folders is replaced, by an empty one
    if it has no rows now; other stored seasons stay as they are. A race's rows
    are spread over tasks by driver.
    """
    if seasons is None:
        (
            df.repartition("season", "race_id", "driver_code")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("season")
            .parquet(path)
        )
        return
    for season in sorted(set(seasons)):
        rows = df.filter(F.col("season") == season).drop("season")
        rows.write.mode("overwrite").parquet(f"{path}/season={season}")
