"""Live versions of the lap operators over a stream of ``laps`` rows.

Laps may arrive in any order and late, with no cut-off, so per-series
results (stint models, pit losses, totals, rankings) are not append-only: a
late lap can split or merge stints and move every model after it. Each
micro-batch therefore

1. cleans its laps and appends them to a lap store (Parquet, split into
   shards by a hash of the key, one folder per batch id, so a replayed
   batch overwrites its own folder),
2. records the keys it touched (series or races),
3. recomputes the batch operator for those keys from every stored lap of
   them, and
4. writes the new rows under its batch id.

The current result is, per key, the rows of the latest batch that touched
it. Writes are idempotent per batch id and the stream's checkpoint records
which batches finished, so a stop and restart neither loses nor doubles
anything. Recomputation covers the touched keys only, and only the shards of the store
that hold them are read.

Results that are sums, counts or extremes over single laps (mean pace, the
timing board) need no lap store either. They are streaming aggregations: the
checkpoint holds one state row for each key, and a batch reads and writes the
keys it touches.

Stateless operators (clean laps, caution tags per lap) need no store: each
micro-batch's rows are final.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from lapline.functions import parse_decimal, positive
from lapline.operators import laps as L
from lapline.operators import pace as P
from lapline.operators import reports as X
from lapline.operators import scoring as C
from lapline.operators import stints as S
from lapline.operators.keys import SERIES
from lapline.sources.schemas import LAPS

Compute = Callable[[DataFrame], DataFrame]


# File size (bytes) up to which waiting lap files share a micro-batch.
BATCH_BYTES = 4 * 1024**3


def lap_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
               files_per_batch: int | None = None) -> DataFrame:
    """Read the lap files of a landing folder as a stream with the declared schema.

    ``file_glob`` selects the lap files by name (for a folder of timing
    tables, ``laps.parquet``). A micro-batch takes the files that wait, up to
    ``BATCH_BYTES``: each batch reads the static tables and the stored state
    again, so a backlog of many small files must not become as many batches.
    ``files_per_batch`` sets a number of files instead.
    """
    by_size = files_per_batch is None
    return (
        spark.readStream.schema(LAPS)
        .option("maxBytesPerTrigger" if by_size else "maxFilesPerTrigger", BATCH_BYTES if by_size else files_per_batch)
        .option("pathGlobFilter", file_glob)
        .parquet(folder)
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_laps(laps: DataFrame, drivers: DataFrame, races: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Clean laps of a lap stream, joined to static drivers and races, into a Parquet folder.

    The file sink commits each batch exactly once against the checkpoint, so
    repeated rows stay repeated and a restart adds nothing twice.
    """
    clean = L.clean_laps(laps, drivers, races)
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _run(writer, available_now)


def stream_driver_trace(laps: DataFrame, drivers: DataFrame, races: DataFrame, fcyphases: DataFrame, out: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each arriving clean lap with the caution types covering it (static phase table)."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = P.driver_trace(L.clean_laps(batch, drivers, races), fcyphases, P.race_lap_range(batch, "lapno"))
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = laps.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


STORE_SHARDS = 64


def _shard(keys: list[str]) -> Column:
    """Store shard of a key: every lap of one key lands in one shard."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(STORE_SHARDS)).cast("int")


def stream_recompute(laps: DataFrame, drivers: DataFrame, races: DataFrame, compute: Compute, keys: list[str],
                     state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``compute(clean laps)`` current per key while laps stream in, late ones included.

    ``compute`` maps clean laps to rows carrying ``keys``; it must give each
    key's rows from that key's laps alone (true of every per-series and
    per-race operator). Cleaning is row by row against static tables, so each
    batch is cleaned once and the store holds clean laps split into
    ``STORE_SHARDS`` shards by a hash of the key. A batch re-reads only the
    shards its touched keys live in, and writes at most ``STORE_SHARDS``
    folders however many races it holds.
    """
    store = f"{state}/laps"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clean = L.clean_laps(batch, drivers, races).withColumn("shard", _shard(keys))
        clean.write.mode("overwrite").partitionBy("shard").parquet(f"{store}/batch_id={batch_id}")
        # The declared columns let a store without any lap be read too.
        columns = StructType([*clean.schema.fields, StructField("batch_id", LongType())])
        stored = spark.read.schema(columns).parquet(store)
        fresh = stored.filter(F.col("batch_id") == batch_id)
        touched = fresh.select(*keys, "shard").distinct()
        # Literal values, so that only these folders are read.
        shards = [r["shard"] for r in fresh.select("shard").distinct().collect()]
        earlier = stored.filter((F.col("batch_id") < batch_id) & F.col("shard").isin(shards))
        laps = fresh.dropna(subset=keys).unionByName(earlier.join(touched.select(*keys), keys, "left_semi"))
        compute(laps.drop("batch_id", "shard")).write.mode("overwrite").parquet(f"{state}/rows/batch_id={batch_id}")
        # Readers follow the keys, so these come last: until then the earlier result stands.
        touched.write.mode("overwrite").parquet(f"{state}/keys/batch_id={batch_id}")

    writer = laps.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def current_rows(spark: SparkSession, state: str, keys: list[str]) -> DataFrame:
    """Per key, the rows written by the latest batch that touched it."""
    touched = spark.read.parquet(f"{state}/keys")
    latest = touched.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.parquet(f"{state}/rows")
    return rows.join(latest, keys + ["batch_id"], "left_semi").drop("batch_id")


def stream_aggregate(sums: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep an aggregation of a stream current: each micro-batch writes the keys it changed under its own id."""

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = sums.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def current_aggregate(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The row that the latest batch wrote for each key."""
    rows = spark.read.parquet(out)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest")).select(*keys, "_latest.*")


def board_state(laps: DataFrame) -> DataFrame:
    """Per car and race: the highest lap with its lowest race time, the best lap time and the laps with a stop."""
    lap_time = parse_decimal("laptime")
    return laps.groupBy("race_id", "driver_id").agg(
        # The largest pair has the highest lap and, on it, the lowest race time; a missing time is less than any other.
        F.max(F.struct(F.col("lapno").alias("lap"), (-parse_decimal("racetime")).alias("clock"))).alias("last"),
        F.min(F.when(lap_time > 0, lap_time)).alias("best_lap_s"),
        F.collect_set(F.when(positive("pitstopduration"), F.col("lapno"))).alias("stops"),
    )


def timing_board(state: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every car's place, by lap and then race time; cars without a race time come after the others on their lap."""
    race = Window.partitionBy("race_id").orderBy(F.desc("lap"), F.asc_nulls_last("race_time_s"))
    cars = state.withColumn("lap", F.col("last.lap")).withColumn("race_time_s", -F.col("last.clock"))
    codes = drivers.select(F.col("id").alias("driver_id"), F.col("initials").alias("driver_code"))
    return cars.withColumn("place", F.rank().over(race).cast("long")).join(codes, "driver_id", "left").select(
        "race_id", "driver_id", "driver_code", "place", "lap", "race_time_s", "best_lap_s", F.size("stops").cast("long").alias("n_stops"),
    )


# Per-key computations for the live queries.

def live_stint_models(clean: DataFrame) -> DataFrame:
    return S.stint_models(S.stints(clean))


def live_backtest_totals(clean: DataFrame) -> DataFrame:
    return C.backtest_totals(S.stints(clean))


def live_pit_stops(clean: DataFrame) -> DataFrame:
    return X.pit_stops(S.stint_segments(clean)).select(
        "race_id", "driver_code", "lap", "pitstopduration", "rolling_med", "pit_loss_est_s"
    )


def rank_current_pace(current: DataFrame, k: int = P.DEFAULT_K) -> DataFrame:
    """Top ``k`` series per race from the current per-series means."""
    return (
        P.pace_rank(current)
        .filter(F.col("rank") <= k)
        .select("race_id", "rank", "driver_code", "mean_lap_s", "n_laps")
    )


SERIES_KEYS = list(SERIES)
