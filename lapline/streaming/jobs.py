"""Live jobs over a folder of timing tables: ``laps`` is read as a stream, the rest as tables.

Each job runs its stream until every available lap file is consumed
(``availableNow``) and returns the current result read back from storage.
Pass ``out`` to keep state and checkpoint across runs: a rerun resumes where
the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapline.operators import laps as L
from lapline.operators import pace as P
from lapline.session import checkpoint_root, work_dir
from lapline.sources.tables import TimingTables, is_folder, table_path
from lapline.streaming import live as V

CLEAN_STREAM_COLUMNS = ["race_id", "driver_code", "lap", "position", "lap_time_s", "compound", "tireage", "is_pit"]


def _setup(spark: SparkSession, root: str, name: str, out: str | None, laps_path: str | None,
           files_per_batch: int | None):
    checkpoint_root(spark)
    out = out or work_dir(spark, name)
    t = TimingTables(spark, root)
    if laps_path:
        stream = V.lap_stream(spark, laps_path, "*.parquet", files_per_batch)
    elif is_folder(spark, table_path(root, "laps")):
        stream = V.lap_stream(spark, table_path(root, "laps"), "*.parquet", files_per_batch)
    else:
        stream = V.lap_stream(spark, root, "laps.parquet", files_per_batch)
    return t, stream, out


def live_clean_laps_stream(spark: SparkSession, root: str, out: str | None = None, laps_path: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    t, stream, out = _setup(spark, root, "live_clean_laps_stream", out, laps_path, files_per_batch)
    V.stream_clean_laps(stream, t.drivers, t.races, f"{out}/rows", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows").select(*CLEAN_STREAM_COLUMNS)


def live_driver_trace_stream(spark: SparkSession, root: str, out: str | None = None, laps_path: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    t, stream, out = _setup(spark, root, "live_driver_trace_stream", out, laps_path, files_per_batch)
    V.stream_driver_trace(stream, t.drivers, t.races, t.fcyphases, f"{out}/rows", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows").drop("batch_id")


def _recompute_job(spark, root, name, compute, keys, out, laps_path, files_per_batch) -> DataFrame:
    t, stream, out = _setup(spark, root, name, out, laps_path, files_per_batch)
    V.stream_recompute(stream, t.drivers, t.races, compute, keys, f"{out}/state", f"{out}/checkpoint")
    return V.current_rows(spark, f"{out}/state", keys)


def live_stint_models_stream(spark: SparkSession, root: str, out: str | None = None, laps_path: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    return _recompute_job(spark, root, "live_stint_models_stream", V.live_stint_models, V.SERIES_KEYS,
                          out, laps_path, files_per_batch)


def live_backtest_totals_stream(spark: SparkSession, root: str, out: str | None = None,
                                laps_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    return _recompute_job(spark, root, "live_backtest_totals_stream", V.live_backtest_totals, V.SERIES_KEYS,
                          out, laps_path, files_per_batch)


def live_pit_stops_stream(spark: SparkSession, root: str, out: str | None = None, laps_path: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    return _recompute_job(spark, root, "live_pit_stops_stream", V.live_pit_stops, V.SERIES_KEYS,
                          out, laps_path, files_per_batch)


def live_fastest_drivers_stream(spark: SparkSession, root: str, out: str | None = None,
                                laps_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running top four per race: the mean pace of each series is kept current, and ranked when read."""
    t, stream, out = _setup(spark, root, "live_fastest_drivers_stream", out, laps_path, files_per_batch)
    V.stream_aggregate(P.series_pace(L.clean_laps(stream, t.drivers, t.races)), f"{out}/rows", f"{out}/checkpoint")
    return V.rank_current_pace(V.current_aggregate(spark, f"{out}/rows", V.SERIES_KEYS))


def live_timing_board_stream(spark: SparkSession, root: str, out: str | None = None, laps_path: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """The timing board of every race: each car's place, lap, race time, best lap and stops."""
    t, stream, out = _setup(spark, root, "live_timing_board_stream", out, laps_path, files_per_batch)
    V.stream_aggregate(V.board_state(stream), f"{out}/rows", f"{out}/checkpoint")
    return V.timing_board(V.current_aggregate(spark, f"{out}/rows", ["race_id", "driver_id"]), t.drivers)
