"""Export and quarantine jobs that write files and return what they wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapline.operators import laps as L
from lapline.session import work_dir
from lapline.sinks.exports import (
    export_incrementally,
    latest_exports,
    race_csv_rows,
    read_race_csv,
    rows_of_tags,
    write_race_csv,
)
from lapline.sources.tables import TimingTables


def _csv_rows(spark: SparkSession, root: str) -> DataFrame:
    t = TimingTables(spark, root)
    return race_csv_rows(L.clean_laps(t.laps, t.drivers, t.races), t.starterfields)


def race_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every race's CSV folder and return the files read back."""
    out = out or work_dir(spark, "race_csv_export")
    write_race_csv(_csv_rows(spark, root), out)
    return read_race_csv(spark, out)


def incremental_csv_export(spark: SparkSession, root: str, out: str | None = None,
                           n_batches: int = 4, stop_after: int | None = None) -> DataFrame:
    """Export race folders batch by batch with a progress record, and read them back.

    Rerunning with the same ``out`` resumes: recorded races with unchanged
    input are skipped, the rest are written.
    """
    out = out or work_dir(spark, "incremental_csv_export")
    export_incrementally(spark, _csv_rows(spark, root), f"{out}/csv", f"{out}/progress", n_batches, stop_after)
    live = latest_exports(spark, f"{out}/progress").filter("fingerprint is not null")
    return rows_of_tags(read_race_csv(spark, f"{out}/csv"), live).select(
        "race_tag", "race_id", "driver_code", "lap", "position", "lap_time_s"
    )


def lap_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store clean laps under ``clean`` and the laps that cleaning drops under ``quarantine``; return the latter."""
    out = out or work_dir(spark, "lap_quarantine")
    t = TimingTables(spark, root)
    L.clean_laps(t.laps, t.drivers, t.races).write.parquet(f"{out}/clean")
    L.lap_quarantine(t.laps, t.drivers, t.races).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")
