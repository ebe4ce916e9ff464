"""Lap times rebuilt from the race clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapline.functions import parse_decimal, positive_number_text


def repaired_lap_times(laps: DataFrame) -> DataFrame:
    """Every lap whose time is known or follows from the race times of this lap and the one before.

    Only laps without a usable time look for the lap before them. They are left
    out if it has no race time or several different ones, or if the difference
    is not above 0. The first lap is counted from 0.
    """
    rows = laps.select("race_id", "driver_id", F.col("lapno").alias("lap"), "position", "laptime", "racetime")
    known = F.coalesce(positive_number_text("laptime"), F.lit(False))
    kept = rows.filter(known).withColumn("lap_time_s", F.col("laptime").try_cast("double"))
    broken = rows.filter(~known).withColumn("clock", parse_decimal("racetime")).filter("clock is not null")

    before = broken.filter("lap != 1").select("race_id", "driver_id", (F.col("lap") - 1).alias("lap")).distinct()
    clocks = rows.join(before, ["race_id", "driver_id", "lap"], "left_semi").withColumn("clock", parse_decimal("racetime"))
    agreed = clocks.groupBy("race_id", "driver_id", (F.col("lap") + 1).alias("lap")).agg(
        F.min("clock").alias("since"), F.max("clock").alias("_latest")
    ).filter("since = _latest").drop("_latest")
    since = F.when(F.col("lap") == 1, F.lit(0.0)).otherwise(F.col("since"))
    rebuilt = broken.join(agreed, ["race_id", "driver_id", "lap"], "left").withColumn("lap_time_s", F.col("clock") - since).filter("lap_time_s > 0")
    columns = ["race_id", "driver_id", "lap", "position", "lap_time_s"]
    return kept.select(*columns, F.lit(False).alias("rebuilt")).unionByName(rebuilt.select(*columns, F.lit(True).alias("rebuilt")))
