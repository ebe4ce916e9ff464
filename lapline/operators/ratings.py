"""Driver ratings over all seasons, from races that each driver shared with others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lapline.session import work_dir

#: A rating differs from the exact one by at most this share of the mean lap time.
PRECISION = 1e-6


def race_paces(clean: DataFrame) -> DataFrame:
    """Median clean lap time of every driver in every race."""
    return clean.groupBy("race_id", "driver_id").agg(F.percentile("lap_time_s", F.lit(0.5)).alias("pace_s"))


def driver_effects(paces: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``n_races`` and ``pace_s`` of each driver, from ``paces`` (race_id, driver_id, pace_s).

    Each pace is taken as the sum of a race's and a driver's effect. The
    effects minimise the squared misses plus the squared driver effects, so a
    driver with few races stays near the mean. ``pace_s`` is the driver's
    effect on top of the mean of all paces.

    The race effects follow from the driver effects, which leaves one linear
    system over drivers. Conjugate gradients solve it: a step sends each
    driver's value to its races and their means back, two sums over the pairs.
    No solution is farther from the exact one than its residual is long, as no
    eigenvalue of the system is below 1, and that is the rule to stop. Each
    step is written to the shared folder.
    """
    spark, folder = paces.sparkSession, work_dir(paces.sparkSession, "ratings")
    paces.write.parquet(f"{folder}/paces")
    paces = spark.read.parquet(f"{folder}/paces")
    pairs = paces.select("race_id", "driver_id")
    mean = paces.agg(F.avg("pace_s")).first()[0] or 0.0

    def race_means(values: DataFrame, value: str) -> DataFrame:
        """For each driver the sum of its races' means of a value."""
        of_race = values.groupBy("race_id").agg(F.avg(value).alias("_mean"))
        return pairs.join(of_race, "race_id").groupBy("driver_id").agg(F.sum("_mean").alias("of_races"))

    own = paces.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n_races"), F.sum("pace_s").alias("own"))
    start = own.join(race_means(paces, "pace_s"), "driver_id").select(
        "driver_id", "n_races", F.lit(0.0).alias("effect"), (F.col("own") - F.col("of_races")).alias("rest"), F.lit(0.0).alias("toward"),
    )
    start.write.parquet(f"{folder}/0")
    state, step, scale = spark.read.parquet(f"{folder}/0"), 0, F.col("n_races") + 1
    length, weight = state.agg(F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / scale)).first()
    turn = 0.0
    while length and length > (precision * mean) ** 2:
        step += 1
        state = state.withColumn("toward", F.col("rest") / scale + F.lit(turn) * F.col("toward"))
        back = race_means(pairs.join(state.select("driver_id", "toward"), "driver_id"), "toward")
        moved = state.join(back, "driver_id").withColumn("change", scale * F.col("toward") - F.col("of_races")).drop("of_races")
        sums = Observation()
        moved.observe(sums, F.sum(F.col("toward") * F.col("change")).alias("along")).write.parquet(f"{folder}/{step}")
        size = weight / sums.get["along"]
        state = spark.read.parquet(f"{folder}/{step}").select(
            "driver_id", "n_races", (F.col("effect") + size * F.col("toward")).alias("effect"), (F.col("rest") - size * F.col("change")).alias("rest"), "toward",
        )
        before = weight
        length, weight = state.agg(F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / scale)).first()
        turn = weight / before
    return state.select("driver_id", "n_races", (F.col("effect") + F.lit(mean)).alias("pace_s"))


def driver_pace_ratings(clean: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Every driver's pace, allowing for which races each one drove and against whom; lower is faster."""
    names = clean.groupBy("driver_id").agg(F.first("driver_name").alias("driver_name"))
    return driver_effects(race_paces(clean), precision).join(names, "driver_id").select("driver_id", "driver_name", "n_races", "pace_s")
