"""Tyre wear over all seasons, told apart from fuel burn, car and race."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapline.session import work_dir

#: A lap this much slower than the median on its tyres says nothing about wear.
SLOW_S = 3.0
WEAR = "compound string, n_laps long, new_s double, wear_s double"


def wear_samples(clean: DataFrame, slow_s: float = SLOW_S) -> DataFrame:
    """Laps that show tyre wear: no stops, known tyre and age, and less than ``slow_s`` above the median of car and compound."""
    tyre = Window.partitionBy("race_id", "driver_id", "compound")
    with_median = clean.repartition("race_id", "driver_id").withColumn("_median", F.percentile("lap_time_s", F.lit(0.5)).over(tyre))
    return with_median.filter(
        ~F.col("is_pit") & F.col("tireage").isNotNull() & (F.col("compound") != "UNK") & (F.col("lap_time_s") < F.col("_median") + slow_s)
    ).select("race_id", "driver_id", "compound", "lap", "tireage", "lap_time_s")


def _products(groups: DataFrame) -> DataFrame:
    """Sums over all groups of the products of two compounds' ``x`` and ``y``, each divided by the group's ``weight``.

    ``groups`` holds ``tyres``, a list of (compound, x, y) with one entry for each compound that the group ran.
    """
    pairs = groups.select("weight", "tyres", F.explode("tyres").alias("a")).select("weight", "a", F.explode("tyres").alias("b"))
    product = lambda a, b: F.sum(F.col(f"a.{a}") * F.col(f"b.{b}") / F.col("weight")).alias(a + b)
    return pairs.groupBy(F.col("a.compound").alias("a"), F.col("b.compound").alias("b")).agg(
        product("x", "x"), product("x", "y"), product("y", "x"), product("y", "y")
    )


def tyre_wear(samples: DataFrame) -> DataFrame:
    """Each compound's pace when new (``new_s``) and the time that a lap of age costs (``wear_s``).

    A lap time is the sum of a level for each car and race, a level and a slope
    over tyre age for each compound, and a slope over the lap number for each
    race, which takes up the fuel burnt. The squared misses plus the squares of
    all but the cars' levels are minimised.

    Given the compounds' values, the best level of a car and the best slope of
    a race are plain quotients of sums. Putting them in leaves a linear system
    with two unknowns for each compound, whose cells Spark sums over cars and
    races. Only those cells reach the driver, so their number depends on the
    number of compounds, not on laps, cars or races.
    """
    spark = samples.sparkSession
    path = work_dir(spark, "tyre-wear")
    car = Window.partitionBy("race_id", "driver_id")
    lap, time = F.col("_lap"), F.col("_time")
    centred = samples.withColumn("_lap", F.col("lap") - F.avg("lap").over(car)).withColumn("_time", F.col("lap_time_s") - F.avg("lap_time_s").over(car))
    centred.groupBy("race_id", "driver_id", "compound").agg(
        F.count(F.lit(1)).alias("n"), F.sum("tireage").alias("age"), F.sum(F.col("tireage") ** 2).alias("age2"), F.sum("lap_time_s").alias("total_s"),
        F.sum(lap).alias("lap"), F.sum(lap * F.col("tireage")).alias("lap_age"), F.sum(time).alias("time"), F.sum(time * F.col("tireage")).alias("time_age"),
        F.sum(lap * lap).alias("lap_lap"), F.sum(lap * time).alias("lap_time"),
    ).write.parquet(path)
    tyres = spark.read.parquet(path)

    entry = lambda x, y: F.collect_list(F.struct("compound", F.col(x).cast("double").alias("x"), F.col(y).alias("y"))).alias("tyres")
    cars = tyres.groupBy("race_id", "driver_id").agg(F.sum("n").alias("weight"), entry("n", "age"))
    sums = [F.sum(c).alias(c) for c in ("lap", "lap_age", "lap_lap", "lap_time")]
    races = tyres.groupBy("race_id", "compound").agg(*sums).groupBy("race_id").agg(
        (F.sum("lap_lap") + 1).alias("weight"), F.sum("lap_time").alias("lap_time"), entry("lap", "lap_age")
    )
    own = tyres.groupBy("compound").agg(*[F.sum(c).alias(c) for c in ("n", "age", "age2", "total_s", "time", "time_age")]).orderBy("compound").collect()
    if not own:
        return spark.createDataFrame([], WEAR)
    place = {r["compound"]: 2 * i for i, r in enumerate(own)}
    system, right = np.eye(2 * len(own)), np.zeros(2 * len(own))
    for r in own:
        at = slice(place[r["compound"]], place[r["compound"]] + 2)
        system[at, at] += [[r["n"], r["age"]], [r["age"], r["age2"]]]
        right[at] += [r["time"], r["time_age"]]
    for r in _products(cars).unionByName(_products(races)).collect():
        a, b = place[r["a"]], place[r["b"]]
        system[a:a + 2, b:b + 2] -= [[r["xx"], r["xy"]], [r["yx"], r["yy"]]]
    slopes = races.select(F.explode("tyres").alias("t"), (F.col("lap_time") / F.col("weight")).alias("slope"))
    for r in slopes.groupBy("t.compound").agg(F.sum(F.col("t.x") * F.col("slope")).alias("x"), F.sum(F.col("t.y") * F.col("slope")).alias("y")).collect():
        right[place[r["compound"]]:place[r["compound"]] + 2] -= [r["x"], r["y"]]
    solution = np.linalg.solve(system, right)
    mean = sum(r["total_s"] for r in own) / sum(r["n"] for r in own)
    return spark.createDataFrame(
        [(r["compound"], r["n"], float(mean + solution[2 * i]), float(solution[2 * i + 1])) for i, r in enumerate(own)], WEAR
    )
