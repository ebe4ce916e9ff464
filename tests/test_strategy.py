"""Tyre plans against every possible plan, and driver ratings against a direct solution."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixture_tables import drivers, laps, races
from lapline.operators.laps import clean_laps
from lapline.operators.ratings import driver_effects
from lapline.operators.scoring import predicted_laps

LINES = "race_id long, compound string, base_pace double, deg_rate double, longest long"


def stint_s(line, laps_run: int) -> float:
    return sum(line[2] + line[3] * i for i in range(laps_run))


def every_plan(lines: list[tuple], distance: int):
    """All lists of (line, laps) that add up to the distance."""
    if not distance:
        yield []
    for line, n in product(lines, range(1, distance + 1)):
        if n <= line[4]:
            for rest in every_plan(lines, distance - n):
                yield [(line, n), *rest]


def direct_effects(pairs: dict[tuple[int, int], float]) -> dict[int, float]:
    """Pace of each driver from one least-squares problem over all effects."""
    race_ids, driver_ids = (sorted({k[i] for k in pairs}) for i in (0, 1))
    n = len(race_ids)
    system = np.zeros((len(pairs) + len(driver_ids), n + len(driver_ids)))
    for row, (race, driver) in enumerate(pairs):
        system[row, race_ids.index(race)] = system[row, n + driver_ids.index(driver)] = 1
    system[len(pairs):, n:] = np.eye(len(driver_ids))
    solution = np.linalg.lstsq(system, np.array([*pairs.values(), *[0.0] * len(driver_ids)]), rcond=None)[0]
    return dict(zip(driver_ids, solution[n:] + np.mean(list(pairs.values()))))


def test_ratings_match_a_direct_solution(spark):
    rng = np.random.default_rng(6)
    # Drivers 0 to 19 meet in a chain of races, 30 to 34 only each other, and 40 drove alone.
    pairs = {(race, driver): 80 + race + 0.3 * driver + float(rng.normal()) for race in range(18) for driver in range(race, race + 3)}
    pairs |= {(race, driver): 95 + float(rng.normal()) for race in (50, 51) for driver in range(30, 35)} | {(60, 40): 70.0}
    table = spark.createDataFrame([(*k, v) for k, v in pairs.items()], "race_id long, driver_id long, pace_s double")
    found = {r["driver_id"]: r["pace_s"] for r in driver_effects(table).collect()}
    assert found == pytest.approx(direct_effects(pairs), rel=1e-5)
    slower = table.withColumn("pace_s", F.col("pace_s") + F.when(F.col("race_id") == 3, 40.0).otherwise(0.0))
    moved = {r["driver_id"]: r["pace_s"] for r in driver_effects(slower).collect()}
    assert {d: moved[d] - moved[0] for d in moved} == pytest.approx({d: found[d] - found[0] for d in found}, abs=1e-3)
    assert driver_effects(table.limit(0)).count() == 0


def test_ratings_job_uses_medians_of_clean_laps(spark, data_dir):
    from lapline.plans import batch

    root = f"{data_dir}/sf0.001"
    times: dict[tuple[int, int], list[float]] = {}
    for r in batch.clean_laps(spark, root).select("race_id", "driver_id", "lap_time_s").collect():
        times.setdefault((r[0], r[1]), []).append(r[2])
    expected = direct_effects({k: float(np.median(v)) for k, v in times.items()})
    rows = batch.driver_pace_ratings(spark, root).collect()
    assert {r["driver_id"]: r["pace_s"] for r in rows} == pytest.approx(expected, rel=1e-5)
