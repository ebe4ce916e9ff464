"""Tyre wear against one least-squares problem over all laps, cars and races."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapline.operators.wear import tyre_wear, wear_samples
from lapline.plans import batch


def direct_wear(rows: list[tuple]) -> dict[str, tuple[int, float, float]]:
    """Laps, pace when new and wear of each compound, from rows of (race, driver, compound, lap, age, time)."""
    cars, compounds, races = sorted({r[:2] for r in rows}), sorted({r[2] for r in rows}), sorted({r[0] for r in rows})
    n, k = len(cars), len(compounds)
    system = np.zeros((len(rows) + 2 * k + len(races), n + 2 * k + len(races)))
    for i, (race, driver, compound, lap, age, _) in enumerate(rows):
        c = compounds.index(compound)
        system[i, cars.index((race, driver))] = system[i, n + c] = 1
        system[i, n + k + c], system[i, n + 2 * k + races.index(race)] = age, lap
    system[len(rows):, n:] = np.eye(2 * k + len(races))
    times = np.array([r[5] for r in rows])
    found = np.linalg.lstsq(system, np.concatenate([times, np.zeros(2 * k + len(races))]), rcond=None)[0]
    return {c: (sum(r[2] == c for r in rows), found[n + i] + times.mean(), found[n + k + i]) for i, c in enumerate(compounds)}


def as_dict(found) -> dict[str, tuple[int, float, float]]:
    return {r["compound"]: (r["n_laps"], r["new_s"], r["wear_s"]) for r in found.collect()}


def test_wear_matches_a_direct_solution(spark, data_dir):
    samples = wear_samples(batch.clean_laps(spark, f"{data_dir}/sf0.001"))
    expected = direct_wear([tuple(r) for r in samples.collect()])
    found = as_dict(tyre_wear(samples))
    assert found.keys() == expected.keys()
    for compound in found:
        assert found[compound] == pytest.approx(expected[compound], rel=1e-6)


def test_a_slow_race_leaves_wear_unchanged(spark, data_dir):
    samples = wear_samples(batch.clean_laps(spark, f"{data_dir}/sf0.001"))
    slower = samples.withColumn("lap_time_s", F.col("lap_time_s") + F.when(F.col("race_id") == 1, 40.0).otherwise(0.0))
    wear = {c: v[2] for c, v in as_dict(tyre_wear(samples)).items()}
    assert {c: v[2] for c, v in as_dict(tyre_wear(slower)).items()} == pytest.approx(wear, rel=1e-6)


def test_samples_by_hand_and_none_at_all(spark):
    columns = "race_id long, driver_id long, compound string, lap long, tireage double, lap_time_s double, is_pit boolean"
    rows = [(1, 1, "A2", 1, 1.0, 90.0, False), (1, 1, "A2", 2, 2.0, 91.0, False), (1, 1, "A2", 3, None, 91.0, False),
            (1, 1, "A2", 4, 4.0, 94.0, False), (1, 1, "A2", 5, 5.0, 90.5, True), (1, 1, "UNK", 6, 1.0, 90.0, False)]
    samples = wear_samples(spark.createDataFrame(rows, columns))
    assert sorted(r["lap"] for r in samples.collect()) == [1, 2]
    assert tyre_wear(samples.limit(0)).count() == 0
