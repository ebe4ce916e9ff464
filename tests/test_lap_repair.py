"""Lap times rebuilt from the race clock, on rows made up for the test."""

from __future__ import annotations

from lapline.operators.repair import repaired_lap_times


def test_repeated_missing_and_conflicting_laps_before(spark):
    rows = [
        # race, driver, lap, position, lap time, race time
        (1, 1, 1, 1, "DNF", "90.5"), (1, 1, 2, 1, "--", " 180.75 "), (1, 1, 3, 1, "80.0", None), (1, 1, 4, 1, "0", "350.0"),
        (1, 2, 1, 2, "90.0", "90.0"), (1, 2, 1, 2, "90.0", "90.0"), (1, 2, 1, 2, "90.0", "NaN"), (1, 2, 2, 2, None, "181.0"), (1, 2, 2, 2, None, "181.0"),
        (1, 3, 1, 3, "91.0", "91.0"), (1, 3, 1, 3, "92.0", "92.0"), (1, 3, 2, 3, None, "183.0"),
        (1, 4, 2, 4, "inf", "183.0"), (1, 4, 3, 4, "-1", "183.0"), (1, 4, 5, 4, None, None),
    ]
    laps = spark.createDataFrame(rows, "race_id long, driver_id long, lapno long, position long, laptime string, racetime string")
    found = sorted((r["driver_id"], r["lap"], r["lap_time_s"], r["rebuilt"]) for r in repaired_lap_times(laps).collect())
    assert found == [
        (1, 1, 90.5, True), (1, 2, 90.25, True), (1, 3, 80.0, False),
        (2, 1, 90.0, False), (2, 1, 90.0, False), (2, 1, 90.0, False), (2, 2, 91.0, True), (2, 2, 91.0, True),
        (3, 1, 91.0, False), (3, 1, 92.0, False),
    ]
