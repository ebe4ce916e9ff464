"""Plans whose cost must not outgrow the input: what they join on, filter first and exchange."""

from __future__ import annotations

from lapline.operators import duels, laps, stints
from lapline.sinks.exports import rows_of_tags

LAP = "race_id long, driver_id long, driver_code string, lap long, position long, lap_time_s double, is_pit boolean"


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_rows_stay_in_place_when_tags_are_few(spark):
    rows = spark.createDataFrame([("A_2019", 1), (None, 2), ("B_2019", 3)], "race_tag string, lap long")
    found = rows_of_tags(rows, spark.createDataFrame([("A_2019",), (None,)], "race_tag string"))
    assert "hashpartitioning" not in planned(found) and sorted(r["lap"] for r in found.collect()) == [1, 2]


def test_stints_meet_laps_on_equal_lap_numbers(spark):
    clean = spark.createDataFrame([(1, 1, "AAA", n, 1, 90.0, False) for n in (1, 2, 3)], LAP)
    rollup = spark.createDataFrame([(1, "AAA", 1, 1, 2), (1, "AAA", 2, 2, 3)],
                                   "race_id long, driver_code string, stint_no long, start_lap long, end_lap long")
    found = stints.stint_laps(rollup, clean)
    assert sorted((r["stint_no"], r["lap"]) for r in found.collect()) == [(1, 1), (1, 2), (2, 2), (2, 3)]
    joins = [line for line in optimized(found).splitlines() if "Join Inner" in line]
    assert joins and not any(">=" in line or "<=" in line for line in joins)


def test_passes_exchange_the_laps_once_by_lap(spark):
    rows = spark.createDataFrame([(1, 1, 1, 1, None)], "race_id long, driver_id long, lapno long, position long, pitstopduration double")
    assert planned(duels.track_passes(rows)).count("Exchange hashpartitioning") == 3


def test_undercuts_share_the_laps_among_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(laps, "LAPS_PER_TASK", 4)
    places = {1: [2, 1, 1, 2], 2: [2, 2, 2, 1], 3: [5, 5, 3, 1]}
    stops = {1: 3, 2: 3, 3: 2}
    clean = spark.createDataFrame(
        [(1, car, "AAA", lap, place, 90.0, lap == stops[car]) for car, held in places.items() for lap, place in enumerate(held, 1)], LAP)
    found = duels.undercut_duels(clean)
    assert sorted(map(tuple, found.collect())) == [(1, 3, 1, 2, 3, True), (1, 3, 2, 2, 3, False)]
    plan = [line for line in planned(found).partition("Initial Plan")[0].splitlines() if line.strip()]
    exchanges = [n for n, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    assert exchanges and all(", 4)" in plan[n] and "partial_" not in plan[n + 1] for n in exchanges)


def test_reasons_are_sought_for_dropped_laps_only(spark):
    rows = spark.createDataFrame([(1, 1, 1, 1, "90.5"), (1, 2, 1, 1, "x"), (1, 3, 1, 1, "0"), (1, 4, 1, 1, None), (2, 1, 1, 1, "90"), (1, 5, 1, 2, "90")],
                                 "race_id long, lapno long, position long, driver_id long, laptime string")
    known = spark.createDataFrame([(1,)], "id long")
    found = laps.lap_quarantine(rows, known, known)
    assert sorted((r["race_id"], r["lapno"], r["reason"]) for r in found.collect()) == [
        (1, 2, "bad_laptime"), (1, 3, "not_positive"), (1, 4, "bad_laptime"), (1, 5, "unknown_driver"), (2, 1, "unknown_race")]
    filters = [line for line in optimized(found).splitlines() if "Filter" in line]
    assert filters and not any("CASE WHEN" in line for line in filters)
