"""The hand-worked race: stints, fits, pit losses, totals, ranking, box statistics, cautions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import fixture_tables as fx
from lapline.operators import laps as L
from lapline.operators import pace as P
from lapline.operators import races as R
from lapline.operators import scoring as C
from lapline.operators import stints as S


@pytest.fixture(scope="module")
def clean(spark):
    return L.clean_laps(fx.laps(spark), fx.drivers(spark), fx.races(spark)).cache()


@pytest.fixture(scope="module")
def rollup(clean):
    return S.stints(clean).cache()


def approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


# driver, stint, compound, start, end, total_laps, avg, pit_loss_est, points, base, deg, pit_loss
EXPECTED_STINTS = [
    ("AAA", 1, "A3", 1, 5, 5, 96.5, 19.75, 3, 89.5, 0.5, 21.5),
    ("AAA", 2, "A2", 6, 9, 3, 92.25, None, 3, 91.75, 0.25, None),
    ("BBB", 1, "A3", 1, 1, 1, 91.0, None, 1, 91.0, 0.0, 22.0),
    ("BBB", 2, "A3", 2, 3, 2, 91.5, None, 2, 90.0, 1.0, 22.0),
    ("BBB", 3, "UNK", 4, 4, 1, 93.0, None, 1, 93.0, 0.0, 22.0),
    ("BBB", 4, "A3", 5, 5, 1, 115.0, 21.5, 1, 115.0, 0.0, 23.0),
    ("BBB", 5, "A2", 6, 6, 1, 94.0, 0.0, 1, 94.0, 0.0, None),
    ("CCC", 1, "A4", 1, 2, 2, 115.0, 0.0, 2, 130.0, -10.0, 20.0),
    ("CCC", 2, "A3", 3, 3, 1, 95.0, None, 1, 95.0, 0.0, None),
    ("DDD", 1, "A3", 1, 3, 3, 91.0, None, 2, 90.0, 0.0, None),
]


def test_clean_drops_invalid_lap_and_fills_compound(clean):
    assert clean.count() == 20
    bbb4 = clean.filter((F.col("driver_code") == "BBB") & (F.col("lap") == 4)).first()
    assert bbb4["compound"] == "UNK" and bbb4["nextcompound"] == ""
    assert clean.filter("is_pit").count() == 4


def test_stint_table_and_models(rollup):
    got = {(r["driver_code"], r["stint_no"]): r for r in rollup.collect()}
    assert len(got) == len(EXPECTED_STINTS)
    for code, n, comp, start, end, total, avg, est, pts, base, deg, pit in EXPECTED_STINTS:
        r = got[(code, n)]
        assert (r["compound"], r["start_lap"], r["end_lap"], r["total_laps"]) == (comp, start, end, total)
        assert r["pit_lap"] == end
        assert approx(r["avg_lap_s"], avg) and approx(r["pit_loss_est_s"], est)
        assert r["n_points"] == pts and approx(r["base_pace"], base) and approx(r["deg_rate"], deg)
        assert approx(r["pit_loss"], pit), (code, n, r["pit_loss"], pit)


def test_backtest_totals(rollup):
    expected = {"AAA": (759.25, 750.0, -9.25, -1.2183), "BBB": (576.0, 663.0, 87.0, 15.1042),
                "CCC": (325.0, 365.0, 40.0, 12.3077), "DDD": (273.0, 270.0, -3.0, -1.0989)}
    got = {r["driver_code"]: r for r in C.backtest_totals(rollup).collect()}
    for code, (real, pred, diff, pct) in expected.items():
        r = got[code]
        assert approx(r["real_s"], real) and approx(r["predicted_s"], pred)
        assert approx(r["diff_s"], diff) and approx(r["pct"], pct)


def test_closed_form_totals_equal_expanded_laps(rollup):
    models = S.stint_models(rollup)
    expanded = {(r[0], r[1]): r[2] for r in C.predicted_laps(models).groupBy("race_id", "driver_code")
                .agg(F.sum("predicted_s")).collect()}
    for r in C.backtest_totals(rollup).collect():
        assert approx(r["predicted_s"], expanded[(r["race_id"], r["driver_code"])], 1e-9)


def test_rolling_median_and_predicted_laps(clean, rollup):
    aaa = S.pit_loss_estimate(clean).filter(F.col("driver_code") == "AAA").orderBy("lap")
    assert [r["rolling_med"] for r in aaa.collect()] == [90.5, 90.75, 91, 92, 92.25, 92.25, 92.375, 92.25]
    pred = C.predicted_laps(S.stint_models(rollup)).filter(F.col("driver_code") == "AAA").orderBy("stint_no", "i")
    assert [r["predicted_s"] for r in pred.collect()] == pytest.approx([89.5, 90, 90.5, 91, 113, 91.75, 92, 92.25])


def test_actual_vs_predicted_pairs_by_position(clean):
    samples = S.stint_fit_sample(S.stint_segments(clean))
    aaa = C.actual_vs_predicted(samples).filter(F.col("driver_code") == "AAA").orderBy("seq").collect()
    assert [r["lap"] for r in aaa] == [1, 2, 3, 4, 5, 6, 8, 9]
    assert [r["predicted_s"] for r in aaa] == pytest.approx([89.5, 90, 90.5, 91, 113, 91.75, 92, 92.25])


def test_fastest_drivers(clean):
    got = [(r["rank"], r["driver_code"], r["mean_lap_s"]) for r in P.fastest_drivers(clean).orderBy("rank").collect()]
    assert [g[1] for g in got] == ["DDD", "AAA", "BBB", "CCC"]
    assert [g[2] for g in got] == pytest.approx([91, 94.90625, 96, 108.33333], abs=1e-4)


def test_box_statistics(clean):
    got = {r["driver_code"]: r for r in P.lap_time_distribution(clean).collect()}
    assert set(got) == {"AAA", "BBB"}
    a, b = got["AAA"], got["BBB"]
    assert (a["q1"], a["median"], a["q3"], a["whisker_low"], a["whisker_high"]) == (92, 92.25, 92.5, 92, 92.5)
    assert a["outliers"] == [91.0, 112.0]
    assert (b["q1"], b["median"], b["q3"], b["whisker_low"], b["whisker_high"]) == (93.5, 94, 104.5, 93, 115)
    assert b["outliers"] == []


def test_driver_trace_cautions(spark, clean):
    trace = P.driver_trace(clean, fx.fcyphases(spark)).filter(F.col("driver_code") == "AAA").orderBy("lap")
    got = {r["lap"]: r["cautions"] for r in trace.collect()}
    assert got[3] == ["SC"] and got[4] == ["SC"] and got[5] == ["SC", "VSC"]
    assert all(got[lap] == [] for lap in (1, 2, 6, 8, 9))
    assert trace.count() == 8


def test_race_pick(spark):
    races = fx.races(spark)
    pick = {r["season"]: r for r in R.race_pick(races, "%marina%").collect()}
    assert pick[2018]["race_id"] == 2 and pick[2018]["matched"]
    for pattern in ("%nowhere%", None, ""):
        p = {r["season"]: r for r in R.race_pick(races, pattern).collect()}
        assert p[2018]["race_id"] == 1 and not p[2018]["matched"]
    assert 2020 not in pick


def test_like_pattern_has_no_escape_character(spark):
    rows = [(1, "2018-01-01", 2018, "A\\B_C", None, None, 1, 1, 1.0)]
    races = spark.createDataFrame(rows, fx.RACES)
    assert R.race_pick(races, "a\\b%").first()["matched"]


def test_grid_left_join_keeps_driver_without_starter_row(spark):
    grid = L.laps_with_grid(fx.laps(spark), fx.drivers(spark), fx.races(spark), fx.starterfields(spark))
    ddd = grid.filter(F.col("driver_code") == "DDD").collect()
    assert len(ddd) == 3 and all(r["gridposition"] is None and r["team"] is None for r in ddd)
    assert grid.count() == 21
