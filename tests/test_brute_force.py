"""Random small races: the Spark chain against a plain-Python version of the same rules."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest

from lapline.operators import laps as L
from lapline.operators import scoring as C
from lapline.operators import stints as S
from lapline.sources.schemas import DRIVERS, LAPS, RACES


def random_laps(seed: int):
    """Made-up laps for three cars, with gaps, missing values, NaN stops and repeated rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for car in (1, 2, 3):
        age = 0
        compound = "A2"
        for lap in range(1, int(rng.integers(5, 30))):
            age += 1
            stop = None
            if rng.random() < 0.12:
                stop = float(rng.choice([20.0 + rng.random() * 5, float("nan"), 0.0]))
            t = 90 + rng.normal(0, 1.5) + 0.05 * age + (stop if stop and stop == stop else 0)
            text = f"{t:.3f}" if rng.random() > 0.05 else rng.choice(["abc", "", "0", "-1.5"])
            comp = compound if rng.random() > 0.05 else None
            tire = str(age) if rng.random() > 0.07 else None
            row = (1, lap, car, car, text, None, None, None, comp, tire, None, stop, None, None, None, None, None,
                   None, None)
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(row)
            if stop and stop == stop and stop > 0:
                age = 0
                compound = "A3" if compound == "A2" else "A2"
    return rows


def brute_force(rows):
    """Per driver: stints, rolling medians, models and predicted total, straight from the rules."""
    import re

    plain = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$")
    series = {}
    for r in rows:
        text = r[4]
        if text is None or not plain.match(text) or float(text) <= 0:
            continue
        stop = r[11]
        is_pit = stop is not None and not math.isnan(stop) and stop > 0
        age = float(r[9]) if r[9] is not None else None
        series.setdefault(r[3], []).append(dict(lap=r[1], pos=r[2], t=float(text), comp=r[8] or "UNK",
                                                age=age, pit=is_pit, stop=stop))
    out = {}
    for code, laps in series.items():
        laps.sort(key=lambda x: (x["lap"], x["pos"], x["t"]))
        n = len(laps)
        med = [statistics.median([x["t"] for x in laps[max(0, i - 2): i + 3]]) for i in range(n)]
        stint, stints = 0, []
        for i, x in enumerate(laps):
            prev = laps[i - 1] if i else None
            age = -1 if x["age"] is None else x["age"]
            page = None if prev is None else (-1 if prev["age"] is None else prev["age"])
            if prev is None or x["comp"] != prev["comp"] or age < page or prev["pit"]:
                stint += 1
                stints.append([])
            stints[-1].append(x)
        models, total = [], 0.0
        for k, s in enumerate(stints, start=1):
            m = statistics.median([x["t"] for x in s])
            keep = [x["t"] for x in s if not x["pit"] and x["t"] < m + 3.0] or [x["t"] for x in s]
            if len(keep) >= 2:
                slope, icpt = np.polyfit(np.arange(1, len(keep) + 1), keep, 1)
            else:
                slope, icpt = 0.0, keep[0]
            last = s[-1]["stop"]
            pit = None if k == len(stints) else (last if last is not None and not math.isnan(last) and last > 0
                                                 else 22.0)
            models.append((k, len(s), icpt, slope, pit))
            total += sum(icpt + slope * (i - 1) for i in range(1, len(s) + 1)) + (pit or 0.0)
        out[f"C{code}"] = dict(med=med, models=models, total=total)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chain_matches_brute_force(spark, seed):
    rows = random_laps(seed)
    laps = spark.createDataFrame(rows, LAPS)
    drivers = spark.createDataFrame([(i, i, f"C{i}", None) for i in (1, 2, 3)], DRIVERS)
    races = spark.createDataFrame([(1, "2018-01-01", 2018, "X", None, None, 30, 30, 5.0)], RACES)
    clean = L.clean_laps(laps, drivers, races)
    want = brute_force(rows)
    meds = {}
    for r in S.pit_loss_estimate(clean).orderBy("driver_code", "lap", "position", "lap_time_s").collect():
        meds.setdefault(r["driver_code"], []).append(r["rolling_med"])
    rollup = S.stints(clean).cache()
    models = {}
    for r in S.stint_models(rollup).orderBy("driver_code", "stint_no").collect():
        models.setdefault(r["driver_code"], []).append(
            (r["stint_no"], r["total_laps"], r["base_pace"], r["deg_rate"], r["pit_loss"]))
    totals = {r["driver_code"]: r["predicted_s"] for r in C.backtest_totals(rollup).collect()}
    assert set(models) == set(want)
    for code, w in want.items():
        assert meds[code] == pytest.approx(w["med"])
        assert len(models[code]) == len(w["models"])
        for got, exp in zip(models[code], w["models"]):
            assert got[:2] == exp[:2]
            assert got[2] == pytest.approx(exp[2], abs=1e-6) and got[3] == pytest.approx(exp[3], abs=1e-6)
            assert (got[4] is None and exp[4] is None) or got[4] == pytest.approx(exp[4])
        assert totals[code] == pytest.approx(w["total"], abs=1e-6)
