"""Invariants of the stint chain, plan shape, approximate quantiles and selection errors."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapline.operators import laps as L
from lapline.operators import pace as P
from lapline.operators import stints as S
from lapline.plans import backtest, batch
from lapline.plans.exploration import EmptySelectionError
from lapline.sources.tables import TimingTables


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def tables(spark, root):
    return TimingTables(spark, root)


@pytest.fixture(scope="module")
def segments(tables):
    return S.stint_segments(L.clean_laps(tables.laps, tables.drivers, tables.races)).cache()


def test_stint_laps_sum_to_series_laps(segments):
    rollup = S.stint_rollup(S.stint_fit_sample(segments))
    assert rollup.agg(F.sum("total_laps")).first()[0] == segments.count()


def test_stint_numbers_are_contiguous_and_pit_laps_end_stints(segments):
    per_series = segments.groupBy("race_id", "driver_code").agg(
        F.max("stint_no").alias("m"), F.countDistinct("stint_no").alias("d"), F.min("stint_no").alias("lo"))
    assert per_series.filter((F.col("m") != F.col("d")) | (F.col("lo") != 1)).count() == 0
    w = Window.partitionBy("race_id", "driver_code").orderBy("seq")
    nxt = segments.withColumn("next_stint", F.lead("stint_no").over(w))
    assert nxt.filter(F.col("is_pit") & (F.col("next_stint") == F.col("stint_no"))).count() == 0


def test_results_ignore_input_order_and_partitioning(spark, tables):
    shuffled = tables.laps.repartition(7).orderBy(F.rand(3))
    a = S.stint_models(S.stints(L.clean_laps(tables.laps, tables.drivers, tables.races)))
    b = S.stint_models(S.stints(L.clean_laps(shuffled, tables.drivers, tables.races)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_adding_a_race_changes_no_other_race(tables):
    races = [r[0] for r in tables.laps.select("race_id").distinct().orderBy("race_id").limit(2).collect()]
    alone = tables.laps.filter(F.col("race_id") == races[0])
    both = tables.laps.filter(F.col("race_id").isin(races))
    one = S.stint_models(S.stints(L.clean_laps(alone, tables.drivers, tables.races)))
    two = S.stint_models(S.stints(L.clean_laps(both, tables.drivers, tables.races))).filter(
        F.col("race_id") == races[0])
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().treeString()


def test_model_chain_plans_one_exchange_and_no_python(spark, root):
    spark.catalog.clearCache()
    plan = _plan(batch.backtest_totals(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_no_python_in_any_batch_job(spark, root):
    for name in ("driver_trace", "lap_time_distribution", "stint_laps", "actual_vs_predicted", "grid_vs_pace"):
        plan = _plan(getattr(batch, name)(spark, root))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_filters_and_columns_reach_the_scan(spark, root):
    plan = _plan(batch.fastest_drivers(spark, root)).replace("\n", " ")
    assert "PushedFilters: [IsNotNull(laptime), IsNotNull(race_id), IsNotNull(driver_id)]" in plan
    assert "ReadSchema: struct<race_id:bigint,driver_id:bigint,laptime:string>" in plan


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approximate_quartiles_within_rank_bound(tables):
    clean = L.clean_laps(tables.laps, tables.drivers, tables.races)
    exact = {(r[0], r[1]): r[2] for r in L.series_laps(clean).filter(F.col("lap") > 3)
             .groupBy("race_id", "driver_code").agg(F.collect_list("lap_time_s")).collect()}
    got = P.lap_time_quartiles_approx(clean).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["race_id"], r["driver_code"])]
        assert r["n"] == len(values)
        for q, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert _rank_ok(values, q, v)


def test_approximate_race_median_within_rank_bound(tables):
    clean = L.clean_laps(tables.laps, tables.drivers, tables.races)
    exact = {r[0]: r[1] for r in clean.groupBy("race_id").agg(F.collect_list("lap_time_s")).collect()}
    for r in P.race_median_lap_approx(clean).collect():
        assert r["n"] == len(exact[r["race_id"]]) and _rank_ok(exact[r["race_id"]], 0.5, r["median"])


def test_single_driver_errors(spark, root):
    with pytest.raises(EmptySelectionError):
        backtest.backtest_one_driver(spark, root, season=1900, pattern="%x%", code="AAA")
    with pytest.raises(EmptySelectionError):
        backtest.backtest_one_driver(spark, root, season=2019, pattern="%Marina%", code="no such code")
