"""Both ways of joining laps to races and drivers give the same rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from lapline.operators import laps as L
from lapline.sources.tables import TimingTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    path = f"{data_dir}/odd"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_dir)}/odd"
    if not os.path.isdir(path):
        path = f"{data_dir}/sf0.001"
    return TimingTables(spark, path)


def _both(monkeypatch, build):
    small = spark_rows(build())
    monkeypatch.setattr(L, "BROADCAST_ROWS", 0)
    large = spark_rows(build())
    return small, large


def test_meta_join_paths_agree(monkeypatch, tables):
    small, large = _both(monkeypatch, lambda: L.laps_with_meta(tables.laps, tables.drivers, tables.races))
    assert not diff(small, large)


def test_quarantine_join_paths_agree(monkeypatch, tables):
    small, large = _both(monkeypatch, lambda: L.lap_quarantine(tables.laps, tables.drivers, tables.races))
    assert not diff(small, large)


def test_large_path_joins_on_the_car_key(monkeypatch, tables):
    monkeypatch.setattr(L, "BROADCAST_ROWS", 0)
    df = L.clean_laps(tables.laps, tables.drivers, tables.races)
    plan = df._jdf.queryExecution().executedPlan().treeString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert df.filter(F.col("race_id").isNull()).count() == 0
