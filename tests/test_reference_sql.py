"""Every job against its reference statement in DuckDB, on the small tables and the odd ones."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from lapline.plans import backtest, batch, exploration, exports
from lapline.plans.reference_sql import STATEMENTS
from lapline.streaming import jobs as live

JOBS = {name: getattr(batch, name) for name in STATEMENTS if hasattr(batch, name)}
JOBS.update({
    "race_exploration": exploration.race_exploration,
    "single_race_exploration": exploration.single_race_exploration,
    "model_backtest_run": backtest.model_backtest_run,
    "stint_model_store": backtest.stint_model_store,
    "race_csv_export": exports.race_csv_export,
    "incremental_csv_export": exports.incremental_csv_export,
    "lap_quarantine": exports.lap_quarantine,
})
JOBS.update({name: getattr(live, name) for name in STATEMENTS if name.startswith("live_")})

FOLDERS = ["sf0.001", "odd"]


def test_every_statement_has_a_job():
    assert set(STATEMENTS) == set(JOBS)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_dir)}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, folder, name):
    path, con = folder
    problems = diff(spark_rows(JOBS[name](spark, path)), duck_rows(con, STATEMENTS[name]))
    assert not problems, problems
