"""Live jobs: late, shuffled laps arrive in files; a stop and restart ends at the batch result."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import diff, duck, duck_rows, spark_rows
from lapline.plans import batch
from lapline.plans.reference_sql import LIVE_TIMING_BOARD_STREAM
from lapline.streaming import jobs as live

def reference_board(spark, root):
    """The board as the reference statement gives it."""
    return duck_rows(duck(root), LIVE_TIMING_BOARD_STREAM)


CASES = [
    ("live_clean_laps_stream", lambda s, r: batch.clean_laps(s, r).select(*live.CLEAN_STREAM_COLUMNS)),
    ("live_driver_trace_stream", batch.driver_trace),
    ("live_stint_models_stream", batch.stint_models),
    ("live_backtest_totals_stream", batch.backtest_totals),
    ("live_fastest_drivers_stream", batch.fastest_drivers),
    ("live_pit_stops_stream", lambda s, r: batch.pit_stops(s, r).select(
        "race_id", "driver_code", "lap", "pitstopduration", "rolling_med", "pit_loss_est_s")),
    ("live_timing_board_stream", reference_board),
]


@pytest.fixture(scope="module")
def shuffled_files(data_dir, tmp_path_factory):
    """The sf0.001 laps in random order, cut into four files (late and out-of-order laps)."""
    table = pq.read_table(f"{data_dir}/sf0.001/laps.parquet")
    order = np.random.default_rng(7).permutation(table.num_rows)
    parts = np.array_split(order, 4)
    folder = tmp_path_factory.mktemp("parts")
    paths = []
    for i, idx in enumerate(parts):
        path = folder / f"part{i}.parquet"
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("name,expected", CASES)
def test_stream_with_restart_equals_batch(spark, data_dir, shuffled_files, tmp_path, name, expected):
    root = f"{data_dir}/sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    job = getattr(live, name)
    for path in shuffled_files[:2]:
        os.link(path, landing / path.name)
    job(spark, root, out=out, laps_path=str(landing), files_per_batch=1)
    for path in shuffled_files[2:]:
        os.link(path, landing / path.name)
    result = job(spark, root, out=out, laps_path=str(landing), files_per_batch=1)
    wanted = expected(spark, root)
    problems = diff(spark_rows(result), wanted if isinstance(wanted, tuple) else spark_rows(wanted))
    assert not problems, problems


def test_batch_of_only_invalid_laps_changes_nothing(spark, data_dir, shuffled_files, tmp_path):
    root = f"{data_dir}/sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up garbage file: real lap keys whose lap times are all unreadable.
    bad = pq.read_table(shuffled_files[0]).slice(0, 50)
    bad = bad.set_column(bad.schema.get_field_index("laptime"), "laptime",
                         pa.array(["abc"] * bad.num_rows, pa.string()))
    pq.write_table(bad, landing / "a_garbage.parquet")
    out = str(tmp_path / "out")
    live.live_stint_models_stream(spark, root, out=out, laps_path=str(landing), files_per_batch=1)
    for path in shuffled_files:
        os.link(path, landing / path.name)
    result = live.live_stint_models_stream(spark, root, out=out, laps_path=str(landing), files_per_batch=1)
    assert not diff(spark_rows(result), spark_rows(batch.stint_models(spark, root)))


def test_waiting_files_share_a_batch(spark, data_dir, shuffled_files, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for path in shuffled_files:
        os.link(path, landing / path.name)
    live.live_timing_board_stream(spark, f"{data_dir}/sf0.001", out=str(tmp_path / "out"), laps_path=str(landing))
    batches = [name for name in os.listdir(tmp_path / "out/checkpoint/commits") if name.isdigit()]
    assert batches == ["0"]
