"""Writers: CSV round trip, partial rewrites, resumable export, season store, quarantine split."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import fixture_tables as fx
from lapline.operators import laps as L
from lapline.plans import backtest, exports
from lapline.sinks.exports import race_csv_rows, read_race_csv, write_race_csv
from lapline.sources.tables import MissingTableError, read_table


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_csv_round_trip_keeps_nulls_empties_and_spaces(spark, tmp_path):
    # Made-up rows: a name with quotes and a comma, an empty code, surrounding spaces.
    schema = ("race_tag string, season bigint, date string, location string, nolaps bigint, tracklength double, "
              "driver_id bigint, driver_code string, driver_name string, lap bigint, position bigint, "
              "lap_time_s double, race_time_s double, compound string, tireage double, is_pit boolean, "
              "pitstopduration double, nextcompound string, gridposition bigint, resultposition bigint, race_id bigint")
    rows = [("x_2019", 2019, None, " x ", 3, 1.5, 1, "", 'A "b", c', 1, 2, 90.125, None, "UNK", None, True, 20.5,
             "", None, 3, 7),
            ("x_2019", 2019, "2019-01-01", "x", 3, 1.5, 2, None, None, 2, 2, 0.1 + 0.2, 1e-7, "A1", 2.0, False, None,
             "A2", 1, None, 7)]
    df = spark.createDataFrame(rows, schema)
    write_race_csv(df, str(tmp_path))
    assert _sorted(read_race_csv(spark, str(tmp_path)).collect()) == _sorted(df.collect())


def test_csv_rows_sorted_by_code_and_lap_within_each_file(spark, tmp_path):
    clean = L.clean_laps(fx.laps(spark), fx.drivers(spark), fx.races(spark))
    write_race_csv(race_csv_rows(clean, fx.starterfields(spark)), str(tmp_path))
    folder = tmp_path / "race_tag=North_Park_2018"
    files = sorted(p for p in os.listdir(folder) if p.endswith(".csv"))
    keys = []
    for name in files:
        lines = (folder / name).read_text().splitlines()
        assert lines[0].startswith("season,date,location")
        for line in lines[1:]:
            cells = line.split(",")
            keys.append((cells[6], int(cells[8])))
    assert keys == sorted(keys) and len(keys) == 20


def test_rewrite_replaces_only_written_tags(spark, tmp_path):
    clean = L.clean_laps(fx.laps(spark), fx.drivers(spark), fx.races(spark))
    other = L.clean_laps(fx.laps(spark, race_id=2), fx.drivers(spark), fx.races(spark))
    rows = race_csv_rows(clean.unionByName(other), fx.starterfields(spark))
    write_race_csv(rows, str(tmp_path))
    write_race_csv(rows.filter(F.col("race_id") == 1).filter(F.col("lap") <= 2), str(tmp_path))
    back = read_race_csv(spark, str(tmp_path))
    assert back.filter(F.col("race_id") == 2).count() == 20
    assert back.filter(F.col("race_id") == 1).count() == 8


def test_incremental_export_resumes_without_loss_or_duplicates(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "inc")
    first = exports.incremental_csv_export(spark, root, out, n_batches=3, stop_after=1)
    partial = first.count()
    full = exports.incremental_csv_export(spark, root, out, n_batches=3)
    again = exports.incremental_csv_export(spark, root, out, n_batches=3)
    expected = exports.race_csv_export(spark, root, str(tmp_path / "once")).select(*full.columns)
    assert partial < expected.count()
    assert _sorted(full.collect()) == _sorted(expected.collect())
    assert _sorted(again.collect()) == _sorted(expected.collect())
    assert not any(".tmp" in f or "_temporary" in d for d, _, fs in os.walk(out + "/csv") for f in fs)


def test_model_store_replaces_only_given_seasons(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    path = str(tmp_path / "models")
    stored = backtest.stint_model_store(spark, root, path)
    before = {r["season"]: r["count"] for r in stored.groupBy("season").count().collect()}
    seasons = sorted(before)
    backtest.store_stint_models(spark, root, path, seasons=[seasons[0]])
    after = {r["season"]: r["count"] for r in spark.read.parquet(path).groupBy("season").count().collect()}
    assert after == before


def test_quarantine_and_clean_partition_the_laps(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    out = str(tmp_path / "outcomes")
    quarantined = exports.lap_quarantine(spark, root, out)
    laps = read_table(spark, root, "laps")
    clean = spark.read.parquet(f"{out}/clean")
    assert {"lap_time_s", "is_pit"} <= set(clean.columns)
    assert quarantined.count() + clean.count() == laps.count()
    assert set(r["reason"] for r in quarantined.select("reason").distinct().collect()) <= {
        "unknown_race", "unknown_driver", "bad_laptime", "not_positive"}


def test_missing_table_is_an_error_naming_it(spark, tmp_path):
    with pytest.raises(MissingTableError, match="laps"):
        read_table(spark, str(tmp_path), "laps")


def test_single_race_exploration_rewrites_only_its_tag(spark, data_dir, tmp_path):
    from lapline.plans import exploration

    root = f"{data_dir}/sf0.01"
    out = str(tmp_path / "explore")
    exports.race_csv_export(spark, root, f"{out}/csv")

    def files():
        return {d: sorted(f for f in os.listdir(os.path.join(out, "csv", d)) if f.endswith(".csv"))
                for d in os.listdir(os.path.join(out, "csv")) if d.startswith("race_tag=")}

    before = files()
    ranked = exploration.explore_one_race(spark, root, out, season=2019, pattern="%Marina%")
    assert 1 <= ranked.count() <= 4
    after = files()
    changed = [d for d in before if before[d] != after[d]]
    assert len(changed) == 1 and set(after) == set(before)
    assert read_race_csv(spark, f"{out}/csv").count() == exports.race_csv_export(
        spark, root, str(tmp_path / "fresh")).count()
