"""Jobs over tables stored in other ways, or written again with other input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapline.operators.races import caution_phase_summary
from lapline.plans import exploration
from lapline.sinks.exports import export_incrementally, latest_exports, race_csv_rows, read_race_csv, write_by_season
from lapline.operators import laps as L
from lapline.sources.tables import MissingTableError, TimingTables, timing_scan
from lapline.streaming import jobs

SCANNED = ["laps", "drivers", "races", "starterfields", "fcyphases"]


@pytest.fixture(scope="module")
def part_files(spark, data_dir, tmp_path_factory):
    """The small tables with ``laps`` as a folder of part files."""
    root = str(tmp_path_factory.mktemp("part-files"))
    for name in SCANNED:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.repartition(3 if name == "laps" else 1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_live_job_reads_a_folder_of_part_files(spark, data_dir, part_files):
    columns = ["race_id", "driver_code", "lap", "position", "lap_time_s"]
    from_folder = jobs.live_clean_laps_stream(spark, part_files).select(columns)
    from_file = jobs.live_clean_laps_stream(spark, f"{data_dir}/sf0.001").select(columns)
    assert from_folder.count() > 0
    assert from_folder.exceptAll(from_file).count() == from_file.exceptAll(from_folder).count() == 0


@pytest.mark.parametrize("name", SCANNED)
def test_scan_names_an_unreadable_table(spark, data_dir, tmp_path, name):
    for other in SCANNED:
        target = tmp_path / f"{other}.parquet"
        if other == name:
            target.write_bytes(b"not a table: made up for this test")
        else:
            target.symlink_to(f"{data_dir}/sf0.001/{other}.parquet")
    with pytest.raises(MissingTableError, match=name):
        timing_scan(spark, str(tmp_path))


def test_phases_without_a_race_cover_their_laps(spark):
    rows = [(1, None, 39, 39, "SC"), (2, 7, 3, 5, "VSC")]
    phases = spark.createDataFrame(rows, "id long, race_id long, startlap long, endlap long, type string")
    assert {r["race_id"]: r["covered_laps"] for r in caution_phase_summary(phases).collect()} == {None: 1, 7: 3}


def test_emptied_season_is_cleared_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "models")
    schema = "season long, race_id long, driver_code string, laps long"
    write_by_season(spark.createDataFrame([(2018, 1, "AAA", 5), (2019, 2, "BBB", 6)], schema), path)
    write_by_season(spark.createDataFrame([(2019, 2, "BBB", 9)], schema), path, [2018, 2019])
    assert [(r["season"], r["laps"]) for r in spark.read.parquet(path).collect()] == [(2019, 9)]


def test_export_follows_its_input_back_and_forth(spark, data_dir, tmp_path):
    t = TimingTables(spark, f"{data_dir}/sf0.001")
    rows = race_csv_rows(L.clean_laps(t.laps, t.drivers, t.races), t.starterfields)
    tags = [r[0] for r in rows.where("race_tag is not null").select("race_tag").distinct().orderBy("race_tag").limit(2).collect()]
    kept = rows.where(F.col("race_tag").isin(tags))
    untagged = kept.where(F.col("race_tag") == tags[0]).where("lap = 7").withColumn("race_tag", F.lit(None).cast("string"))
    first = kept.unionByName(untagged)
    changed = first.where(F.col("race_tag").isNull() | (F.col("race_tag") != tags[0]) | (F.col("lap") > 5))
    out, progress = str(tmp_path / "csv"), str(tmp_path / "progress")
    export = lambda df: export_incrementally(spark, df, out, progress)
    assert export(first) > 0
    assert export(first) == 0
    count = lambda: read_race_csv(spark, out).where(F.col("race_tag") == tags[0]).count()
    before = count()
    assert export(changed) == 1 and count() < before
    assert export(first) == 1 and count() == before
    export(first.where(F.col("race_tag") == tags[0]))
    live = latest_exports(spark, progress).where("fingerprint is not null")
    assert [r["race_tag"] for r in live.collect()] == [tags[0]]


def test_one_race_keeps_the_races_that_share_its_folder(spark, data_dir, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in SCANNED:
        if name != "races":
            (root / f"{name}.parquet").symlink_to(f"{data_dir}/sf0.001/{name}.parquet")
    races = spark.read.parquet(f"{data_dir}/sf0.001/races.parquet")
    # Made up for this test: every race at one track in one season.
    races.withColumn("location", F.lit("Marina")).withColumn("season", F.lit(2019).cast("long")).write.parquet(f"{root}/races.parquet")
    ranked = exploration.explore_one_race(spark, str(root), str(tmp_path / "out"))
    written = read_race_csv(spark, str(tmp_path / "out/csv"))
    assert ranked.select("race_id").distinct().count() == 1
    assert written.select("race_id").distinct().count() > 1
