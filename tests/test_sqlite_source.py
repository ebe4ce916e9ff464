"""The SQLite reader: rowid-range splits, declared types, text kept as text."""

from __future__ import annotations

import sqlite3

import fixture_tables as fx
from lapline.sources.schemas import LAPS, TABLES
from lapline.sources.sqlite import land_sqlite, read_sqlite_table

_TYPES = {"bigint": "INTEGER", "double": "REAL", "string": "TEXT"}


def _build(path, rows):
    con = sqlite3.connect(path)
    for name, schema in TABLES.items():
        cols = ", ".join(f'"{f.name}" {_TYPES[f.dataType.simpleString()]}' for f in schema.fields)
        con.execute(f'CREATE TABLE "{name}" ({cols})')
    marks = ", ".join("?" for _ in LAPS.fields)
    con.executemany(f'INSERT INTO laps VALUES ({marks})', rows)
    con.commit()
    con.close()


def test_reads_every_row_in_parallel_ranges(spark, tmp_path):
    rows = [fx._lap(*r) for r in fx.LAP_ROWS]
    # A made-up dirty text value that must stay text.
    rows.append(fx._lap(4, 4, " 1:23.4 ", None, "7.0", float("nan")))
    db = str(tmp_path / "timing.sqlite")
    _build(db, rows)
    df = read_sqlite_table(spark, db, "laps", partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.schema == LAPS
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    want = sorted((tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr)
    assert got == want


def test_land_writes_parquet_tables(spark, tmp_path):
    db = str(tmp_path / "timing.sqlite")
    _build(db, [fx._lap(*r) for r in fx.LAP_ROWS])
    land_sqlite(spark, db, str(tmp_path / "landed"), tables=("laps", "races"), partitions=2)
    assert spark.read.parquet(str(tmp_path / "landed" / "laps.parquet")).count() == len(fx.LAP_ROWS)
    assert spark.read.parquet(str(tmp_path / "landed" / "races.parquet")).count() == 0
