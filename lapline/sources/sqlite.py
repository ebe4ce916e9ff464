"""Landing a single-file SQLite timing database into Parquet tables.

A Python data source reads one SQLite table in rowid ranges, one range per
Spark partition, so several tasks read the file at once. The file must sit on
a path every executor can read; it is opened read-only. Columns come out in
the declared schema of the table: lap, race and tyre-age values stay text
(whatever SQLite stored them as), so the cleaning step sees the raw values.
SQLite cannot hold NaN (it stores NULL), so landed NaNs arrive as NULL.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from lapline.sources.schemas import TABLES

FORMAT = "lapline_sqlite"


class RowidRange(InputPartition):
    def __init__(self, low: int, high: int):
        self.low = low
        self.high = high


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _converter(kind):
    if isinstance(kind, StringType):
        def text(v):
            if v is None:
                return None
            if isinstance(v, float) and v.is_integer() and abs(v) < 1e15:
                return repr(v)
            return v if isinstance(v, str) else str(v)
        return text
    if isinstance(kind, LongType):
        return lambda v: None if v is None else int(v)
    if isinstance(kind, DoubleType):
        return lambda v: None if v is None else float(v)
    return lambda v: v


class SqliteTableReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema = schema
        self.path = options["path"]
        self.table = options["table"]
        self.splits = int(options.get("partitions", "8"))

    def partitions(self) -> list[RowidRange]:
        with _connect(self.path) as con:
            low, high = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
        if low is None:
            return [RowidRange(1, 0)]
        step = max(1, -(-(high - low + 1) // self.splits))
        return [RowidRange(a, min(a + step - 1, high)) for a in range(low, high + 1, step)]

    def read(self, partition: RowidRange) -> Iterator[tuple]:
        names = ", ".join(f'"{f.name}"' for f in self.schema.fields)
        convert = [_converter(f.dataType) for f in self.schema.fields]
        con = _connect(self.path)
        try:
            cursor = con.execute(
                f'SELECT {names} FROM "{self.table}" WHERE rowid BETWEEN ? AND ?', (partition.low, partition.high)
            )
            while True:
                rows = cursor.fetchmany(10_000)
                if not rows:
                    break
                for row in rows:
                    yield tuple(c(v) for c, v in zip(convert, row))
        finally:
            con.close()


class SqliteTableSource(DataSource):
    """``spark.read.format("lapline_sqlite").option("path", db).option("table", name)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return TABLES[self.options["table"]]

    def reader(self, schema: StructType) -> DataSourceReader:
        return SqliteTableReader(schema, self.options)


def read_sqlite_table(spark: SparkSession, db_path: str, table: str, partitions: int = 8) -> DataFrame:
    spark.dataSource.register(SqliteTableSource)
    return (
        spark.read.format(FORMAT)
        .option("path", db_path)
        .option("table", table)
        .option("partitions", str(partitions))
        .load()
    )


def land_sqlite(spark: SparkSession, db_path: str, out_root: str, tables: Iterable[str] = tuple(TABLES),
                partitions: int = 8) -> None:
    """Copy each table of the SQLite file to ``{out_root}/{table}.parquet`` once.

    An existing table folder is an error, never replaced.
    """
    for table in tables:
        read_sqlite_table(spark, db_path, table, partitions).write.parquet(
            f"{out_root.rstrip('/')}/{table}.parquet"
        )
