"""Reading the stored timing tables (Parquet) with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from lapline.sources.schemas import TABLES


class MissingTableError(FileNotFoundError):
    """A timing table that an operator needs is absent or unreadable."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``{root}/{name}.parquet`` with its declared schema.

    The declared schema skips inference and keeps the text columns as text. A
    missing or unreadable file raises :class:`MissingTableError` naming the
    table instead of yielding an empty frame.
    """
    schema = TABLES[name]
    path = table_path(root, name)
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        raise MissingTableError(f"timing table '{name}' cannot be read at {path}: {exc}") from exc
    return df


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any store that Spark reads is a folder of part files."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def check_table(spark: SparkSession, root: str, name: str) -> None:
    """Raise :class:`MissingTableError` unless the stored table has the declared columns; reads footers only."""
    path = table_path(root, name)
    try:
        stored = spark.read.parquet(path).columns
    except (PySparkException, Py4JJavaError) as exc:
        raise MissingTableError(f"timing table '{name}' cannot be read at {path}: {exc}") from exc
    if missing := [c for c in TABLES[name].names if c not in stored]:
        raise MissingTableError(f"timing table '{name}' at {path} lacks the columns {', '.join(missing)}")


@dataclass(frozen=True)
class TimingTables:
    """The timing tables of one data folder, read lazily by name."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def timing_scan(spark: SparkSession, root: str,
                names: tuple[str, ...] = ("laps", "drivers", "races", "starterfields", "fcyphases")) -> DataFrame:
    """Check every named table (an error if any is missing or unreadable) and return ``laps`` as stored."""
    for name in names:
        check_table(spark, root, name)
    return read_table(spark, root, "laps")
