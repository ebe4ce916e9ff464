"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("laps", "drivers", "races", "starterfields", "fcyphases", "qualifyings", "retirements")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each timing table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)) and v != "NaN":
            out.append((1, f"{round(float(v), 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]], limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets of rows; empty when equal."""
    (lc, lr), (rc, rr) = left, right
    if list(lc) != list(rc):
        return [f"columns {list(lc)} != {list(rc)}"]
    a = sorted((tuple(_norm(v) for v in r) for r in lr), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in rr), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y):
            problems.append(f"left {x} != right {y}")
            if len(problems) >= limit:
                break
    return problems
