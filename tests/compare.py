"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``, session zone UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (1, f"{round(v, 6):+.6f}"))
        else:
            key.append((1, str(v)))
    return tuple(key)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert ``result`` and ``sql`` return the same columns and the same multiset of rows.

    NaN and null are told apart; doubles agree to 1e-7 relative. Returns the row count.
    """
    expected_rel = con.execute(sql)
    names = [d[0] for d in expected_rel.description]
    expected = [tuple(r) for r in expected_rel.fetchall()]
    assert result.columns == names, f"columns {result.columns} != {names}"
    got = [tuple(r) for r in result.collect()]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), f"row {g} != {e}"
    return len(got)
