"""Comparing a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["songs", "listeners", "play_counts", "play_lines", "user_start_factors", "song_ratings", "regression_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rtol=1e-6, atol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if a == "nan" or b == "nan":
            return a == b
        return abs(float(a) - float(b)) <= atol + rtol * max(abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, key_len=None, rtol=1e-6):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    k = key_len or len(columns)

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r[:k])

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        assert _close(ra, rb, rtol), f"rows differ:\n spark {ra}\n sql   {rb}\n columns {columns}"
