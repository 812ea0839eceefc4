"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["posts", "post_docs", "topics", "trend_store", "keyword_log", "alerts", "glossary", "analysis_runs"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        return ("num", round(value, 6) if abs(value) < 1e12 else float(f"{value:.12g}"))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", float(value))
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(norm(v) for v in value))
    if isinstance(value, dict):
        return ("dict", tuple(sorted((k, norm(v)) for k, v in value.items())))
    if value is None:
        return ("null",)
    if isinstance(value, str) and value.startswith("{") and value.endswith("}"):
        try:
            return norm(json.loads(value))
        except ValueError:
            pass
    return ("val", value)


def close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(close(x, y) for x, y in zip(a[1], b[1]))
    if a[0] == "dict" and b[0] == "dict":
        return len(a[1]) == len(b[1]) and all(
            ka == kb and close(x, y) for (ka, x), (kb, y) in zip(a[1], b[1])
        )
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(v) for v in row) for row in cur.fetchall()]


def sort_key(row):
    return repr(row)


def assert_same(df, con, sql: str, ordered: bool = False):
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    actual = spark_rows(df)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for name, x, y in zip(names, a, e):
            assert close(x, y), f"row {i} column {name}: {x} vs {y}"


def assert_frames_close(actual_df, expected_df):
    """Same rows in any order, numbers equal up to floating-point summation order."""
    assert actual_df.columns == expected_df.columns
    actual = sorted(spark_rows(actual_df), key=sort_key)
    expected = sorted(spark_rows(expected_df), key=sort_key)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    for a, e in zip(actual, expected):
        for name, x, y in zip(actual_df.columns, a, e):
            assert close(x, y), f"column {name}: {x} vs {y}"
