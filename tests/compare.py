"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from shelfcast.plans.oracle import composed_sql


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(data_dir)
    rel = con.sql(composed_sql(name))
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_cols, spark_rows, sql_cols, sql_rows) -> None:
    assert [c.lower() for c in spark_cols] == [c.lower() for c in sql_cols]
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert all(close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
