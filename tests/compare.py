"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "video_current", "video_history", "runs", "api_calls", "endpoint_costs", "run_projects",
    "channel_pages", "playlist_pages", "video_pages",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_equal(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[bool, str]:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        if a != b:
            return False, f"first difference: spark {a} vs duckdb {b}"
    return True, ""


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    spark_rows = [tuple(r) for r in df.collect()]
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} vs duckdb {names}"
    return rows_equal(spark_rows, result.fetchall())
