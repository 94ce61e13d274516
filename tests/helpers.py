"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = [
    "call_logs",
    "text_lines",
    "topic_records",
    "requests",
    "signups",
    "people",
    "counter_log",
    "offset_commits",
    "counter_arrivals",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables_dir}/{table}.parquet'")
    return con


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(frame) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in frame.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()), key=_key)


def _key(row):
    return tuple((v is None, str(v)) for v in row)
