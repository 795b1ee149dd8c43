"""Comparison of Spark results with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("users", "deposits", "withdrawals", "user_events", "ledger_lines", "book_messages", "book_snapshots")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def canonical(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("n", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", f"{value:.10g}")
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", str(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(canonical(v) for v in value))
    if hasattr(value, "asDict"):
        return ("l", tuple(canonical(v) for v in value))
    return ("s", value)


def bag(rows) -> list:
    return sorted((tuple(canonical(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> None:
    got = bag(df.collect())
    want = bag(duckdb_rows(folder, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
