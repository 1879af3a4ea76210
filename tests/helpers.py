"""Comparison helpers: Spark results against DuckDB reference SQL or brute-force rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("listings", "fundamental_docs", "eod_prices", "price_payloads", "file_listing")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "as_tuple"):
        return float(value)
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, digits: int = 9):
    got, want = normalized(spark_rows, digits), normalized(expected_rows, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing sample {list(missing)[:3]}, unexpected sample {list(extra)[:3]}")


def sql_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duck(tables_dir)
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    index = [names.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in data]
