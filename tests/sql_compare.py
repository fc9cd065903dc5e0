"""Run reference SQL with DuckDB over the Parquet tables and compare with Spark."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

AD_TABLES = ("advertisers", "campaigns", "locations", "users", "impressions", "ad_clicks")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in AD_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_multiset(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
