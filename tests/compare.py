"""Comparing a Spark result with DuckDB SQL over the same feed tables, as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import duckdb

FEED_TABLES = [
    "catalog_feed", "version_feed", "track_feed", "bundle_feed", "opening_feed", "fee_settings",
    "dist_digital", "store_sales", "shop_sales", "dist_physical", "master_licences", "expense_feed",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    return ("x", v)


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def differences(spark_rows: collections.Counter, sql_rows: collections.Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).elements())[:limit]
    missing = list((sql_rows - spark_rows).elements())[:limit]
    return f"only in Spark: {extra}\nonly in SQL: {missing}"
