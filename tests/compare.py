"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import numpy as np

TABLES = ["dump_files", "dump_lines", "rec_exports"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (np.integer, bool, np.bool_)):
        return int(v)
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()]


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = collections.Counter(spark_rows), collections.Counter(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {len(spark_rows)} rows, reference {len(duck_rows)} rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
