"""Joins with a table that has one row per key, when some keys hold very many rows.

A plain join sends all rows of a key to one task. Here the keys that hold a large
share of the rows are counted first. As shares add up to one, there are few of
them, so their table rows fit into every task: their rows are matched there, and
dealt evenly to the tasks of the join that serves all other keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

HOT_SHARE = 0.01
_SPREAD = 1 << 20


def hot_keys(rows: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys with at least ``share`` of all rows: no more than ``1 / share``."""
    total = rows.agg(F.count(F.lit(1))).scalar()
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= F.lit(share) * total).select(key)


def spread_join(rows: DataFrame, table: DataFrame, key: str, hot: DataFrame, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``table`` on ``key``; ``hot`` holds few keys, whose rows are spread over all tasks."""
    values = [c for c in table.columns if c != key]
    known = hot.select(key).join(table.withColumn("_found", F.lit(True)), key, "left")
    known = known.select(key, F.struct(F.coalesce("_found", F.lit(False)).alias("found"), *values).alias("_hot"))
    is_hot = F.col("_hot").isNotNull()
    # Rows that are matched already, or can't be, go to any task.
    salt = F.when(is_hot | F.col(key).isNull(), F.monotonically_increasing_id() % _SPREAD + 1).otherwise(0)
    salted = rows.join(F.broadcast(known), key, "left").withColumn("_salt", salt)
    # Always 0, but no constant: the optimizer would take that out of the join's keys.
    zero = F.pmod(F.xxhash64(key), F.lit(1).cast("long"))
    rest = table.withColumn("_salt", zero).withColumn("_found", F.lit(True))
    joined = salted.join(rest, [key, "_salt"], "left")
    if how == "inner":
        joined = joined.where(F.when(is_hot, F.col("_hot.found")).otherwise(F.col("_found")))
    picked = [F.when(is_hot, F.col(f"_hot.{c}")).otherwise(F.col(c)).alias(c) for c in values]
    return joined.select(*rows.columns, *picked)


def lookup_join(rows: DataFrame, table: DataFrame, key: str, how: str = "left", share: float = HOT_SHARE) -> DataFrame:
    """Add the columns of ``table``, which has one row per ``key``, to ``rows`` (``how``: left or inner).

    ``rows`` are read twice, once to count their keys.
    """
    hot = materialize(hot_keys(rows, key, share), "hot-keys")
    if hot.isEmpty():
        return rows.join(table, key, how).select(*rows.columns, *(c for c in table.columns if c != key))
    return spread_join(rows, table, key, hot, how)
