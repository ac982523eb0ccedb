"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000


def number_within(rows: DataFrame, group: str, order: Column, total: int, name: str) -> DataFrame:
    """Add ``name``: each row's place (from 0) in its ``group`` by the hash ``order``, ties in any order.

    ``total`` is the number of all rows. They are dealt to ranges of the hash, as
    many as there are shuffle partitions or more, so that a group that holds most
    rows is numbered by many tasks; the ranges' counts give each its offset.
    """
    if "_range" in rows.columns or "_order" in rows.columns:
        raise ValueError("the columns _range and _order are taken")
    buckets = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_RANGE))
    top = F.shiftrightunsigned(order, 1)
    share = F.col("_order") / F.lit(2.0**63)
    ranged = rows.withColumn("_order", top).withColumn("_range", F.least(F.floor(share * buckets), F.lit(buckets - 1)).cast("int"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(group, "_range").count().select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy("_order")) - 1
    numbered = ranged.withColumn("_within", within)
    return (
        numbered.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
        .withColumn(name, (F.col("_within") + F.col("_offset")).cast("long"))
        .drop("_order", "_range", "_within", "_group", "_of", "_offset")
    )
