"""Dense, stable row numbering without a single-task window.

``row_number() over (order by k)`` with no partitioning runs in one task.
Instead the rows are range-partitioned on the order, sorted within each
partition and tagged with ``monotonically_increasing_id`` (partition number in
the high bits, position in the low 33 bits). The tagged table is materialised,
because range bounds come from a sample and could differ on recomputation.
Per-partition counts - one row per partition, a size bounded by the partition
count - are turned into offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def dense_index(
    df: DataFrame,
    order: list[Column | str],
    index_col: str = "idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ``order``.

    Rows equal in ``order`` get distinct, consecutive positions. The result is
    materialised, so every later use sees the same numbering.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id()),
        "dense-index",
    )
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        tagged.withColumn("_pid", part)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid"), 33))
        .drop("_mid", "_pid", "_off")
    )
