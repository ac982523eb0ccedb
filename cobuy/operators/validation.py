"""Checks of delivered dump files and of their manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from .indexing import dense_index


def declared_totals(lines: DataFrame) -> DataFrame:
    """Per file: the integer on its first stripped line beginning ``Total items:``."""
    s = tx.strip(F.col("value"))
    return (
        lines.where(s.startswith(tx.TOTAL_PREFIX))
        .groupBy("file_id")
        .agg(F.min(F.struct(F.col("line_no"), s.alias("s"))).alias("first"))
        .select("file_id", tx.total_items(F.col("first.s")).alias("declared_total"))
    )


def dump_validation(files: DataFrame, lines: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per manifest file: declared total, record counts and mismatches."""
    mismatch = (
        F.col("asin").isNotNull()
        & F.col("declared").isNotNull()
        & (F.col("declared") != F.size("targets"))
    )
    per_file = fields.groupBy("file_id").agg(
        F.count(F.when(F.col("opened"), 1)).alias("id_records"),
        F.count(F.when(F.col("asin").isNotNull(), 1)).alias("keyed_records"),
        F.count(F.when(F.col("opened") & F.col("asin").isNull(), 1)).alias("unkeyed_records"),
        F.count(F.when(mismatch, 1)).alias("similar_mismatches"),
    )
    out = files.select("file_id").join(declared_totals(lines), "file_id", "left").join(per_file, "file_id", "left")
    counts = ["id_records", "keyed_records", "unkeyed_records", "similar_mismatches"]
    return out.select(
        "file_id",
        "declared_total",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("declared_total") == F.coalesce(F.col("id_records"), F.lit(0)), F.lit(False)).alias("total_ok"),
    )


def late_files(files: DataFrame) -> DataFrame:
    """Files delivered after a file holding a newer snapshot, with how many did so.

    Files are placed in snapshot order. For two places, the highest binary digit in
    which they differ tells the later one, so every pair meets once: in the half-open
    stretch that both lie in at that digit. There a running count in order of delivery
    does for all pairs at once, and the cost is files times digits, not files squared.
    """
    placed = dense_index(files, ["snapshot_at", "file_id"], "place")
    digits = max(1, placed.count().bit_length())
    halves = placed.withColumn("digit", F.explode(F.sequence(F.lit(0), F.lit(digits - 1)))).withColumns(
        {"later": F.expr("shiftright(place, digit) % 2"), "stretch": F.expr("shiftright(place, digit + 1)")}
    )
    # Of files delivered at the same time, those of the earlier half come first: they weren't overtaken.
    before = Window.partitionBy("digit", "stretch").orderBy("delivered_at", "later").rowsBetween(Window.unboundedPreceding, 0)
    return (
        halves.withColumn("n", F.sum("later").over(before))
        .where(F.col("later") == 0)
        .groupBy("file_id", "path", "snapshot_at", "delivered_at")
        .agg(F.sum("n").alias("overtaken_by"))
        .where(F.col("overtaken_by") > 0)
    )
