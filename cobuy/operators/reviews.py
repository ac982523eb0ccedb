"""Customers' product ratings from the review lines inside product records.

A review line reads ``<date>  customer: <id>  rating: <1-5>``, with more text or
nothing after it. Later dumps repeat and correct earlier reviews, so the last
review of a customer for a product counts, in the order of snapshots, files and
lines. The reviews of one product can make up a large part of a dump: they are
reduced to one per customer and record before they meet their record's key, and
records with very many of them are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..session import materialize
from .catalog import with_snapshot
from .indexing import dense_index
from .lookup import lookup_join
from .records import BUCKET_LINES, bucket_carry, strip_lines, tag_records


def record_reviews(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """``file_id, rec_line, customer, line_no, rating``: each record's last review by every customer."""
    wanted = strip_lines(lines.where(F.col("value").rlike(tx.REVIEW_LINE_PATTERN)))
    tagged = tag_records(wanted, bucket_carry(lines, bucket_lines), bucket_lines).where(F.col("s").rlike(tx.REVIEW_PATTERN))
    review = F.struct("line_no", F.regexp_extract("s", tx.REVIEW_PATTERN, 2).cast("double").alias("rating"))
    last = tagged.groupBy("file_id", "rec_line", F.regexp_extract("s", tx.REVIEW_PATTERN, 1).alias("customer")).agg(F.max(review).alias("last"))
    return last.select("file_id", "rec_line", "customer", "last.line_no", "last.rating")


def review_ratings(lines: DataFrame, keyed: DataFrame, files: DataFrame) -> DataFrame:
    """``customer, asin, rating``: the last rating that each customer gave each product.

    ``keyed`` holds the records of ``lines`` that have a key; others give no ratings.
    """
    record = F.struct("file_id", F.col("line_no").alias("rec_line")).alias("record")
    reviews = record_reviews(lines).select(F.struct("file_id", "rec_line").alias("record"), "customer", "line_no", "rating")
    placed = lookup_join(materialize(reviews, "reviews"), keyed.select(record, "asin"), "record", "inner")
    placed = with_snapshot(placed.select("record.file_id", "customer", "asin", "line_no", "rating"), files)
    last = F.max(F.struct("snapshot_at", "file_id", "line_no", "rating")).alias("last")
    return placed.groupBy("customer", "asin").agg(last).select("customer", "asin", "last.rating")


def number_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings as ``user_id, item_id, rating``, and the two dictionaries: ``customer, id`` and ``asin, id``.

    Customers and products are numbered apart, each from 0 in the order of their names.
    """
    customers, products = (
        dense_index(ratings.select(c).distinct(), [c], "id").select(c, F.col("id").cast("int").alias("id")) for c in ("customer", "asin")
    )
    numbered = lookup_join(ratings, products.withColumnRenamed("id", "item_id"), "asin", "inner")
    numbered = lookup_join(numbered, customers.withColumnRenamed("id", "user_id"), "customer", "inner")
    return materialize(numbered.select("user_id", "item_id", "rating"), "numbered-ratings"), customers, products
