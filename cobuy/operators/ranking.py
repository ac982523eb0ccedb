"""How well recommended lists recover the items that users turned out to want."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def rank_quality(lists: DataFrame, wanted: DataFrame, k: int = 10) -> DataFrame:
    """Precision, recall and position-weighted gain per user with at least one wanted item.

    ``lists`` holds ``user_id`` and ``recommendations`` (item IDs, best first),
    ``wanted`` rows of ``user_id, item_id``; repeated ones count once. A hit at
    place p (from 1) gains 1 / log2(p + 1); ``ndcg`` is the gain as a share of that
    of a list with all wanted items first. Users without a list have no hits.
    """
    own = wanted.groupBy("user_id").agg(F.collect_set("item_id").alias("own"))
    rows = own.join(lists, "user_id", "left").withColumn("recommendations", F.coalesce("recommendations", F.array().cast("array<int>")))
    hit = F.transform("recommendations", lambda item: F.array_contains("own", item))
    weight = F.transform("recommendations", lambda item, at: F.when(F.array_contains("own", item), 1 / F.log2(at + 2)).otherwise(0.0))
    best = _total(F.transform(F.sequence(F.lit(1), F.least(F.lit(k), F.col("relevant"))), lambda place: 1 / F.log2(place + 1)))
    rows = rows.withColumn("relevant", F.size("own")).withColumn("hits", F.size(F.filter(hit, lambda h: h)))
    return rows.select(
        "user_id",
        "relevant",
        "recommendations",
        "hits",
        (F.col("hits") / k).alias("precision"),
        (F.col("hits") / F.col("relevant")).alias("recall"),
        (_total(weight) / best).alias("ndcg"),
    )


def rank_summary(quality: DataFrame) -> DataFrame:
    """One row: the number of users and the means over them."""
    return quality.agg(F.count(F.lit(1)).alias("users"), *(F.avg(c).alias(c) for c in ("precision", "recall", "ndcg")))
