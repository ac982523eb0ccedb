"""Cheap size and skew estimates of the link graph, for sizing a training job.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): one pass over
the links builds a sketch of sources and one of targets, and their union
estimates the vertex count without a second pass or a shuffle of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2**16 registers, relative standard error ~0.4%.
HLL_LG_K = 16


def _estimate(sketch):
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def approx_graph_size(links: DataFrame, catalog_keys: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: sources, targets, vertices, catalog_keys (estimates) and links (exact)."""
    sk = links.agg(
        F.hll_sketch_agg("src", lg_k).alias("s"),
        F.hll_sketch_agg("dst", lg_k).alias("d"),
        F.count(F.lit(1)).alias("links"),
    )
    cat = catalog_keys.agg(F.hll_sketch_agg("asin", lg_k).alias("c"))
    return sk.select(
        _estimate(F.col("s")).alias("sources"),
        _estimate(F.col("d")).alias("targets"),
        _estimate(F.hll_union("s", "d", True)).alias("vertices"),
        _estimate(cat.select("c").scalar()).alias("catalog_keys"),
        F.col("links").cast("long").alias("links"),
    )


def hot_targets(links: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets holding more than about ``share`` of all link rows: ``asin, in_links``.

    Counting is partially aggregated per task before the shuffle, so a target
    holding a large part of the links costs one row per task, and the counts
    are exact. A target is kept when its count reaches three quarters of
    ``share`` times the link count: every target above ``share`` is listed and
    none below half of it.
    """
    total = links.agg(F.count(F.lit(1))).scalar()
    counts = links.groupBy(F.col("dst").alias("asin")).agg(F.count(F.lit(1)).alias("in_links"))
    return counts.where(F.col("in_links") >= F.lit(0.75 * share) * total)
