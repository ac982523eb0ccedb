"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .lookup import HOT_SHARE, spread_join

# In graphs with more links, nodes with a large share of them are spread over tasks.
LINKS_PER_TASK = 1_000_000


def _with_smallest_neighbour(edges: DataFrame, wanted: Column, links: int) -> tuple[DataFrame, DataFrame]:
    """``low``, the smallest of itself and its neighbours ``v``, by node ``u``, and added to the ``wanted`` edges."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("degree"))
    smallest = low.select("u", F.least("u", "low").alias("low"))
    if links <= LINKS_PER_TASK:
        return smallest, edges.where(wanted).join(smallest, "u")
    hubs = low.where(F.col("degree") >= HOT_SHARE * links)
    return smallest, spread_join(edges.where(wanted), smallest, "u", hubs, "inner")


def _large_star(edges: DataFrame, links: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    _, larger = _with_smallest_neighbour(both, F.col("v") > F.col("u"), links)
    return larger.select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame, links: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low, joined = _with_smallest_neighbour(down, F.lit(True), links)
    moved = joined.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of the component for every node of ``edges`` (``u``, ``v``).

    Alternates large-star and small-star steps until the edges stand still; by
    then every node is linked to the smallest node of its component. Each step
    is a grouped minimum and a join that spreads nodes with very many neighbours
    over tasks, and each result is written to shared storage. Self-links,
    repeated links and an empty table are allowed; links with a null are ignored.
    """
    edges = materialize(edges.select("u", "v").where("u != v").distinct(), "edges")
    before = _fingerprint(edges)
    while before[0]:
        edges = materialize(_small_star(_large_star(edges, before[0]).distinct(), before[0]).where("u != v").distinct(), "edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
