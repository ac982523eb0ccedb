"""The directed co-purchase link graph and its integer encoding.

Every keyed record's similar list becomes links ``src -> dst`` (repeats and
self-links kept, no reverse links). Products taking part in any link are the
vertices; they get dense IDs in key order (code-point order, as Spark compares
UTF-8 strings bytewise). Encoded links are the user-item interactions the
model trains on: a user is the listing product, an item the listed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .indexing import dense_index
from .lookup import HOT_SHARE, lookup_join


def explode_links(keyed: DataFrame) -> DataFrame:
    """``src, dst, file_id, line_no, pos`` - one row per listed target."""
    return keyed.select(
        F.col("asin").alias("src"), "file_id", "line_no", F.posexplode("targets").alias("p", "dst")
    ).select("src", "dst", "file_id", "line_no", (F.col("p") + 1).cast("int").alias("pos"))


def link_vertices(links: DataFrame) -> DataFrame:
    """Distinct keys occurring as ``src`` or ``dst``: column ``asin``."""
    return links.select(F.explode(F.array("src", "dst")).alias("asin")).distinct()


def assign_ids(vertices: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Dictionary ``asin, id``: the 0-based rank of each key, materialised."""
    return dense_index(vertices.select("asin"), ["asin"], "id", num_partitions).select(
        "asin", F.col("id").cast("int").alias("id")
    )


def encode_links(links: DataFrame, dictionary: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """``user_id, item_id`` per link; links with an unmapped endpoint are dropped.

    Both endpoints are equi-joins against the dictionary. One target may hold a
    large share of all links; such targets are spread over all tasks. Sources are
    not hot: a key lists at most one similar line per record.
    """
    users = dictionary.select(F.col("asin").alias("src"), F.col("id").alias("user_id"))
    items = dictionary.select(F.col("asin").alias("dst"), F.col("id").alias("item_id"))
    by_item = lookup_join(links.select("src", "dst"), items, "dst", "inner", hot_share)
    return by_item.join(users, "src").select("user_id", "item_id")


def to_interactions(encoded: DataFrame, rating: float = 1.0) -> DataFrame:
    """``user_id, item_id, rating`` with every link rated ``rating``."""
    return encoded.select("user_id", "item_id", F.lit(float(rating)).alias("rating"))


def link_components(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``asin, component, size``: the smallest key that a chain of links leads to, and how many keys share it.

    IDs follow the order of keys, so the smallest ID of a component is that of its smallest key.
    """
    found = connected_components(encoded.select(F.col("user_id").alias("u"), F.col("item_id").alias("v")))
    # Keys linked to themselves alone are components of their own.
    lowest = dictionary.join(found, F.col("id") == F.col("node"), "left").select("asin", F.coalesce("component", "id").alias("component"))
    lowest = materialize(lowest, "vertex-components")
    sizes = lowest.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    named = sizes.join(dictionary.select(F.col("asin").alias("name"), F.col("id").alias("component")), "component")
    return lookup_join(lowest, named, "component").select("asin", F.col("name").alias("component"), "size")


def dangling_targets(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Targets without a catalog row: ``asin, in_links, sources``."""
    return (
        links.join(catalog.select(F.col("asin").alias("dst")), "dst", "left_anti")
        .groupBy(F.col("dst").alias("asin"))
        .agg(F.count(F.lit(1)).alias("in_links"), F.count_distinct("src").alias("sources"))
    )


def isolated_products(catalog: DataFrame, vertices: DataFrame) -> DataFrame:
    """Catalog keys that take part in no link."""
    return catalog.join(vertices, "asin", "left_anti").select("asin", "title", "product_group")


def vertex_degrees(links: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per vertex: ``asin, id, out_links, in_links, out_distinct, in_distinct``.

    Degrees come from two-level aggregation (first per pair, then per key), so
    a hot target is reduced on the map side; distinct partner counts are exact.
    """
    pairs = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out_deg = pairs.groupBy(F.col("src").alias("asin")).agg(
        F.sum("n").alias("out_links"), F.count(F.lit(1)).alias("out_distinct")
    )
    in_deg = pairs.groupBy(F.col("dst").alias("asin")).agg(
        F.sum("n").alias("in_links"), F.count(F.lit(1)).alias("in_distinct")
    )
    return (
        dictionary.join(out_deg, "asin", "left")
        .join(in_deg, "asin", "left")
        .select(
            "asin",
            "id",
            F.coalesce("out_links", F.lit(0)).cast("long").alias("out_links"),
            F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
            F.coalesce("out_distinct", F.lit(0)).cast("long").alias("out_distinct"),
            F.coalesce("in_distinct", F.lit(0)).cast("long").alias("in_distinct"),
        )
    )


def _counts_row(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row with a column per named count; each part is (name, one-column counts)."""
    tagged = None
    for name, df in parts:
        t = df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("long").alias("v"))
        tagged = t if tagged is None else tagged.unionByName(t)
    names = [name for name, _ in parts]
    wide = tagged.groupBy().pivot("metric", names).agg(F.sum("v"))
    return wide.select([F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def link_quality(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """One-row summary of the link graph (zeros for empty input).

    Every figure is a count over a partially aggregated table (pairs, distinct
    endpoints); the figures are gathered with a tagged union and a pivot over
    known names, never by joining data-sized tables.
    """
    one = F.lit(1).alias("c")
    pairs = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    targets = links.select(F.col("dst").alias("asin")).distinct()
    vertices = link_vertices(links)
    row = _counts_row(
        [
            ("links", pairs.select(F.col("n"))),
            ("distinct_pairs", pairs.select(one)),
            ("self_links", pairs.where(F.col("src") == F.col("dst")).select("n")),
            ("sources", links.select("src").distinct().select(one)),
            ("targets", targets.select(one)),
            ("vertices", vertices.select(one)),
            ("catalog_keys", catalog.select(one)),
            ("dangling_targets", targets.join(catalog.select("asin"), "asin", "left_anti").select(one)),
            ("isolated_products", isolated_products(catalog, vertices).select(one)),
        ]
    )
    return row.select(
        "links",
        "distinct_pairs",
        (F.col("links") - F.col("distinct_pairs")).alias("repeated_links"),
        "self_links",
        "sources",
        "targets",
        "vertices",
        "catalog_keys",
        "dangling_targets",
        "isolated_products",
    )
