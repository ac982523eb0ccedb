"""Reports over recommendation exports, each export run reported on its own rows.

A title or group is *missing* when it is null or exactly ``N/A``. Within a run
rows are taken in the export's row order: user, score descending (nulls
last), item, then key, title and group (nulls last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import pair_hash
from ..session import materialize

NA = "N/A"
EXPORT_COLUMNS = ["user_id", "item_id", "asin", "title", "product_group", "predicted_rating"]


def missing(col: Column) -> Column:
    return col.isNull() | (col == F.lit(NA))


def na_to_null(exports: DataFrame) -> DataFrame:
    """The exact token ``N/A`` in asin, title or product_group becomes null."""
    return exports.select(
        *[
            F.nullif(F.col(c), F.lit(NA)).alias(c) if c in ("asin", "title", "product_group") else F.col(c)
            for c in exports.columns
        ]
    )


def row_place() -> Column:
    """A value that compares as rows are ordered within a run."""
    score = F.col("predicted_rating")
    # Scores descend: not-a-number first, as the largest value, and nulls last.
    parts = [F.col("user_id"), F.when(score.isNull(), 2).when(F.isnan(score), 0).otherwise(1), -score, F.col("item_id")]
    for name in ("asin", "title", "product_group"):
        parts += [F.col(name).isNull(), F.col(name)]
    return F.struct(*[part.alias(f"p{i}") for i, part in enumerate(parts)])


def top_titles(exports: DataFrame, n: int = 10) -> DataFrame:
    """Per run the ``n`` most frequent non-missing titles: ``run_id, rank, title, n``.

    Counts are partially aggregated; the per-run ranking is a row-number
    filter that Spark evaluates as a group limit before the shuffle.
    """
    counts = (
        exports.where(~missing(F.col("title")))
        .groupBy("run_id", "title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("n"), F.asc("title")))
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select("run_id", F.col("rank").cast("int").alias("rank"), "title", F.col("n").cast("long").alias("n"))
    )


# Rows before a place are counted by ranges of so many user IDs, and singly within its own range.
RANGE_USERS = 256


def positions(exports: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based position in its run, to ``places`` (``run_id``, ``place`` from :func:`row_place`).

    The export isn't sorted: its rows are counted by ranges of users, and only the
    ranges that hold a wanted place are read row by row.
    """
    user_range = F.floor(F.col("user_id") / RANGE_USERS)
    earlier = Window.partitionBy("run_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = exports.groupBy("run_id", user_range.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    ranges = ranges.select("run_id", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    wanted = places.select("run_id", "place", F.floor(F.col("place.p0") / RANGE_USERS).alias("_range")).distinct()
    rows = exports.select("run_id", user_range.alias("_range"), row_place().alias("_row"))
    # The row at the place itself is always there, so every place keeps a row.
    near = rows.join(wanted, ["run_id", "_range"]).where(F.col("_row") <= F.col("place"))
    within = near.groupBy("run_id", "_range", "place").agg(F.count(F.when(F.col("_row") < F.col("place"), 1)).alias("_within"))
    found = within.join(ranges, ["run_id", "_range"])
    found = found.select("run_id", "place", (F.col("_before") + F.col("_within") + 1).alias("position"))
    return places.join(found, ["run_id", "place"])


def top_title_groups(exports: DataFrame, top: DataFrame) -> DataFrame:
    """Distinct (title, group) pairs of each run's top titles and where each first appears."""
    group = F.when(missing(F.col("product_group")), F.lit(NA)).otherwise(F.col("product_group")).alias("product_group")
    rows = exports.join(top.select("run_id", "title"), ["run_id", "title"], "left_semi")
    firsts = materialize(rows.groupBy("run_id", "title", group).agg(F.min(row_place()).alias("place")), "first-rows")
    return positions(exports, firsts).select("run_id", "title", "product_group", F.col("position").alias("first_seen"))


def resolve_title_group(pairs: DataFrame) -> DataFrame:
    """One group per title: that of the distinct pair that first appears latest."""
    return pairs.groupBy("run_id", "title").agg(F.max_by("product_group", "first_seen").alias("product_group"))


def top_products_report(top: DataFrame, resolved: DataFrame) -> DataFrame:
    """``run_id, rank, title, product_group, n, label`` with label ``title (group)``."""
    return top.join(resolved, ["run_id", "title"], "left").select(
        "run_id",
        "rank",
        "title",
        F.coalesce("product_group", F.lit(NA)).alias("product_group"),
        "n",
        F.concat(F.col("title"), F.lit(" ("), F.coalesce("product_group", F.lit(NA)), F.lit(")")).alias("label"),
    )


SAMPLE_PARTS = 64


def sample_rows(exports: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Per run exactly ``min(n, rows)`` rows, chosen by a pair hash - reproducible.

    Rows are ranked within parts of each run first, so that no task ranks more
    than ``SAMPLE_PARTS * n`` rows of a run, whatever the run's size.
    """
    order = [
        F.asc(pair_hash(seed, "user_id", "item_id")),
        F.desc_nulls_last("predicted_rating"),
        F.asc("user_id"),
        F.asc("item_id"),
        F.asc_nulls_last("asin"),
        F.asc_nulls_last("title"),
        F.asc_nulls_last("product_group"),
    ]
    part = F.pmod(F.xxhash64("user_id", "item_id", "asin"), F.lit(SAMPLE_PARTS))
    first = F.row_number().over(Window.partitionBy("run_id", "_part").orderBy(*order))
    ranked = exports.withColumn("_part", part).withColumn("_rn", first).where(F.col("_rn") <= n)
    rn = F.row_number().over(Window.partitionBy("run_id").orderBy(*order))
    return ranked.withColumn("_rn", rn).where(F.col("_rn") <= n).select("run_id", "exported_at", *EXPORT_COLUMNS)


def score_matrix(exports: DataFrame) -> DataFrame:
    """Long-form user x item mean score per run (0 when all scores of a cell are null)."""
    return exports.groupBy("run_id", "user_id", "item_id").agg(
        F.coalesce(F.avg("predicted_rating"), F.lit(0.0)).alias("score")
    )


def score_matrix_wide(matrix: DataFrame) -> DataFrame:
    """Each run's matrix in wide form: a row per user with the scores of all of the run's items.

    ``scores`` has one entry for each of ``item_ids`` (ascending, the same in all
    rows of a run); absent cells are 0.
    """
    items = matrix.groupBy("run_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    cells = matrix.groupBy("run_id", "user_id").agg(F.map_from_entries(F.collect_list(F.struct("item_id", "score"))).alias("cells"))
    scores = F.transform("item_ids", lambda i: F.coalesce(F.col("cells")[i], F.lit(0.0)))
    return cells.join(items, "run_id").select("run_id", "user_id", "item_ids", scores.alias("scores"))


def export_integrity(exports: DataFrame, list_length: int = 10) -> DataFrame:
    """Per run: sizes, repeats, missing metadata, ID conflicts, short lists, self-recommendations.

    Every distinct count is a two-level aggregation (first per key, then per
    run), so no count-distinct expands the rows and hot keys reduce map-side.
    """
    base = exports.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(missing(F.col("title")), 1)).alias("missing_title"),
        F.count(F.when(F.col("predicted_rating").isNull(), 1)).alias("null_scores"),
        F.count(F.when(F.col("user_id") == F.col("item_id"), 1)).alias("self_recs"),
    )
    distinct_rows = exports.groupBy(*exports.columns).count().groupBy("run_id").agg(F.count(F.lit(1)).alias("_d"))
    pairs = exports.groupBy("run_id", "user_id", "item_id").agg(F.count(F.lit(1)).alias("c"))
    per_user = pairs.groupBy("run_id", "user_id").agg(F.count(F.lit(1)).alias("items"))
    users = per_user.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("items") < list_length, 1)).alias("short_lists")
    )
    repeated = pairs.groupBy("run_id").agg(F.count(F.when(F.col("c") >= 2, 1)).alias("repeated_pairs"))
    items = pairs.select("run_id", "item_id").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("items"))
    item_asin = exports.select("run_id", "item_id", "asin").distinct()
    item_conf = (
        item_asin.groupBy("run_id", "item_id").agg(F.count(F.lit(1)).alias("c")).where("c >= 2")
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("_ic"))
    )
    asin_conf = (
        item_asin.groupBy("run_id", "asin").agg(F.count(F.lit(1)).alias("c")).where("c >= 2")
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("_ac"))
    )
    out = (
        base.join(distinct_rows, "run_id", "left")
        .join(users, "run_id", "left")
        .join(repeated, "run_id", "left")
        .join(items, "run_id", "left")
        .join(item_conf, "run_id", "left")
        .join(asin_conf, "run_id", "left")
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "run_id",
        z("rows").alias("rows"),
        z("users").alias("users"),
        z("items").alias("items"),
        (z("rows") - z("_d")).alias("duplicate_rows"),
        z("repeated_pairs").alias("repeated_pairs"),
        z("missing_title").alias("missing_title"),
        z("null_scores").alias("null_scores"),
        (z("_ic") + z("_ac")).alias("id_conflicts"),
        z("short_lists").alias("short_lists"),
        z("self_recs").alias("self_recs"),
    )


def export_score_summary(exports: DataFrame) -> DataFrame:
    """Per run: export time, size, score range and mean, rows without metadata, tied pairs."""
    base = exports.groupBy("run_id").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min("predicted_rating").alias("min_score"),
        F.max("predicted_rating").alias("max_score"),
        F.avg("predicted_rating").alias("mean_score"),
        F.count(F.when(missing(F.col("title")) & missing(F.col("product_group")), 1)).alias("no_metadata"),
    )
    ties = (
        exports.select("run_id", "user_id", "predicted_rating", "item_id").distinct()
        .groupBy("run_id", "user_id", "predicted_rating").agg(F.count(F.lit(1)).alias("c"))
        .where("c >= 2").groupBy("run_id").agg(F.count(F.lit(1)).alias("tied_pairs"))
    )
    return base.join(ties, "run_id", "left").select(
        "run_id", "exported_at", F.col("rows").cast("long"), "min_score", "max_score", "mean_score",
        F.col("no_metadata").cast("long"), F.coalesce("tied_pairs", F.lit(0)).cast("long").alias("tied_pairs"),
    )
