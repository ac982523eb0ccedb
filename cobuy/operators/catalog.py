"""The product catalog: one title and group per key, the last record winning.

Dump order is file ``snapshot_at``, then ``file_id``, then line - not delivery
order - so a late file holding an older snapshot never overwrites a newer
record. Winners are picked with a partially aggregated ``max`` over a struct
that leads with the order, so a key repeated in every file is reduced on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


WINNER_SCHEMA = "asin string, title string, product_group string, file_id long, snapshot_at timestamp, line_no int"


def with_snapshot(df: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's file ``snapshot_at`` (the manifest is one row per file)."""
    return df.join(files.select("file_id", "snapshot_at"), "file_id", "left")


def latest_per_key(filled: DataFrame) -> DataFrame:
    """Winning record per key: ``asin, title, product_group, file_id, snapshot_at, line_no``.

    ``filled`` holds ``asin, title, product_group, file_id, line_no, snapshot_at``.
    """
    win = F.max(F.struct("snapshot_at", "file_id", "line_no", "title", "product_group")).alias("w")
    return filled.groupBy("asin").agg(win).select(
        "asin", "w.title", "w.product_group", "w.file_id", "w.snapshot_at", "w.line_no"
    )


def build_catalog(filled: DataFrame, files: DataFrame) -> DataFrame:
    """``asin, title, product_group`` from the last keyed record of every key."""
    return latest_per_key(with_snapshot(filled, files)).select("asin", "title", "product_group")


def catalog_with_source(filled: DataFrame, files: DataFrame) -> DataFrame:
    """Catalog plus ``file_id`` and ``snapshot_at`` of each winning record's file."""
    return latest_per_key(with_snapshot(filled, files)).select(
        "asin", "title", "product_group", "file_id", "snapshot_at"
    )


def merge_catalog(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` winners into ``existing``; both carry ``line_no`` of the winner.

    The newest (snapshot_at, file_id, line_no) wins per key, so the merge is
    idempotent and independent of the order in which batches are applied.
    """
    cols = ["asin", "title", "product_group", "file_id", "snapshot_at", "line_no"]
    return latest_per_key(existing.select(cols).unionByName(batch.select(cols)))


def catalog_history(filled: DataFrame, files: DataFrame) -> DataFrame:
    """Versions of each key's (title, product_group) across snapshots, in one batch.

    See :mod:`cobuy.operators.history` for the rules and the incremental merge.
    """
    from .history import observations, versions, with_current_flag

    return with_current_flag(versions(observations(filled, files)))
