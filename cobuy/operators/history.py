"""Catalog history kept as an append-only change log.

Per key and file the observed value is the key's last keyed record in that
file; these observations are stored once per file. A merge of new files
recomputes the versions of the keys those files touch - from all their
observations, so a late file with an older snapshot lands in the right place
- and appends only the difference to the change log: versions to add and
versions that no longer start a change. Unchanged versions are never
rewritten, and applying the same files again appends nothing. The current
history is the latest change per (key, file) that is an addition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_if_exists
from .catalog import with_snapshot

VERSION_SCHEMA = "asin string, valid_from timestamp, file_id long, title string, product_group string"
CHANGE_SCHEMA = f"{VERSION_SCHEMA}, op string, merge_id long"
VERSION_COLS = ["asin", "valid_from", "file_id", "title", "product_group"]
OBSERVATION_SCHEMA = "asin string, snapshot_at timestamp, title string, product_group string, file_id long"


def observations(filled: DataFrame, files: DataFrame) -> DataFrame:
    """``asin, file_id, snapshot_at, title, product_group`` per key and file."""
    return (
        with_snapshot(filled, files)
        .groupBy("asin", "file_id")
        .agg(F.max(F.struct("line_no", "title", "product_group", "snapshot_at")).alias("w"))
        .select("asin", "file_id", "w.snapshot_at", "w.title", "w.product_group")
    )


def versions(obs: DataFrame) -> DataFrame:
    """Version starts: a key's first file and every file whose value differs from the previous one."""
    by_key = Window.partitionBy("asin").orderBy("snapshot_at", "file_id")
    prev = F.struct(F.lag("title").over(by_key), F.lag("product_group").over(by_key))
    start = F.lag("file_id").over(by_key).isNull() | (prev != F.struct("title", "product_group"))
    return obs.withColumn("_start", start).where("_start").select(
        "asin", F.col("snapshot_at").alias("valid_from"), "file_id", "title", "product_group"
    )


def with_current_flag(hist: DataFrame) -> DataFrame:
    last = Window.partitionBy("asin").orderBy(F.desc("valid_from"), F.desc("file_id"))
    return hist.select(*VERSION_COLS, (F.row_number().over(last) == 1).alias("is_current"))


class HistoryTable:
    """Observations and change log of the catalog history under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.root}/{name}", schema)

    def current(self, before: int | None = None) -> DataFrame:
        """The versions after all merges, or after those numbered below ``before``."""
        changes = self._read("changes", CHANGE_SCHEMA)
        if changes is None:
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        if before is not None:
            changes = changes.where(F.col("merge_id") < before)
        latest = changes.groupBy("asin", "file_id").agg(F.max(F.struct("merge_id", "op", *VERSION_COLS)).alias("c"))
        return latest.where(F.col("c.op") == "add").select(*[F.col(f"c.{c}").alias(c) for c in VERSION_COLS])

    def read(self) -> DataFrame:
        return with_current_flag(self.current())

    def merge(self, filled: DataFrame, files: DataFrame, merge_id: int) -> None:
        """Merge the keyed, N/A-filled records of newly delivered files.

        The change log of ``merge_id`` is compared with earlier merges only and
        replaces its own earlier attempt, so a merge can be repeated.
        """
        # A file's empty row replaces its earlier observations even if it has no keys now.
        empty = files.select(F.col("file_id").cast("long").alias("file_id")).distinct()
        new_obs = observations(filled, files).unionByName(empty, allowMissingColumns=True)
        new_obs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(
            f"{self.root}/observations"
        )
        stored = self._read("observations", OBSERVATION_SCHEMA)
        if stored is None:
            return
        earlier = self.current(before=merge_id)
        # Keys with a version from a file that comes again may no longer be in it.
        again = earlier.join(empty, "file_id", "left_semi").select("asin")
        touched = new_obs.select("asin").union(again).where("asin is not null").distinct()
        all_obs = stored.join(touched, "asin", "left_semi")
        recomputed = versions(all_obs)
        current = earlier.join(touched, "asin", "left_semi")
        adds = recomputed.join(current, VERSION_COLS, "left_anti").withColumn("op", F.lit("add"))
        # A version with new content replaces its key's and file's old one by itself.
        drops = current.join(recomputed, ["asin", "file_id"], "left_anti").withColumn("op", F.lit("drop"))
        delta = adds.unionByName(drops).withColumn("merge_id", F.lit(merge_id).cast("long"))
        delta.write.mode("overwrite").parquet(f"{self.root}/changes/merge={merge_id}")
