"""The tables that ingestion keeps, updated with newly delivered dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import graph
from ..operators.lookup import lookup_join
from ..sources.buckets import BucketedTable
from ..sources.tables import read_if_exists
from .dump import Dump

DICTIONARY_SCHEMA = "asin string, id int"


def catalog_table(spark: SparkSession, root: str) -> BucketedTable:
    """The catalog with the place of each key's newest record, updated by buckets of keys."""
    return BucketedTable(spark, root, cat.WINNER_SCHEMA, "asin", cat.latest_per_key)


def catalog_winners(d: Dump) -> DataFrame:
    return cat.latest_per_key(cat.with_snapshot(d.filled, d.files))


class IngestedTables:
    """Catalog, ID dictionary, links and interactions under ``root``, which grow with each delivery.

    Links and interactions lie in one folder per dump file, so taking in a file again
    doesn't add its links twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.catalog = catalog_table(spark, f"{self.root}/catalog")

    def dictionary(self) -> DataFrame:
        found = read_if_exists(self.spark, f"{self.root}/dictionary", DICTIONARY_SCHEMA)
        return self.spark.createDataFrame([], DICTIONARY_SCHEMA) if found is None else found

    def merge(self, d: Dump) -> None:
        links = d.links
        known = self.dictionary()
        new = graph.assign_ids(d.vertices.join(known, "asin", "left_anti"))
        if not new.isEmpty():
            new.select("asin", (F.col("id") + known.count()).cast("int").alias("id")).write.mode("append").parquet(f"{self.root}/dictionary")
        self._write(links, "links")
        ids = self.dictionary()
        by_item = lookup_join(links.select("file_id", "src", "dst"), ids.select(F.col("asin").alias("dst"), F.col("id").alias("item_id")), "dst")
        encoded = by_item.join(ids.select(F.col("asin").alias("src"), F.col("id").alias("user_id")), "src")
        self._write(encoded.select("file_id", "user_id", "item_id", F.lit(1.0).alias("rating")), "interactions")
        # Last, as the job takes a catalog for a sign that all earlier files are in.
        self.catalog.upsert(catalog_winners(d))

    def _write(self, rows: DataFrame, name: str) -> None:
        # One task writes most of a file's rows, but a large file is split over several.
        rows.hint("rebalance", "file_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(f"{self.root}/{name}")
