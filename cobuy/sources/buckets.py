"""A parquet table with one row per key that is updated bucket by bucket.

Each key lies in the folder of its hash bucket. An update reads only the buckets
that its keys fall into, and replaces only those in which a row changes, so its cost
follows the update and not the table, and repeating it changes no file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .tables import read_if_exists

BUCKETS = 64


class BucketedTable:
    """The table under ``root``, with columns ``schema`` and one row per ``key``.

    ``reduce`` turns several rows of a key into the one to keep, whatever their order.
    ``buckets`` must stay the same for a table's lifetime. Bucket folders are replaced
    one after the other: if the driver is lost in that moment, build the table anew.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str,
                 reduce: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.reduce = spark, root.rstrip("/"), schema, key, reduce
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def _stored(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.root, f"{self.schema}, bucket int")

    def exists(self) -> bool:
        return self._stored() is not None

    def read(self) -> DataFrame:
        stored = self._stored()
        return self.spark.createDataFrame([], self.schema) if stored is None else stored.drop("bucket")

    def upsert(self, batch: DataFrame) -> None:
        """Add the rows of ``batch`` and keep one row per key."""
        stored = self._stored()
        batch = materialize(self.reduce(batch).withColumn("bucket", self.bucket), "upsert-batch")
        if stored is None:
            merged = batch
        else:
            # At most one number per bucket of the table.
            touched = [r[0] for r in batch.select("bucket").distinct().collect()]
            old = stored.where(F.col("bucket").isin(touched))
            rows = self.reduce(old.drop("bucket").unionByName(batch.drop("bucket"))).withColumn("bucket", self.bucket)
            merged = materialize(rows, "upsert-merged")
            changed = [r[0] for r in merged.select(*old.columns).subtract(old).select("bucket").distinct().collect()]
            if not changed:
                return
            merged = merged.where(F.col("bucket").isin(changed))
        merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.root)
