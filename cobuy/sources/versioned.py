"""A parquet table updated by whole-version commits.

Each commit writes a complete new version under ``<root>/v<version>`` and then
records it in a small log table (``<root>/log``, one row per version under its
own ``version=<n>`` folder, so that re-committing a version is idempotent). Readers
take the highest logged version, so a commit interrupted before its log row
is simply invisible, and re-running it overwrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_if_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.root}/log", "committed boolean, version long")

    def latest_version(self, before: int | None = None) -> int | None:
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.agg(F.max("version")).first()
        return None if row is None else row[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self._path(v))

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(version))
        marker = self.spark.createDataFrame([(True,)], "committed boolean")
        marker.write.mode("overwrite").parquet(f"{self.root}/log/version={version}")
        return self.spark.read.parquet(self._path(version))
