"""Most-recommended titles per export, maintained while export rows stream in.

Counts per (run, title) are a streaming aggregation whose state lives in the
checkpoint; every micro-batch hands the complete count table to
``foreachBatch``, which ranks it and overwrites the result table. State size
is bounded by distinct (run, title) pairs, not by rows. As every batch goes over
all counts, a batch takes many files, so that a backlog needs few batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import missing
from ..sources.tables import REC_EXPORTS_SCHEMA


# Export files are small, and a batch only counts their rows.
FILES_PER_BATCH = 1000


def read_export_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(REC_EXPORTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def rank_titles(counts: DataFrame, n: int = 10) -> DataFrame:
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("n"), F.asc("title")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "run_id", F.col("rank").cast("int").alias("rank"), "title", F.col("n").cast("long").alias("n")
    )


def run_export_top_titles(spark: SparkSession, landing_dir: str, output: str, checkpoint: str,
                          n: int = 10, files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Process every export file now in ``landing_dir`` and stop; resumable from ``checkpoint``."""
    rows = read_export_stream(spark, landing_dir, files_per_trigger)
    counts = (
        rows.where(~missing(F.col("title")))
        .groupBy("run_id", "title")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rank_titles(batch, n).write.mode("overwrite").parquet(output)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
