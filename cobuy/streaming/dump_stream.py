"""Process delivered dump files as a stream.

The stream source is a landing folder of parquet files with the dump-lines
schema, in which each delivered dump file may arrive in any number of parts.
Lines are staged as they arrive; a dump file is processed once all the lines
that the manifest announces (``line_count``) are there, so records are never
cut. Files without lines are taken up with the next batch. Progress is kept in a
Structured Streaming checkpoint; every output is written per micro-batch
with ``overwrite`` of that batch's own folder (or version), so a batch that
is replayed after a failure or restart replaces its earlier attempt and no
file counts twice.

* the catalog is upserted: the batch's winning records are merged with the
  previous catalog version, newest (snapshot_at, file_id, line) per key, so a
  late file with an older snapshot never overwrites a newer record;
* links are appended per batch;
* validation rows and quarantined (unkeyed) records are appended per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import records, validation
from ..plans.dump import Dump
from ..sources.tables import DUMP_LINES_SCHEMA, read_if_exists
from ..sources.versioned import VersionedTable


def read_dump_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of dump lines from a landing folder."""
    return (
        spark.readStream.schema(DUMP_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


class DumpStreamSinks:
    """Output folders of the dump stream under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = VersionedTable(spark, f"{self.root}/catalog")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read_appended(self, name: str, schema: str) -> DataFrame:
        found = read_if_exists(self.spark, self.folder(name), f"{schema}, batch_id long")
        return self.spark.createDataFrame([], schema) if found is None else found.drop("batch_id")


def _append(df: DataFrame, folder: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(folder)


LINE_COLUMNS = "file_id long, line_no int, value string"


def complete_files(sinks: DumpStreamSinks, files: DataFrame, lines: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Stage a batch of lines; return the files that are complete and not processed by an earlier batch, and their lines."""
    _append(lines.select("file_id", "line_no", "value"), sinks.folder("staged"), batch_id)
    staged = sinks.spark.read.schema(f"{LINE_COLUMNS}, batch_id long").parquet(sinks.folder("staged"))
    staged = staged.where(F.col("batch_id") <= batch_id).drop("batch_id")
    taken = read_if_exists(sinks.spark, sinks.folder("taken"), "file_id long, batch_id long")
    waiting = files if taken is None else files.join(taken.where(F.col("batch_id") < batch_id), "file_id", "left_anti")
    # A part may be delivered twice, so lines count once for each line number.
    arrived = staged.groupBy("file_id", "line_no").count().groupBy("file_id").agg(F.count(F.lit(1)).alias("arrived"))
    ready = waiting.join(arrived, "file_id", "left").where(F.coalesce("arrived", F.lit(0)) >= F.col("line_count"))
    _append(ready.select("file_id"), sinks.folder("taken"), batch_id)
    now = sinks.spark.read.schema("file_id long, batch_id long").parquet(sinks.folder("taken")).where(F.col("batch_id") == batch_id)
    now = now.select("file_id")
    lines = staged.join(now, "file_id", "left_semi").dropDuplicates(["file_id", "line_no"])
    return files.join(now, "file_id", "left_semi").drop("line_count"), lines


def process_dump_batch(sinks: DumpStreamSinks, files: DataFrame, lines: DataFrame, batch_id: int,
                       outputs: tuple[str, ...]) -> None:
    """Take in one micro-batch and apply the dump files it completes to the chosen outputs."""
    batch_files, lines = complete_files(sinks, files, lines, batch_id)
    if batch_files.isEmpty():
        return
    d = Dump.of(batch_files, lines)
    if "catalog" in outputs:
        winners = cat.latest_per_key(cat.with_snapshot(d.filled, batch_files))
        previous = sinks.catalog.read(sinks.catalog.latest_version(before=batch_id))
        merged = winners if previous is None else cat.merge_catalog(previous, winners)
        sinks.catalog.commit(merged, batch_id)
    if "links" in outputs:
        _append(d.links, sinks.folder("links"), batch_id)
    if "validation" in outputs:
        _append(validation.dump_validation(batch_files, lines, d.fields), sinks.folder("validation"), batch_id)
        _append(records.unkeyed_records(lines), sinks.folder("quarantine"), batch_id)


def run_dump_stream(
    spark: SparkSession,
    landing_dir: str,
    files: DataFrame,
    output_root: str,
    checkpoint: str,
    outputs: tuple[str, ...] = ("catalog", "links", "validation"),
    files_per_trigger: int = 1,
) -> DumpStreamSinks:
    """Process every file now in ``landing_dir`` (available-now trigger) and stop.

    Calling it again later resumes from ``checkpoint`` with the files that
    arrived since. ``files`` is the delivery manifest (static) with the number
    of lines of each file in ``line_count``.
    """
    if "line_count" not in files.columns:
        raise ValueError("the manifest needs line_count, the number of lines of each file")
    sinks = DumpStreamSinks(spark, output_root)
    lines = read_dump_stream(spark, landing_dir, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_dump_batch(sinks, files, batch, batch_id, outputs)

    query = (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sinks


def streamed_catalog(sinks: DumpStreamSinks) -> DataFrame:
    current = sinks.catalog.read()
    if current is None:
        return sinks.spark.createDataFrame(
            [], "asin string, title string, product_group string, file_id long, snapshot_at timestamp"
        )
    return current.select("asin", "title", "product_group", "file_id", "snapshot_at")


def streamed_links(sinks: DumpStreamSinks) -> DataFrame:
    return sinks.read_appended("links", "src string, dst string, file_id long, line_no int, pos int")


def streamed_validation(sinks: DumpStreamSinks) -> DataFrame:
    return sinks.read_appended(
        "validation",
        "file_id long, declared_total long, id_records long, keyed_records long, unkeyed_records long, "
        "similar_mismatches long, total_ok boolean",
    )
