"""Declared schemas and readers for the delivered tables.

Catalog dumps arrive as a manifest (``dump_files``, one row per delivered text
file) and the files' text (``dump_lines``, one row per line). Recommendation
exports are kept as ``rec_exports``, one row per exported CSV row. Types are
always declared, never inferred: keys such as ``0123456789`` must stay strings.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DUMP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

DUMP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

REC_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("predicted_rating", T.DoubleType()),
    ]
)


def read_parquet(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read parquet with a declared schema; a missing path is a clear error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise


def read_if_exists(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """Read parquet with a declared schema, or None if nothing was written at ``path`` yet."""
    try:
        return read_parquet(spark, path, schema)
    except FileNotFoundError:
        return None


def read_text_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``file_id, line_no, value`` of text files under ``landing_dir/file_id=<id>/``.

    Lines end at LF, CR or CRLF; the reader drops a byte order mark at the very
    start of a file. Each split numbers its own lines; the counts of
    the splits before it give the offset, so a large file is read by many tasks.
    """
    try:
        text = spark.read.schema("value string, file_id long").text(landing_dir)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"input not found: {landing_dir}") from exc
        raise
    split = ["file_id", "file", "start"]
    placed = text.select(
        "file_id",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    before = Window.partitionBy("file_id").orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*split).count().withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(*split).orderBy("place"))
    line_no = (F.col("within") + F.col("offset")).cast("int")
    return (
        placed.withColumn("within", within)
        .join(offsets.drop("count"), split)
        .select("file_id", line_no.alias("line_no"), "value")
    )


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "dump_files"), DUMP_FILES_SCHEMA)


def read_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "dump_lines"), DUMP_LINES_SCHEMA)


def read_rec_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "rec_exports"), REC_EXPORTS_SCHEMA)
