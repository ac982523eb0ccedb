"""Jobs over recommendation exports: CSV round trips, reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..session import fresh_output_dir
from ..sources import export_csv
from ..sources.tables import read_rec_exports

EXPORT_ROW = ["run_id", "user_id", "item_id", "asin", "title", "product_group", "predicted_rating"]


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_rec_exports(spark, tables_dir)


def read_recommendations_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows as read back from CSV: declared types, the token N/A as null."""
    return reports.na_to_null(_exports(spark, tables_dir).select(*EXPORT_ROW))


def write_recommendations_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every export run as a CSV folder; return ``run_id, line`` of what was written."""
    out = output_dir or fresh_output_dir(spark, "write_recommendations_csv")
    export_csv.write_recommendations_csv(_exports(spark, tables_dir).select(*EXPORT_ROW), out)
    return export_csv.written_lines(spark, out)


def export_csv_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every export run to CSV and read it back."""
    out = output_dir or fresh_output_dir(spark, "export_csv_roundtrip")
    export_csv.write_recommendations_csv(_exports(spark, tables_dir).select(*EXPORT_ROW), out)
    return export_csv.read_recommendations_csv(spark, out)


def top_titles(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per export, the n most-recommended titles."""
    return reports.top_titles(_exports(spark, tables_dir), n)


def top_title_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export, the (title, group) pairs of its top titles and where each first appears."""
    ex = _exports(spark, tables_dir)
    return reports.top_title_groups(ex, reports.top_titles(ex))


def resolve_title_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export, one group for each top title."""
    ex = _exports(spark, tables_dir)
    return reports.resolve_title_group(reports.top_title_groups(ex, reports.top_titles(ex)))


def _report(ex: DataFrame) -> DataFrame:
    top = reports.top_titles(ex)
    return reports.top_products_report(top, reports.resolve_title_group(reports.top_title_groups(ex, top)))


def top_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export, the ranked top-products table with display labels."""
    return _report(_exports(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Per export, a reproducible sample of min(n, rows) rows."""
    return reports.sample_rows(_exports(spark, tables_dir), n, seed)


def score_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export, the long-form user x item mean score matrix."""
    return reports.score_matrix(_exports(spark, tables_dir))


def heatmap_matrix(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Per export, the mean score matrix of its reproducible sample."""
    return reports.score_matrix(reports.sample_rows(_exports(spark, tables_dir), n, seed))


def score_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled matrix of every export in wide form: a row per user, an entry per item."""
    return reports.score_matrix_wide(reports.score_matrix(reports.sample_rows(_exports(spark, tables_dir))))


def export_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report job: top-products table (returned), sample and sampled matrix (written), per export."""
    out = output_dir or fresh_output_dir(spark, "export_report")
    ex = reports.na_to_null(_exports(spark, tables_dir))
    sample = reports.sample_rows(ex)
    sample.write.mode("overwrite").parquet(f"{out}/sample")
    reports.score_matrix(spark.read.parquet(f"{out}/sample")).write.mode("overwrite").parquet(f"{out}/score_matrix")
    _report(ex).write.mode("overwrite").parquet(f"{out}/top_products")
    return spark.read.parquet(f"{out}/top_products")


def export_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: sizes, repeats, missing metadata, ID conflicts, short lists, self-recommendations."""
    return reports.export_integrity(_exports(spark, tables_dir))


def export_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: score range and mean, rows without metadata and tied pairs."""
    return reports.export_score_summary(_exports(spark, tables_dir))
