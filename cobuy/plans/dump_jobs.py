"""Jobs over catalog dumps: framing, extraction, catalog, link graph and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import graph, records, sketches, validation
from ..operators.history import HistoryTable
from ..session import fresh_output_dir
from ..sources.tables import read_text_lines
from .dump import Dump
from .ingested import IngestedTables, catalog_table, catalog_winners

DEFAULT_CUTOFF = dt.datetime(2026, 4, 1, 0, 0, 0)
INGEST_CUTOFF = dt.datetime(2026, 4, 15, 0, 0, 0)


def frame_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines grouped into records: file_id, line_no, n_lines, lines."""
    return records.frame_records(Dump(spark, tables_dir).lines)


def record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's product key (null when it has none)."""
    return records.record_keys(Dump(spark, tables_dir).fields)


def record_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's title and group text."""
    return records.record_attributes(Dump(spark, tables_dir).fields)


def record_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's declared similar count and listed keys."""
    return records.record_similar(Dump(spark, tables_dir).fields)


def keyed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a product key and their raw fields."""
    return Dump(spark, tables_dir).keyed


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records with a missing or empty title or group replaced by N/A."""
    return Dump(spark, tables_dir).filled


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalog, last record winning per key."""
    return Dump(spark, tables_dir).catalog


def explode_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed co-purchase links, one per listed target."""
    return Dump(spark, tables_dir).links


def link_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that take part in at least one link."""
    return Dump(spark, tables_dir).vertices


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense IDs of the linked products in key order."""
    return Dump(spark, tables_dir).dictionary


def encode_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links with both endpoints replaced by their IDs."""
    return Dump(spark, tables_dir).encoded


def to_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-item interactions the model trains on (rating 1.0 per link)."""
    return Dump(spark, tables_dir).interactions


def dangling_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets without a catalog record and how often they are linked."""
    d = Dump(spark, tables_dir)
    return graph.dangling_targets(d.links, d.catalog)


def isolated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog products in no link (they get no ID)."""
    d = Dump(spark, tables_dir)
    return graph.isolated_products(d.catalog, d.vertices)


def repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys in two or more keyed records, with where the winning record lies."""
    d = Dump(spark, tables_dir)
    per_file = (
        cat.with_snapshot(d.keyed.select("asin", "file_id", "line_no"), d.files)
        .groupBy("asin", "file_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("snapshot_at", "file_id", "line_no")).alias("last"))
    )
    return (
        per_file.groupBy("asin")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("files"), F.max("last").alias("last"))
        .where(F.col("records") >= 2)
        .select(
            "asin",
            F.col("records").cast("long"),
            F.col("files").cast("long"),
            F.col("last.file_id").alias("last_file_id"),
            F.col("last.line_no").alias("last_line_no"),
        )
    )


def link_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the link graph."""
    d = Dump(spark, tables_dir)
    return graph.link_quality(d.links, d.catalog)


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing and incoming link counts of every vertex."""
    d = Dump(spark, tables_dir)
    return graph.vertex_degrees(d.links, d.dictionary)


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate part of the link network that each vertex belongs to, and its size."""
    d = Dump(spark, tables_dir)
    return graph.link_components(d.encoded, d.dictionary)


def similar_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records whose similar count disagrees with the keys listed."""
    return records.similar_count_mismatch(Dump(spark, tables_dir).fields)


def unkeyed_records_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the Id-opened records without a key to their own table and return it."""
    out = output_dir or fresh_output_dir(spark, "unkeyed_records_quarantine")
    quarantined = records.unkeyed_records(Dump(spark, tables_dir).lines)
    quarantined.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dump_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: declared total, record counts and similar mismatches."""
    d = Dump(spark, tables_dir)
    return validation.dump_validation(d.files, d.lines, d.fields)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived after a file holding a newer snapshot."""
    return validation.late_files(Dump(spark, tables_dir).files)


def catalog_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The catalog as it stood at snapshot time ``as_of``."""
    d = Dump(spark, tables_dir).files_up_to("snapshot_at", as_of)
    return cat.catalog_with_source(d.filled, d.files)


def catalog_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    cutoff: dt.datetime | None = None) -> DataFrame:
    """Each product's title and group versions across snapshots.

    Builds the history table from the files delivered up to ``cutoff``
    (default: the median delivery time), then merges the files delivered
    after it - late files included - without rewriting unchanged versions,
    and returns the merged history.
    """
    table = HistoryTable(spark, output_dir or fresh_output_dir(spark, "catalog_history"))
    d = Dump(spark, tables_dir)
    if cutoff is None:
        cutoff = d.files.agg(
            F.timestamp_micros(F.percentile_approx(F.unix_micros("delivered_at"), 0.5).cast("long"))
        ).first()[0]
    if cutoff is None:
        return table.read()
    for merge_id, part in enumerate(
        (d.files_up_to("delivered_at", cutoff), d.files_from("delivered_at", cutoff, inclusive=False))
    ):
        table.merge(part.filled, part.files, merge_id)
    return table.read()


def catalog_history_merge(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                          output_dir: str | None = None) -> DataFrame:
    """Merge the files delivered at or after ``cutoff`` into the history of the earlier ones."""
    table = HistoryTable(spark, output_dir or fresh_output_dir(spark, "catalog_history_merge"))
    d = Dump(spark, tables_dir)
    for merge_id, part in enumerate((d.files_up_to("delivered_at", cutoff, inclusive=False), d.files_from("delivered_at", cutoff))):
        table.merge(part.filled, part.files, merge_id)
    return table.read()


def approx_graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based size estimates of the link graph."""
    d = Dump(spark, tables_dir)
    return sketches.approx_graph_size(d.links, d.keyed.select("asin"))


def approx_hot_targets(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Targets holding about ``share`` or more of all links."""
    return sketches.hot_targets(Dump(spark, tables_dir).links, share)


def catalog_merge(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                  output_dir: str | None = None) -> DataFrame:
    """Upsert the files delivered at or after ``cutoff`` into the catalog table at ``output_dir``.

    Without a table there, one is built from the earlier files first. Applying the same
    batch again changes no file: the newest record per key wins, whatever the order of
    batches.
    """
    table = catalog_table(spark, output_dir or fresh_output_dir(spark, "catalog_merge"))
    d = Dump(spark, tables_dir)
    if not table.exists():
        table.upsert(catalog_winners(d.files_up_to("delivered_at", cutoff, inclusive=False)))
    table.upsert(catalog_winners(d.files_from("delivered_at", cutoff)))
    return table.read().select("asin", "title", "product_group", "file_id", "snapshot_at")


def dump_ingest_merge(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = INGEST_CUTOFF,
                      output_dir: str | None = None) -> DataFrame:
    """Take the files delivered at or after ``cutoff`` into the ingested tables at ``output_dir``.

    Without tables there, they are built from the earlier files first. Products keep
    their IDs and new ones are numbered on, so stored models and exports keep their
    meaning. Only the new files' links and interactions are written. Applying the same
    files again changes nothing. Returns asin, title, product_group, id, one row per key
    with a catalog row or an ID.
    """
    out = output_dir or fresh_output_dir(spark, "dump_ingest_merge")
    tables = IngestedTables(spark, out)
    d = Dump(spark, tables_dir)
    if not tables.catalog.exists():
        tables.merge(d.files_up_to("delivered_at", cutoff, inclusive=False))
    tables.merge(d.files_from("delivered_at", cutoff))
    catalog = tables.catalog.read().select("asin", "title", "product_group")
    return catalog.join(tables.dictionary(), "asin", "full_outer")


def dump_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingestion job: write the catalog, links, ID dictionary and interactions tables.

    Outputs replace earlier ones at ``output_dir``. Returns one row per key
    with a catalog row or an ID: asin, title, product_group, id.
    """
    return _write_tables(spark, Dump(spark, tables_dir), output_dir or fresh_output_dir(spark, "dump_ingest"))


def text_dump_ingest(spark: SparkSession, landing_dir: str, files: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Ingest raw text dumps under ``landing_dir/file_id=<id>/`` as :func:`dump_ingest` does; return their lines.

    ``files`` is the delivery manifest; it orders the files by snapshot.
    """
    out = output_dir or fresh_output_dir(spark, "text_dump_ingest")
    read_text_lines(spark, landing_dir).write.mode("overwrite").parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    _write_tables(spark, Dump.of(files, lines), out)
    return lines


def _write_tables(spark: SparkSession, d: Dump, out: str) -> DataFrame:
    d.catalog.write.mode("overwrite").parquet(f"{out}/catalog")
    d.links.write.mode("overwrite").parquet(f"{out}/links")
    d.dictionary.write.mode("overwrite").parquet(f"{out}/dictionary")
    d.interactions.write.mode("overwrite").parquet(f"{out}/interactions")
    catalog = spark.read.parquet(f"{out}/catalog")
    dictionary = spark.read.parquet(f"{out}/dictionary")
    return catalog.join(dictionary, "asin", "full_outer").select("asin", "title", "product_group", "id")
