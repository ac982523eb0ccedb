"""The ingestion stages of a catalog dump, built lazily from the two dump tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import graph, records
from ..session import materialize
from ..sources.tables import read_dump_files, read_dump_lines


class Dump:
    """Shared stages of one dump: records, catalog, links, IDs, interactions.

    Stages are lazy DataFrames except three that are materialised once: the
    keyed products (one row per keyed record - far smaller than the lines -
    from which catalog and links both derive, so the dump is framed once),
    the ID dictionary (its numbering must be the same wherever it is used)
    and the interactions (the training table, read by every model step).
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 files: DataFrame | None = None, lines: DataFrame | None = None):
        self.spark = spark
        self.files = files if files is not None else read_dump_files(spark, tables_dir)
        self.lines = lines if lines is not None else read_dump_lines(spark, tables_dir)

    @classmethod
    def of(cls, files: DataFrame, lines: DataFrame) -> "Dump":
        return cls(files.sparkSession, "", files=files, lines=lines)

    @cached_property
    def fields(self) -> DataFrame:
        return records.record_fields(self.lines)

    @cached_property
    def keyed(self) -> DataFrame:
        return materialize(records.keyed_products(self.fields), "keyed-products")

    @cached_property
    def filled(self) -> DataFrame:
        return records.fill_missing(self.keyed)

    @cached_property
    def catalog(self) -> DataFrame:
        return cat.build_catalog(self.filled, self.files)

    @cached_property
    def links(self) -> DataFrame:
        return graph.explode_links(self.keyed)

    @cached_property
    def vertices(self) -> DataFrame:
        return graph.link_vertices(self.links)

    @cached_property
    def dictionary(self) -> DataFrame:
        return graph.assign_ids(self.vertices)

    @cached_property
    def encoded(self) -> DataFrame:
        return graph.encode_links(self.links, self.dictionary)

    @cached_property
    def interactions(self) -> DataFrame:
        return materialize(graph.to_interactions(self.encoded), "interactions")

    def files_up_to(self, column: str, bound, inclusive: bool = True) -> "Dump":
        """The dump restricted to manifest files with ``column`` at or before ``bound``."""
        cond = F.col(column) <= F.lit(bound) if inclusive else F.col(column) < F.lit(bound)
        files = self.files.where(cond)
        lines = self.lines.join(files.select("file_id"), "file_id", "left_semi")
        return Dump.of(files, lines)

    def files_from(self, column: str, bound, inclusive: bool = True) -> "Dump":
        cond = F.col(column) >= F.lit(bound) if inclusive else F.col(column) > F.lit(bound)
        files = self.files.where(cond)
        lines = self.lines.join(files.select("file_id"), "file_id", "left_semi")
        return Dump.of(files, lines)
