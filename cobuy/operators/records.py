"""Framing dump lines into product records and extracting their fields.

A record starts at every stripped line beginning ``Id:``; a file's lines
before its first such line form a record too. Records never span files. A
record is named by ``(file_id, line_no)`` of its first line.

Finding each line's record is an as-of lookup: the last ``Id:`` line at or
before it in the same file. A window over a whole file would put one file -
possibly a third of all lines - into one task, so the lookup is split into
fixed-size line-number buckets:

* per ``(file_id, bucket)`` a partial aggregate over the scan gives the bucket's
  first line and last ``Id:`` line; a window over that small table (one row per
  bucket) carries the last marker of earlier buckets into each bucket;
* within a bucket, a window partitioned by ``(file_id, bucket)`` - at most
  ``bucket_lines`` rows per partition whatever the skew - finds the last marker
  so far, falling back to the carried one.

The result does not depend on how files were split for reading. Field
extraction then needs only the marker and field lines (a small part of a dump:
review and category lines are dropped before any shuffle) and reduces each
record with partially aggregated ``max(struct(line_no, value))``, so a record
with a huge review section never lands in one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx

BUCKET_LINES = 1 << 16


def strip_lines(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, s`` with ``s`` the stripped line text."""
    return lines.select("file_id", "line_no", tx.strip(F.col("value")).alias("s"))


def _bucket(bucket_lines: int) -> Column:
    return F.floor(F.col("line_no") / F.lit(bucket_lines)).cast("long")


def _is_id(s: Column) -> Column:
    return s.startswith(tx.ID_PREFIX)


def bucket_carry(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Per (file_id, bucket): the last marker of earlier buckets and file facts.

    ``lines`` are raw dump lines. Columns: file_id, bucket, carry_id (last
    ``Id:`` line before the bucket), file_first (the file's first line
    number), file_first_id (its first ``Id:`` line, null without one).
    """
    is_id = F.col("value").rlike(tx.ID_LINE_PATTERN)
    stats = (
        lines.withColumn("bucket", _bucket(bucket_lines))
        .groupBy("file_id", "bucket")
        .agg(
            F.min("line_no").alias("b_first"),
            F.min(F.when(is_id, F.col("line_no"))).alias("b_first_id"),
            F.max(F.when(is_id, F.col("line_no"))).alias("b_last_id"),
        )
    )
    by_file = Window.partitionBy("file_id").orderBy("bucket")
    whole = by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return stats.select(
        "file_id",
        "bucket",
        F.max("b_last_id").over(by_file.rowsBetween(Window.unboundedPreceding, -1)).alias("carry_id"),
        F.min("b_first").over(whole).alias("file_first"),
        F.min("b_first_id").over(whole).alias("file_first_id"),
    )


def tag_records(
    stripped: DataFrame,
    carry: DataFrame,
    bucket_lines: int = BUCKET_LINES,
) -> DataFrame:
    """Add ``rec_line``, the first line number of each line's record.

    ``stripped`` may be any subset of a file's stripped lines as long as every
    ``Id:`` line is kept; ``carry`` must come from all of them.
    """
    local_last = F.max(F.when(_is_id(F.col("s")), F.col("line_no"))).over(
        Window.partitionBy("file_id", "bucket")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        stripped.withColumn("bucket", _bucket(bucket_lines))
        .withColumn("local_id", local_last)
        .join(carry, ["file_id", "bucket"], "left")
        .withColumn("rec_line", F.coalesce("local_id", "carry_id", "file_first"))
        .drop("bucket", "local_id", "carry_id", "file_first", "file_first_id")
    )


def _header_stubs(carry: DataFrame) -> DataFrame:
    """One pseudo-line per file whose first line comes before its first ``Id:`` line."""
    return (
        carry.where(F.col("file_first_id").isNull() | (F.col("file_first") < F.col("file_first_id")))
        .select("file_id", F.col("file_first").alias("line_no"), F.col("file_first").alias("rec_line"))
        .distinct()
        .withColumn("s", F.lit(None).cast("string"))
    )


def frame_records(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Group dump lines into records: ``file_id, line_no, n_lines, lines``.

    ``lines`` holds whole files (``file_id, line_no, value``); ``lines`` in the
    output is the record's stripped lines in order, blank ones included. This
    is the only operator that carries whole records; the field extractors below
    never build these arrays.
    """
    carry = bucket_carry(lines, bucket_lines)
    tagged = tag_records(strip_lines(lines), carry, bucket_lines)
    return (
        tagged.groupBy("file_id", "rec_line")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_lines"),
            F.sort_array(F.collect_list(F.struct("line_no", "s"))).alias("_ls"),
        )
        .select(
            "file_id",
            F.col("rec_line").alias("line_no"),
            "n_lines",
            F.transform("_ls", lambda e: e["s"]).alias("lines"),
        )
    )


def _last(cond_value: Column, name: str) -> Column:
    """Value on the record's last line where it is not null."""
    return F.max(F.when(cond_value.isNotNull(), F.struct(F.col("line_no"), cond_value.alias("v")))).alias(name)


def record_fields(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """One row per record with its extracted fields.

    Columns: file_id, line_no (first line), opened (starts with an ``Id:``
    line), asin, title, product_group (null when absent, empty when the
    winning line is empty), declared (count on the winning ``similar:`` line,
    null if none matches) and targets (its keys, empty if none).
    """
    carry = bucket_carry(lines, bucket_lines)
    s = F.col("s")
    field_lines = strip_lines(lines.where(F.col("value").rlike(tx.FIELD_LINE_PATTERN)))
    tagged = tag_records(field_lines, carry, bucket_lines).unionByName(_header_stubs(carry))
    sim = F.when(tx.similar_matches(s), F.struct(tx.similar_declared(s).alias("d"), tx.similar_rest(s).alias("r")))
    rec = tagged.groupBy("file_id", "rec_line").agg(
        F.max(F.coalesce(_is_id(s), F.lit(False))).alias("opened"),
        _last(tx.asin_value(s), "_asin"),
        _last(tx.title_value(s), "_title"),
        _last(tx.group_value(s), "_group"),
        _last(sim, "_sim"),
    )
    return rec.select(
        "file_id",
        F.col("rec_line").alias("line_no"),
        F.coalesce("opened", F.lit(False)).alias("opened"),
        F.col("_asin.v").alias("asin"),
        F.col("_title.v").alias("title"),
        F.col("_group.v").alias("product_group"),
        F.col("_sim.v.d").alias("declared"),
        F.coalesce(tx.tokens(F.col("_sim.v.r")), F.array().cast("array<string>")).alias("targets"),
    )


def record_keys(fields: DataFrame) -> DataFrame:
    return fields.select("file_id", "line_no", "asin")


def record_attributes(fields: DataFrame) -> DataFrame:
    return fields.select("file_id", "line_no", "title", "product_group")


def record_similar(fields: DataFrame) -> DataFrame:
    return fields.select("file_id", "line_no", "declared", "targets")


def keyed_products(fields: DataFrame) -> DataFrame:
    """Records that carry a key: ``file_id, line_no, asin, title, product_group, targets``."""
    return fields.where(F.col("asin").isNotNull()).select(
        "file_id", "line_no", "asin", "title", "product_group", "targets"
    )


def fill_missing(keyed: DataFrame, token: str = "N/A") -> DataFrame:
    """Replace a null or empty title or group by ``token``."""
    return keyed.select(
        "file_id",
        "line_no",
        "asin",
        tx.na_fill(F.col("title"), token).alias("title"),
        tx.na_fill(F.col("product_group"), token).alias("product_group"),
    )


def similar_count_mismatch(fields: DataFrame) -> DataFrame:
    """Keyed records whose declared similar count differs from the keys listed."""
    listed = F.size("targets")
    return fields.where(
        F.col("asin").isNotNull() & F.col("declared").isNotNull() & (F.col("declared") != listed)
    ).select("file_id", "line_no", "asin", "declared", listed.cast("int").alias("listed"))


def unkeyed_records(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Records opened by an ``Id:`` line that carry no key, with their lines.

    Keys are found on the field lines alone; only the (few) unkeyed records'
    lines are then gathered, through a semi join on the record name.
    """
    fields = record_fields(lines, bucket_lines)
    unkeyed = fields.where(F.col("opened") & F.col("asin").isNull()).select(
        "file_id", F.col("line_no").alias("rec_line")
    )
    carry = bucket_carry(lines, bucket_lines)
    tagged = tag_records(strip_lines(lines), carry, bucket_lines).join(unkeyed, ["file_id", "rec_line"], "left_semi")
    return (
        tagged.groupBy("file_id", "rec_line")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "s"))).alias("_ls"))
        .select("file_id", F.col("rec_line").alias("line_no"), F.transform("_ls", lambda e: e["s"]).alias("lines"))
    )
