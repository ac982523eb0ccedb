"""Jobs that may run again, text with line ends, and exports with missing values."""

import os

import compare as C
from pyspark.sql import functions as F

from cobuy.operators.history import HistoryTable
from cobuy.plans import dump_jobs, model_jobs
from cobuy.sources.tables import read_text_lines

FILLED = "asin string, title string, product_group string, file_id long, line_no int"


def _merge(table, spark, merge_id, rows):
    files = spark.createDataFrame([(i, i) for i in {r[3] for r in rows}], "file_id long, day int")
    files = files.select("file_id", F.timestamp_seconds(F.col("day") * 86400).alias("snapshot_at"))
    table.merge(spark.createDataFrame(rows, FILLED), files, merge_id)


def _history(table):
    return sorted((r["asin"], r["file_id"], r["title"], r["is_current"]) for r in table.read().collect())


def test_history_merge_can_be_repeated_and_takes_redelivered_files(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path))
    first = [("A", "old", "Book", 1, 1), ("B", "same", "Book", 1, 9)]
    late = [("A", "new", "Book", 3, 1), ("A", "old", "Book", 2, 1)]
    _merge(table, spark, 0, first)
    _merge(table, spark, 1, late)
    want = [("A", 1, "old", False), ("A", 3, "new", True), ("B", 1, "same", True)]
    assert _history(table) == want
    _merge(table, spark, 1, late)
    _merge(table, spark, 0, first)
    _merge(table, spark, 1, late)
    assert _history(table) == want
    _merge(table, spark, 2, [("A", "newer", "Book", 3, 1)])
    assert _history(table) == [("A", 1, "old", False), ("A", 3, "newer", True), ("B", 1, "same", True)]
    # File 1 comes again without B, twice.
    for _ in range(2):
        _merge(table, spark, 3, [("A", "old", "Book", 1, 1)])
        assert _history(table) == [("A", 1, "old", False), ("A", 3, "newer", True)]


def test_history_job_twice_into_one_folder(spark, tiny, tmp_path):
    once = C.rows_of_spark(dump_jobs.catalog_history(spark, tiny, f"{tmp_path}/h"))
    assert not C.diff(C.rows_of_spark(dump_jobs.catalog_history(spark, tiny, f"{tmp_path}/h")), once)


def test_text_lines_are_numbered_across_splits(spark, tmp_path):
    texts = {5: "a\r\r", 6: "a\r\r\n", 7: "\ufeff\ufeffa\n\ufeffb", 1: "a\nb\n\n c\t\n", 2: "x\r\ny\r\n" * 400 + "last", 3: "﻿first\rsecond", 4: ""}
    for file_id, text in texts.items():
        os.makedirs(f"{tmp_path}/file_id={file_id}")
        with open(f"{tmp_path}/file_id={file_id}/dump.txt", "w", newline="", encoding="utf-8") as out:
            out.write(text)
    want = [(1, 1, "a"), (1, 2, "b"), (1, 3, ""), (1, 4, " c\t"), (3, 1, "first"), (3, 2, "second")]
    want += [(5, 1, "a"), (5, 2, ""), (6, 1, "a"), (6, 2, ""), (7, 1, "\ufeffa"), (7, 2, "\ufeffb")]
    want += [(2, i + 1, "xy"[i % 2]) for i in range(800)] + [(2, 801, "last")]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "100"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(map(tuple, read_text_lines(spark, str(tmp_path)).collect())) == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_model_jobs_write_their_exports(spark, tiny, tmp_path):
    export = model_jobs.recommend_export(spark, tiny, output_dir=f"{tmp_path}/ten")
    assert export.select("user_id").distinct().count() == 10 and export.count() == 100
    everyone = model_jobs.recommend_export_all_users(spark, tiny, output_dir=f"{tmp_path}/all")
    assert everyone.groupBy("user_id").count().where("count != 10").isEmpty()
    assert model_jobs.holdout_evaluation(spark, tiny).first() is not None
    assert model_jobs.model_score_test(spark, tiny).where("prediction is null").isEmpty()
    assert set(r["side"] for r in model_jobs.fit_als_implicit(spark, tiny).select("side").distinct().collect()) == {"user", "item"}
