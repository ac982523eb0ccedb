"""Tables that are updated with new deliveries: what changes, and what stays as it is."""

import datetime as dt
import os
import random

import compare as C
from cobuy.operators.catalog import WINNER_SCHEMA, latest_per_key
from cobuy.operators.validation import late_files
from cobuy.plans import dump_jobs
from cobuy.sources.buckets import BucketedTable

DAY = dt.datetime(2026, 3, 1)
FILES = "file_id long, path string, snapshot_at timestamp, delivered_at timestamp"


def _files(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def _rows(spark, rows):
    return spark.createDataFrame([(k, title, "Book", f, DAY + dt.timedelta(f), 1) for k, title, f in rows], WINNER_SCHEMA)


def test_upsert_replaces_only_buckets_in_which_a_row_changes(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/t", WINNER_SCHEMA, "asin", latest_per_key, buckets=8)
    assert table.read().isEmpty() and not table.exists()
    table.upsert(_rows(spark, [(f"K{i}", "old", 5) for i in range(50)]))
    before = _files(tmp_path)
    assert len({os.path.dirname(f) for f in before}) == 8
    batch = _rows(spark, [("K7", "new", 6), ("K7", "older", 4), ("K8", "late", 1)])
    table.upsert(batch)
    after = _files(tmp_path)
    assert len({os.path.dirname(f) for f in set(before) - set(after)}) == 1
    assert {r["asin"]: r["title"] for r in table.read().collect()} == {f"K{i}": "new" if i == 7 else "old" for i in range(50)}
    table.upsert(batch)
    table.upsert(batch.limit(0))
    assert _files(tmp_path) == after


def test_catalog_merge_updates_the_table_in_place(spark, tiny, tmp_path):
    once = C.rows_of_spark(dump_jobs.catalog_merge(spark, tiny, output_dir=f"{tmp_path}/c"))
    files = _files(tmp_path)
    assert sorted(C.rows_of_spark(dump_jobs.catalog_merge(spark, tiny, output_dir=f"{tmp_path}/c"))) == sorted(once)
    assert _files(tmp_path) == files


def test_ingested_tables_take_a_delivery_twice(spark, tiny, tmp_path):
    def state():
        links = spark.read.parquet(f"{tmp_path}/i/links").select("src", "dst", "file_id", "line_no", "pos")
        ids = spark.read.parquet(f"{tmp_path}/i/dictionary")
        rated = spark.read.parquet(f"{tmp_path}/i/interactions").select("user_id", "item_id", "rating")
        return [sorted(C.rows_of_spark(t)) for t in (links, ids, rated)]

    once = sorted(C.rows_of_spark(dump_jobs.dump_ingest_merge(spark, tiny, output_dir=f"{tmp_path}/i")), key=str)
    links, ids, rated = state()
    assert links == sorted(C.rows_of_spark(dump_jobs.explode_links(spark, tiny)))
    number = dict(ids)
    assert sorted(number.values()) == list(range(len(ids)))
    assert rated == sorted((number[src], number[dst], 1.0) for src, dst, *_ in links)
    again = dump_jobs.dump_ingest_merge(spark, tiny, output_dir=f"{tmp_path}/i")
    assert sorted(C.rows_of_spark(again), key=str) == once and state() == [links, ids, rated]


def test_without_earlier_or_without_new_files(spark, tiny):
    want = sorted(C.rows_of_spark(dump_jobs.dump_ingest(spark, tiny)), key=str)
    for year in (2020, 2030):
        got = dump_jobs.dump_ingest_merge(spark, tiny, cutoff=dt.datetime(year, 1, 1))
        assert sorted(C.rows_of_spark(got), key=str) == want


def test_late_files_against_all_pairs(spark):
    draw = random.Random(3)
    files = [(i, f"p{i}", DAY + dt.timedelta(draw.randrange(12)), DAY + dt.timedelta(draw.randrange(15))) for i in range(60)]
    want = {f[0]: n for f in files if (n := sum((g[2], g[0]) > (f[2], f[0]) and g[3] < f[3] for g in files))}
    found = late_files(spark.createDataFrame(files, FILES))
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["file_id"]: r["overtaken_by"] for r in found.collect()} == want
    assert late_files(spark.createDataFrame(files[:1], FILES)).isEmpty()
