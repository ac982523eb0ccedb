"""Streaming jobs equal their batch counterparts, across a stop and restart."""

import os

import compare as C
from cobuy.plans import dump_jobs
from cobuy.sources.tables import read_dump_files, read_dump_lines
from cobuy.streaming import dump_stream, export_stream


def test_dump_stream_equals_batch_across_restart(spark, tiny, tmp_path):
    lines = read_dump_lines(spark, tiny)
    counts = lines.groupBy("file_id").count().withColumnRenamed("count", "line_count")
    files = read_dump_files(spark, tiny).join(counts, "file_id", "left").na.fill(0, ["line_count"])
    order = [r[0] for r in files.orderBy("delivered_at", "file_id").collect()]
    root = str(tmp_path)
    sinks = None
    for i, file_id in enumerate(order):
        # Each delivered file arrives in two parts; the stream restarts between them.
        own = lines.where(lines.file_id == file_id)
        for half in range(2):
            own.where(own.line_no % 2 == half).write.parquet(f"{root}/landing/{i:04d}-{half}")
            sinks = dump_stream.run_dump_stream(spark, f"{root}/landing", files, f"{root}/out", f"{root}/ckpt")
    # A further restart with nothing new must change nothing.
    sinks = dump_stream.run_dump_stream(spark, f"{root}/landing", files, f"{root}/out", f"{root}/ckpt")
    assert not C.diff(C.rows_of_spark(dump_stream.streamed_catalog(sinks)),
                      C.rows_of_spark(dump_jobs.catalog_merge(spark, tiny)))
    assert not C.diff(C.rows_of_spark(dump_stream.streamed_links(sinks)),
                      C.rows_of_spark(dump_jobs.explode_links(spark, tiny)))
    assert not C.diff(C.rows_of_spark(dump_stream.streamed_validation(sinks)),
                      C.rows_of_spark(dump_jobs.dump_validation(spark, tiny)))


def test_a_part_delivered_twice_does_not_complete_a_file(spark, tmp_path):
    """Half of a made-up file arrives twice before the other half."""
    text = ["Id: 1", "ASIN: A", "title: T", "similar: 1  B"]
    lines = spark.createDataFrame([(1, i, value) for i, value in enumerate(text, 1)], "file_id long, line_no int, value string")
    files = spark.sql("select 1L file_id, 'f' path, timestamp'2026-01-01' snapshot_at, timestamp'2026-01-01' delivered_at, 4L line_count")
    root = str(tmp_path)
    for i, part in enumerate(("line_no <= 2", "line_no <= 2", "line_no > 2", "line_no > 2")):
        lines.where(part).write.parquet(f"{root}/landing/{i}")
        sinks = dump_stream.run_dump_stream(spark, f"{root}/landing", files, f"{root}/out", f"{root}/ckpt", ("catalog", "links"))
    assert [(r["asin"], r["title"]) for r in dump_stream.streamed_catalog(sinks).collect()] == [("A", "T")]
    assert [(r["src"], r["dst"]) for r in dump_stream.streamed_links(sinks).collect()] == [("A", "B")]


def test_a_backlog_of_exports_takes_one_batch(spark, tmp_path):
    """Every batch ranks all counts anew, so many small files must not mean many batches."""
    root = str(tmp_path)
    rows = spark.range(12).selectExpr(
        "id % 2 run_id", "timestamp'2026-01-01' exported_at", "int(id) user_id", "1 item_id", "'A' asin", "'T' title", "'G' product_group", "1D predicted_rating"
    )
    rows.repartition(6, "user_id").write.parquet(f"{root}/landing/0")
    export_stream.run_export_top_titles(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    assert sorted(map(tuple, spark.read.parquet(f"{root}/out").collect())) == [(0, 1, "T", 6), (1, 1, "T", 6)]
    assert [name for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit()] == ["0"]
