"""Plan checks: ingestion stays in the JVM, filters and pruning reach the scan."""

from cobuy.plans import dump_jobs, export_jobs, order_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingestion_has_no_python_evaluation(spark, tiny):
    for job in (dump_jobs.record_keys, dump_jobs.build_catalog, dump_jobs.explode_links, dump_jobs.link_quality):
        plan = _plan(job(spark, tiny))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_line_windows_are_partitioned_by_file_and_bucket(spark, tiny):
    plan = dump_jobs.record_keys(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition(file_id" in plan
    assert "SinglePartition" not in plan


def test_report_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(export_jobs.top_titles(spark, tiny))
    assert "ReadSchema: struct<run_id:bigint,title:string>" in plan or "struct<run_id:bigint,title:string>" in plan


def test_order_pairs_are_counted_by_more_tasks_when_there_are_more(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(order_jobs, "ROWS_PER_TASK", 4)
    lines = [(order, part) for order in range(20) for part in (1, 2, order + 3, None, 1)]
    spark.createDataFrame(lines, "l_orderkey long, l_partkey long").write.parquet(f"{tmp_path}/lineitem.parquet")
    pairs = order_jobs.order_copurchases(spark, str(tmp_path))
    # 80 lines with a product, and three pairs in each of 20 orders.
    assert ", 20), REPARTITION_BY_NUM" in _plan(pairs) and ", 15), REPARTITION_BY_NUM" in _plan(pairs)
    got = {(r["user_id"], r["item_id"]): r["rating"] for r in pairs.collect()}
    assert got[1, 2] == got[2, 1] == 20 and got[1, 3] == 1 and len(got) == 2 + 20 * 4
