"""Every job with a fixed result equals its reference SQL run by DuckDB."""

import pytest

import compare as C
from cobuy.plans import dump_jobs, dump_sql, export_jobs, export_sql, model_jobs, model_sql


def _cases(jobs, sql_module):
    for const in sorted(dir(sql_module)):
        if const.endswith("_SQL"):
            name = const[:-4].lower()
            if hasattr(jobs, name):
                yield pytest.param(jobs, name, getattr(sql_module, const), id=name)


CASES = [
    *_cases(dump_jobs, dump_sql),
    *_cases(model_jobs, model_sql),
    *_cases(export_jobs, export_sql),
]


@pytest.mark.parametrize("jobs,name,sql", CASES)
def test_tiny_matches_reference(spark, tiny, jobs, name, sql):
    got = C.rows_of_spark(getattr(jobs, name)(spark, tiny))
    ref = C.rows_of_duck(C.duck(tiny), sql)
    assert not C.diff(got, ref), C.diff(got, ref)


ODD_CASES = [c for c in CASES if c.id in {
    "record_keys", "record_attributes", "record_similar", "build_catalog", "explode_links",
    "assign_ids", "dump_validation", "catalog_history", "repeated_keys", "recommend_for_users",
    "read_recommendations_csv", "export_csv_roundtrip", "top_title_groups", "top_products_report",
    "sample_rows", "score_matrix", "export_integrity", "export_score_summary",
}]


@pytest.mark.parametrize("jobs,name,sql", ODD_CASES)
def test_odd_rows_match_reference(spark, odd, jobs, name, sql):
    got = C.rows_of_spark(getattr(jobs, name)(spark, odd))
    ref = C.rows_of_duck(C.duck(odd), sql)
    assert not C.diff(got, ref), C.diff(got, ref)
