"""Graph size estimates and hot targets against exact counts."""

from cobuy.plans import dump_jobs
from cobuy.plans.dump import Dump


def test_graph_size_estimates_within_two_percent(spark, small):
    d = Dump(spark, small)
    est = dump_jobs.approx_graph_size(spark, small).first()
    exact = {
        "sources": d.links.select("src").distinct().count(),
        "targets": d.links.select("dst").distinct().count(),
        "vertices": d.vertices.count(),
        "catalog_keys": d.catalog.count(),
    }
    for key, value in exact.items():
        assert abs(est[key] - value) <= 0.02 * value, key
    assert est["links"] == d.links.count()


def test_hot_targets_bounds(spark, small):
    share = 0.01
    d = Dump(spark, small)
    total = d.links.count()
    exact = {r[0]: r[1] for r in d.links.groupBy("dst").count().collect()}
    got = {r["asin"]: r["in_links"] for r in dump_jobs.approx_hot_targets(spark, small, share).collect()}
    for key, n in exact.items():
        if n > share * total:
            assert key in got
        if n < share * total / 2:
            assert key not in got
    for key, n in got.items():
        assert abs(n - exact[key]) <= 0.001 * total
