"""Joins with hot keys, connected components and the quality of ranked lists, on small made-up tables."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from cobuy.operators import components, graph
from cobuy.operators.lookup import lookup_join
from cobuy.operators.ranking import rank_quality, rank_summary


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_keys_are_spread(spark, how):
    keys = [7] * 3000 + [8] * 900 + [None] * 300 + list(range(100, 400))
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, item int").repartition(6)
    table = spark.createDataFrame([(7, "hot", None), *((i, f"name{i}", 1) for i in range(100, 390))], "item int, name string, note int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(rows, table, "item", how, share=0.1).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    names = {7: "hot"} | {i: f"name{i}" for i in range(100, 390)}
    want = [(i, k, names.get(k)) for i, k in enumerate(keys) if how == "left" or k in names]
    assert sorted((r["id"], r["item"], r["name"]) for r in joined) == want if how == "inner" else {(r["id"], r["item"], r["name"]) for r in joined} == set(want)
    assert len(joined) == len(want)
    assert max(collections.Counter(r["task"] for r in joined).values()) < len(joined) / 4


@pytest.mark.parametrize("per_task", [1_000_000, 0])
def test_components_of_a_long_chain_and_a_hub(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (None, 5)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_every_vertex_has_a_component(spark):
    pairs = [("b", "a"), ("b", "c"), ("c", "b"), ("X", "X"), ("é", "z"), ("z", "é"), ("a", "b")]
    links = spark.createDataFrame(pairs, "src string, dst string")
    ids = graph.assign_ids(graph.link_vertices(links))
    got = graph.link_components(graph.encode_links(links, ids), ids).collect()
    assert sorted(map(tuple, got)) == [("X", "X", 1), ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("z", "z", 2), ("é", "z", 2)]


def test_ranked_lists_against_figures_worked_by_hand(spark):
    lists = spark.createDataFrame([(1, [5, 6, 7]), (2, [5, 6, 7]), (4, [1])], "user_id int, recommendations array<int>")
    wanted = spark.createDataFrame([(1, 7), (1, 5), (1, 5), (1, 9), (2, 8), (3, 5)], "user_id int, item_id int")
    got = {r["user_id"]: r for r in rank_quality(lists, wanted, k=3).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1]["relevant"], got[1]["hits"], got[1]["precision"], got[1]["recall"]) == (3, 2, 2 / 3, 2 / 3)
    assert got[1]["ndcg"] == pytest.approx((1 + 1 / 2) / (1 + 1 / math.log2(3) + 1 / 2))
    assert got[2]["ndcg"] == got[3]["ndcg"] == 0 and got[3]["recommendations"] == []
    summary = rank_summary(rank_quality(lists, wanted, k=3)).first()
    assert summary["users"] == 3 and summary["recall"] == pytest.approx(2 / 9)
