"""Top-k, scoring and ALS invariants against brute force."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobuy.operators import model as m


def _brute_top_k(users, items, k):
    out = {}
    for uid, uf in users:
        scores = sorted(((-float(np.dot(uf, vf)), iid) for iid, vf in items))[:k]
        out[uid] = [(iid, -s) for s, iid in scores]
    return out


def test_lists_of_a_model_need_its_factors_only(spark):
    """No product is compared with all others by the model itself, which takes far longer."""
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id int, features array<float>")
    items = spark.createDataFrame([(5, [0.5, 0.1]), (6, [0.25, 2.0]), (7, [0.5, 0.0])], "id int, features array<float>")
    lists = m.model_top_k(SimpleNamespace(userFactors=users, itemFactors=items), 2)
    assert lists.schema["recommendations"].dataType.simpleString() == "array<struct<item_id:int,rating:float>>"
    got = {r["user_id"]: [tuple(e) for e in r["recommendations"]] for r in lists.collect()}
    assert got == {1: [(5, 0.5), (7, 0.5)], 2: [(6, 2.0), (5, pytest.approx(0.1))]}


def _interactions(spark):
    rows = [(u, (u * 7 + j) % 40, 1.0) for u in range(40) for j in range(6)]
    rows += rows[:15]  # repeated links
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


def test_als_fit_factors_predictions_and_top_k(spark):
    inter = _interactions(spark)
    model = m.fit_als(inter)
    factors = m.model_factors(model)
    assert factors.where("side = 'user'").count() == inter.select("user_id").distinct().count()
    assert factors.where("side = 'item'").count() == inter.select("item_id").distinct().count()
    assert factors.select(F.min(F.size("features")), F.max(F.size("features"))).first() == (10, 10)
    pred = m.score_with_model(model, inter)
    uf = {r["id"]: r["features"] for r in model.userFactors.collect()}
    vf = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    for r in pred.limit(50).collect():
        assert abs(r["prediction"] - float(np.dot(uf[r["user_id"]], vf[r["item_id"]]))) < 1e-5
    fit_rmse = m.rmse(pred).first()["rmse"]
    assert fit_rmse <= 0.3
    lists = {r["user_id"]: r["recommendations"] for r in m.model_top_k(model, 5).collect()}
    for uid in list(uf)[:10]:
        scores = sorted((-float(np.dot(uf[uid], v)), iid) for iid, v in vf.items())
        got = [e["rating"] for e in lists[uid]]
        assert np.allclose(got, [-s for s, _ in scores[:5]], atol=1e-5)
        assert got == sorted(got, reverse=True)
    few = m.model_top_k_for_users(model, 3, 5).collect()
    assert sorted(r["user_id"] for r in few) == sorted(uf)[:3]


def test_fit_on_empty_input_is_an_error(spark):
    empty = spark.createDataFrame([], "user_id int, item_id int, rating double")
    with pytest.raises(ValueError):
        m.fit_als(empty)


def test_rmse_of_no_rows_is_null(spark):
    empty = spark.createDataFrame([], "user_id int, item_id int, rating double, prediction double")
    assert tuple(m.rmse(empty).first()) == (None, 0)


def test_split_is_disjoint_complete_and_keeps_repeats_together(spark):
    inter = _interactions(spark)
    split = m.split_interactions(inter)
    assert split.count() == inter.count()
    sides = split.groupBy("user_id", "item_id").agg(F.countDistinct("side").alias("n"))
    assert sides.where("n > 1").count() == 0
    train, test = m.train_part(split), m.test_part(split)
    assert train.count() + test.count() == inter.count()
    cold = m.cold_test_pairs(train, test)
    scored = m.scorable(train, test)
    assert cold.count() + scored.count() == test.count()
