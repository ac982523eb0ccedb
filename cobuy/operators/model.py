"""Training, scoring and evaluation of the recommender.

The model is explicit-feedback ALS by default (every link is rated 1.0, so
scores gather near ``1 - regParam``). A deterministic stand-in model with
hash-derived factors makes every step after the fit reproducible and
checkable against plain SQL.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import dot, pair_hash, standin_factors
from ..session import materialize
from .topk import blocked_top_k

TRAIN, TEST = "train", "test"
# Interactions per ALS block: more of them are spread over more blocks, and so over more tasks.
MIN_BLOCKS, ROWS_PER_BLOCK = 10, 2_000_000


def split_interactions(interactions: DataFrame, train_percent: int = 80, seed: int = 42) -> DataFrame:
    """Add ``side``: ``train`` when unit_hash('<seed>|<user>|<item>') % 100 < train_percent.

    The split depends only on the pair, not on partitioning or row order, and
    repeated rows fall on the same side.
    """
    bucket = F.pmod(pair_hash(seed, "user_id", "item_id"), F.lit(100))
    return interactions.withColumn("side", F.when(bucket < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def train_part(split: DataFrame) -> DataFrame:
    return split.where(F.col("side") == TRAIN).drop("side")


def test_part(split: DataFrame) -> DataFrame:
    return split.where(F.col("side") == TEST).drop("side")


def cold_test_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose user or item never occurs in training, with which one."""
    users = train.select(F.col("user_id").alias("_u")).distinct().withColumn("_hu", F.lit(True))
    items = train.select(F.col("item_id").alias("_i")).distinct().withColumn("_hi", F.lit(True))
    flagged = (
        test.join(users, test["user_id"] == users["_u"], "left")
        .join(items, test["item_id"] == items["_i"], "left")
        .select(
            "user_id",
            "item_id",
            F.col("_hu").isNull().alias("cold_user"),
            F.col("_hi").isNull().alias("cold_item"),
        )
    )
    return flagged.where(F.col("cold_user") | F.col("cold_item"))


def scorable(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose user and item both occur in training (semi joins)."""
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    return test.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi")


def standin_score_pairs(train: DataFrame, test: DataFrame, rank: int = 10) -> DataFrame:
    """Score test rows with the hash-derived stand-in model of the training rows."""
    return scorable(train, test).select(
        "user_id",
        "item_id",
        "rating",
        dot(standin_factors(F.col("user_id"), "u", rank), standin_factors(F.col("item_id"), "i", rank)).alias(
            "prediction"
        ),
    )


def rmse(scored: DataFrame) -> DataFrame:
    """One row: ``rmse`` over scored rows (null when none) and ``n``."""
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n"))


def standin_users(interactions: DataFrame, rank: int = 10) -> DataFrame:
    return interactions.select("user_id").distinct().select(
        "user_id", standin_factors(F.col("user_id"), "u", rank).alias("features")
    )


def standin_items(interactions: DataFrame, rank: int = 10) -> DataFrame:
    return interactions.select("item_id").distinct().select(
        "item_id", standin_factors(F.col("item_id"), "i", rank).alias("features")
    )


def lowest_users(users: DataFrame, user_count: int) -> DataFrame:
    """The ``user_count`` lowest user IDs (a bounded top-n, merged on the driver)."""
    return users.orderBy("user_id").limit(user_count)


def standin_top_k(interactions: DataFrame, k: int = 10, user_count: int | None = None, rank: int = 10) -> DataFrame:
    """Top-k lists of the stand-in model of ``interactions``; optionally for the lowest users only.

    The model's factor tables are materialised once, as a fitted model's are.
    """
    users = standin_users(interactions, rank)
    if user_count is not None:
        users = lowest_users(users, user_count)
    return blocked_top_k(materialize(users, "standin-users"), materialize(standin_items(interactions, rank), "standin-items"), k)


def fit_als(
    interactions: DataFrame,
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.1,
    seed: int = 42,
    implicit_prefs: bool = False,
    alpha: float = 1.0,
    num_blocks: int | None = None,
) -> ALSModel:
    """Fit ALS on ``user_id, item_id, rating``; empty input is an error."""
    rows = interactions.count()
    if not rows:
        raise ValueError("cannot fit a recommender on empty interactions")
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        implicitPrefs=implicit_prefs,
        alpha=alpha,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        coldStartStrategy="drop",
    )
    blocks = num_blocks or max(MIN_BLOCKS, -(-rows // ROWS_PER_BLOCK))
    return als.setNumUserBlocks(blocks).setNumItemBlocks(blocks).fit(interactions)


def model_factors(model: ALSModel) -> DataFrame:
    """``side, id, features`` for both factor tables."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def score_with_model(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Predictions for pairs whose user and item the model knows (others dropped)."""
    return model.transform(pairs).select("user_id", "item_id", "rating", "prediction")


def _order_lists(nested: DataFrame) -> DataFrame:
    ordered = F.sort_array(F.transform("recommendations", lambda e: F.struct((-e["rating"]).alias("neg"), e["item_id"].alias("item_id"))))
    return nested.select(
        "user_id",
        F.transform(ordered, lambda e: F.struct(e["item_id"].alias("item_id"), (-e["neg"]).alias("rating"))).alias(
            "recommendations"
        ),
    )


def model_top_k(model: ALSModel, k: int = 10) -> DataFrame:
    """Top-k lists for every user, ordered by rating desc then item_id; ratings are floats, as the model's factors are."""
    users, items = (
        materialize(factors.select(F.col("id").alias(name), "features"), f"model-{name}")
        for factors, name in ((model.userFactors, "user_id"), (model.itemFactors, "item_id"))
    )
    lists = blocked_top_k(users, items, k)
    return _order_lists(lists.withColumn("recommendations", F.col("recommendations").cast("array<struct<item_id:int,rating:float>>")))


def model_top_k_for_users(model: ALSModel, user_count: int = 10, k: int = 10) -> DataFrame:
    """Top-k lists for the ``user_count`` lowest user IDs only."""
    users = lowest_users(model.userFactors.select(F.col("id").alias("user_id")), user_count)
    return _order_lists(model.recommendForUserSubset(users, k))
