"""Jobs over the customer reviews inside raw text dumps.

All read the text files under ``landing_dir/file_id=<id>/``; ``files`` is their
delivery manifest, which orders them by snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..operators import model as m
from ..operators import recommendations as rec
from ..operators import reviews
from ..operators.lookup import lookup_join
from ..session import fresh_output_dir, materialize
from ..sources.tables import read_text_lines
from .dump import Dump

RANKS = (5, 10, 20)
REG_PARAMS = (0.05, 0.1, 0.2)


def _dump(spark: SparkSession, landing_dir: str, files: DataFrame) -> Dump:
    return Dump.of(files, materialize(read_text_lines(spark, landing_dir), "text-lines"))


def _ratings(d: Dump) -> DataFrame:
    return materialize(reviews.review_ratings(d.lines, d.keyed, d.files), "ratings")


def review_ratings(spark: SparkSession, landing_dir: str, files: DataFrame) -> DataFrame:
    """Every customer's last rating of every product they reviewed."""
    return _ratings(_dump(spark, landing_dir, files))


def recommend_to_customers(spark: SparkSession, landing_dir: str, files: DataFrame, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """Fit on the customers' own ratings, and write and return the ``k`` best products for each of them.

    Columns: customer, rank, asin, title, product_group, predicted_rating.
    Products that a customer has rated already stay in the list.
    """
    d = _dump(spark, landing_dir, files)
    ratings, customers, products = reviews.number_ratings(_ratings(d))
    if ratings.isEmpty():
        raise ValueError(f"no review with a rating in {landing_dir}")
    flat = materialize(rec.flatten_recommendations(m.model_top_k(m.fit_als(ratings), k)), "recommendations")
    named = lookup_join(flat, rec.describe_items(products, d.catalog), "item_id")
    named = named.join(customers.withColumnRenamed("id", "user_id"), "user_id")
    out = output_dir or fresh_output_dir(spark, "recommend_to_customers")
    named.select("customer", "rank", "asin", "title", "product_group", "predicted_rating").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tune_rating_model(
    spark: SparkSession,
    landing_dir: str,
    files: DataFrame,
    ranks: tuple[int, ...] = RANKS,
    reg_params: tuple[float, ...] = REG_PARAMS,
    train_percent: int = 80,
    seed: int = 42,
) -> DataFrame:
    """Error of every combination of model settings on held-out ratings, beside that of a constant guess.

    Whether a rating is held out depends on customer and product alone. Ratings
    are scored if training has both. ``constant_rmse`` is the error of always
    guessing the mean training rating; ``best`` marks one row with the least error.
    """
    named = _ratings(_dump(spark, landing_dir, files))
    in_training = unit_hash(F.concat_ws("|", F.lit(str(seed)), "customer", "asin")) % 100 < train_percent
    train, customers, products = reviews.number_ratings(named.where(in_training))
    test = lookup_join(named.where(~in_training), products.withColumnRenamed("id", "item_id"), "asin", "inner")
    test = materialize(test.join(customers.withColumnRenamed("id", "user_id"), "customer").select("user_id", "item_id", "rating"), "scorable-ratings")
    guess = train.agg(F.avg("rating")).first()[0]
    constant, n = m.rmse(test.withColumn("prediction", F.lit(guess).cast("double"))).first()
    rows = []
    for rank in ranks:
        for reg_param in reg_params:
            error = m.rmse(m.score_with_model(m.fit_als(train, rank=rank, reg_param=reg_param), test)).first()["rmse"] if n else None
            rows.append((rank, float(reg_param), n, error, constant))
    best = min((r[3], i) for i, r in enumerate(rows))[1] if n else None
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(rows)], "rank int, reg_param double, n_scored long, rmse double, constant_rmse double, best boolean"
    )
