"""Jobs that split, fit, score and recommend from the interactions of a dump.

``*standin*`` jobs and the ``score_pairs``/``recommend_*`` family use the
deterministic hash-derived stand-in model, so their output is fixed by the
input; the ``fit_*``/``model_*``/``recommend_export*``/``holdout_*`` jobs fit
MLlib ALS.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import model as m
from ..operators import recommendations as rec
from ..operators import reports
from ..operators.lookup import lookup_join
from ..operators.ranking import rank_quality, rank_summary
from ..session import fresh_output_dir, materialize
from ..sources.export_csv import write_recommendations_csv
from .dump import Dump


def _split(d: Dump):
    split = m.split_interactions(d.interactions)
    return m.train_part(split), m.test_part(split)


def split_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions with their reproducible 80/20 side."""
    return m.split_interactions(Dump(spark, tables_dir).interactions)


def cold_test_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows whose user or item is absent from training."""
    train, test = _split(Dump(spark, tables_dir))
    return m.cold_test_pairs(train, test)


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorable test rows scored by the stand-in model of the training rows."""
    train, test = _split(Dump(spark, tables_dir))
    return m.standin_score_pairs(train, test)


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the stand-in model's test scores, with the row count."""
    return m.rmse(score_pairs(spark, tables_dir))


def recommend_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Stand-in top-k lists for every user of the interactions."""
    return m.standin_top_k(Dump(spark, tables_dir).interactions, k)


def recommend_for_users(spark: SparkSession, tables_dir: str, user_count: int = 10, k: int = 10) -> DataFrame:
    """Stand-in top-k lists for the lowest user IDs only."""
    return m.standin_top_k(Dump(spark, tables_dir).interactions, k, user_count=user_count)


def flatten_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in lists for every user, one row per entry."""
    return rec.flatten_recommendations(recommend_top_k(spark, tables_dir))


def decode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened stand-in recommendations with item keys."""
    d = Dump(spark, tables_dir)
    flat = materialize(rec.flatten_recommendations(m.standin_top_k(d.interactions)), "recommendations")
    return rec.decode_items(flat, d.dictionary)


def enrich_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in recommendations for every user in the six export columns."""
    d = Dump(spark, tables_dir)
    return _export(d, m.standin_top_k(d.interactions))


def _export(d: Dump, nested: DataFrame) -> DataFrame:
    """The six export columns of nested lists; every item is described once, then attached to the lists it is in."""
    flat = materialize(rec.flatten_recommendations(nested), "recommendations")
    return lookup_join(flat, rec.describe_items(d.dictionary, d.catalog), "item_id").select(*rec.EXPORT_COLUMNS)


def recommend_export_standin(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             user_count: int = 10, k: int = 10) -> DataFrame:
    """For ten products, the ten to recommend and what they are called (stand-in model).

    Writes the export as a CSV folder and returns its rows.
    """
    d = Dump(spark, tables_dir)
    export = _export(d, m.standin_top_k(d.interactions, k, user_count=user_count))
    return _write_export(spark, export, output_dir or fresh_output_dir(spark, "recommend_export_standin"))


def _write_export(spark: SparkSession, export: DataFrame, out: str) -> DataFrame:
    """Write the export CSV folder, then return its rows from a written parquet copy."""
    export_table = f"{out}/table"
    export.write.mode("overwrite").parquet(export_table)
    written = spark.read.parquet(export_table)
    write_recommendations_csv(written, f"{out}/csv")
    return written


def fit_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS (explicit, rank 10, 10 iterations, regParam 0.1, seed 42) factors of all interactions."""
    return m.model_factors(m.fit_als(Dump(spark, tables_dir).interactions))


def fit_als_implicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS factors with links as implicit preferences (alpha 1.0)."""
    return m.model_factors(m.fit_als(Dump(spark, tables_dir).interactions, implicit_prefs=True, alpha=1.0))


def model_score_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS fitted on the training part scores every scorable test row."""
    train, test = _split(Dump(spark, tables_dir))
    model = m.fit_als(train)
    return m.score_with_model(model, test)


def model_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k lists of every user of ALS fitted on all interactions."""
    return m.model_top_k(m.fit_als(Dump(spark, tables_dir).interactions), k)


def model_top_k_for_users(spark: SparkSession, tables_dir: str, user_count: int = 10, k: int = 10) -> DataFrame:
    """Top-k lists of the lowest user IDs of ALS fitted on all interactions."""
    return m.model_top_k_for_users(m.fit_als(Dump(spark, tables_dir).interactions), user_count, k)


def recommend_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     user_count: int = 10, k: int = 10) -> DataFrame:
    """Fit on all links, recommend k products to the lowest user_count products, write the CSV export."""
    d = Dump(spark, tables_dir)
    model = m.fit_als(d.interactions)
    export = _export(d, m.model_top_k_for_users(model, user_count, k))
    return _write_export(spark, export, output_dir or fresh_output_dir(spark, "recommend_export"))


def recommend_export_all_users(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                               k: int = 10) -> DataFrame:
    """Fit on all links and export enriched top-k lists for every user."""
    d = Dump(spark, tables_dir)
    model = m.fit_als(d.interactions)
    export = _export(d, m.model_top_k(model, k))
    return _write_export(spark, export, output_dir or fresh_output_dir(spark, "recommend_export_all_users"))


def holdout_evaluation(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       user_count: int = 10, k: int = 10) -> DataFrame:
    """Fit on the 80% part, RMSE on the scorable rest; export and report from that same model.

    Returns one row ``n_train, n_test, n_scored, rmse``. Writes the export
    (as recommend_export), its top-products report and its score matrix.
    """
    out = output_dir or fresh_output_dir(spark, "holdout_evaluation")
    d = Dump(spark, tables_dir)
    split = m.split_interactions(d.interactions)
    train, test = m.train_part(split), m.test_part(split)
    model = m.fit_als(train)
    export = _write_export(spark, _export(d, m.model_top_k_for_users(model, user_count, k)), f"{out}/export")
    one_run = export.withColumn("run_id", F.lit(0).cast("long"))
    top = reports.top_titles(one_run)
    pairs = reports.top_title_groups(one_run, top)
    reports.top_products_report(top, reports.resolve_title_group(pairs)).write.mode("overwrite").parquet(
        f"{out}/top_products"
    )
    reports.score_matrix(one_run).write.mode("overwrite").parquet(f"{out}/score_matrix")
    counts = split.groupBy().agg(
        F.count(F.when(F.col("side") == m.TRAIN, 1)).alias("n_train"),
        F.count(F.when(F.col("side") == m.TEST, 1)).alias("n_test"),
    )
    metric = m.rmse(m.score_with_model(model, test))
    return counts.select(
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
        metric.select(F.col("n").cast("long")).scalar().alias("n_scored"),
        metric.select("rmse").scalar().alias("rmse"),
    )


def ranking_evaluation(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """How well lists fitted on 80% of the links recover each user's other links; writes a one-row summary.

    Links that the model can't know, as training lacks their user or item, don't count.
    """
    out = output_dir or fresh_output_dir(spark, "ranking_evaluation")
    train, test = _split(Dump(spark, tables_dir))
    lists = m.model_top_k(m.fit_als(train), k).select("user_id", F.col("recommendations.item_id").alias("recommendations"))
    rank_quality(lists, m.scorable(train, test), k).write.mode("overwrite").parquet(f"{out}/users")
    quality = spark.read.parquet(f"{out}/users")
    rank_summary(quality).write.mode("overwrite").parquet(f"{out}/summary")
    return quality


def item_clusters(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Group products whose model factors lie close together into at most ``k`` clusters."""
    d = Dump(spark, tables_dir)
    factors = materialize(m.fit_als(d.interactions).itemFactors.select(F.col("id").alias("item_id"), "features"), "item-factors")
    points = factors.withColumn("point", array_to_vector("features"))
    fitted = KMeans(k=k, seed=seed, maxIter=50, tol=1e-6, featuresCol="point", predictionCol="cluster").fit(points)
    named = fitted.transform(points).join(rec.describe_items(d.dictionary, d.catalog), "item_id")
    return named.select("item_id", "asin", "title", "product_group", "features", "cluster")
