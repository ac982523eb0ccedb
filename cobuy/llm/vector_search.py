"""Exact nearest vectors by inner product, with early pruning.

Candidates lie in memory dimension by dimension. For each query, scores grow by
one block of dimensions at a time over all remaining candidates. What the
unread dimensions can still add is at most the product of both vectors'
remaining lengths; candidates that can't reach the k-th best lower bound are
dropped, and the rest is compacted, before the next block is read.

Query groups meet candidate groups of bounded size in one task each, so memory
doesn't grow with the table; every query keeps its k best per task.

Defined results: vectors that are null or hold a null, NaN or infinity, and
rows without an ID, take no part; only vectors of equal length are compared; a
query is not its own result, nor are rows that repeat its ID; repeated rows
count one by one; ties go to the smaller ID. Scores are exact for whole-number
components while they stay below 2^53.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.session import materialize

QUERY_ROWS = 2048
CANDIDATE_ROWS = 32768
DIMENSIONS = 16


def _tails(columns: np.ndarray, step: int) -> np.ndarray:
    """Length of what is left of every vector before each block of dimensions (one entry more than blocks)."""
    squares = np.add.reduceat(columns * columns, np.arange(0, len(columns), step), axis=0)
    tails = np.zeros((len(squares) + 1, columns.shape[1]))
    tails[:-1] = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
    return tails


def best_matches(
    query: np.ndarray, query_tail: np.ndarray, columns: np.ndarray, tails: np.ndarray, ids: np.ndarray, k: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best candidates (columns of ``columns``), best first."""
    alive, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for block, start in enumerate(range(0, len(columns), step)):
        part = columns[start : start + step]
        part = part if len(alive) == columns.shape[1] else part[:, alive]
        scores = scores + query[start : start + step] @ part
        if len(alive) > k:
            # Rounding of the lengths stays far below this margin.
            room = query_tail[block + 1] * tails[block + 1, alive] * (1 + 1e-9) + 1e-6
            floor = np.partition(scores - room, len(alive) - k)[len(alive) - k]
            keep = scores + room >= floor
            alive, scores = alive[keep], scores[keep]
    order = np.lexsort((ids[alive], -scores))[:k]
    return alive[order], scores[order]


def _search(k: int, step: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            columns = np.ascontiguousarray(np.stack(candidates["vector"].to_numpy()).T.astype(np.float64))
            tails, ids = _tails(columns, step), candidates["vec_id"].to_numpy()
            wanted = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            query_tails = _tails(wanted.T, step).T
            repeats = candidates["vec_id"].value_counts()
            for query_id, query, tail in zip(queries["vec_id"], wanted, query_tails, strict=True):
                # The query's own rows may be among the best, so as many more are asked for.
                own = int(repeats.get(query_id, 0))
                at, scores = best_matches(query, tail, columns, tails, ids, k + own, step)
                other = ids[at] != query_id
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][other][:k], "score": scores[other][:k]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each row where ``is_query`` holds: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of its k best."""
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(
        vectors.where(sound & F.col(f"`{id_column}`").isNotNull() & (F.size(vector) > 0)).select(
            F.col(f"`{id_column}`").cast("long").alias("vec_id"),
            vector.alias("vector"),
            F.size(vector).alias("length"),
            F.coalesce(is_query, F.lit(False)).alias("asked"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "vectors",
    )
    total, asked = rows.agg(F.count(F.lit(1)), F.coalesce(F.count_if("asked"), F.lit(0))).first()
    query_groups, candidate_groups = -(-asked // QUERY_ROWS) or 1, -(-total // CANDIDATE_ROWS) or 1
    group = F.xxhash64("place")

    def groups(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = rows.where("asked").select(
        "vec_id", "vector", "length", F.pmod(group, F.lit(query_groups)).cast("int").alias("q"), groups(candidate_groups).alias("c")
    )
    candidates = rows.select(
        "vec_id", "vector", "length", F.pmod(group, F.lit(candidate_groups)).cast("int").alias("c"), groups(query_groups).alias("q")
    )
    keys = ["length", "q", "c"]
    found = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInPandas(_search(k, DIMENSIONS), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by inner product of components in 256ths."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = nearest_vectors(vectors.where(sound).select("vec_id", whole.alias("embedding")), F.col("vec_id") % 50 == 0, 5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
