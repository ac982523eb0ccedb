"""Deal a table's rows uniformly at random to shards of exact size.

Every way to deal the rows is equally likely, and shard sizes differ by one row
at most. How many rows each source partition gives to each shard follows the
multivariate hypergeometric distribution; that matrix (partitions by shards) is
drawn first. Then each partition permutes its rows and cuts them by its line of
the matrix, rows are exchanged, and each shard permutes what it received.

The matrix is drawn on Spark's driver from one count per partition; rows never
leave Spark's own operators.

Defined results: identical rows and repeated IDs are dealt one by one; nulls
are allowed in every column; with fewer rows than shards some stay empty.
"""

from __future__ import annotations

import random
from itertools import accumulate
from math import exp, lgamma

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.llm.numbering import number_within
from cobuy.session import materialize


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken without replacement are among the ``good`` ones.

    Walks outwards from the most likely value, so that it takes about as many
    steps as the standard deviation, for populations of any size.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    peak = exp(log_choose(good, mode) + log_choose(bad, drawn - mode) - log_choose(good + bad, drawn))
    left = rng.random() - peak
    down, up, p_down, p_up = mode, mode, peak, peak
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each partition gives to each shard; shard sums differ by one at most."""
    rng, total = random.Random(seed), sum(partition_rows)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in partition_rows:
        line, rest = [], sum(free)
        for s, room in enumerate(free):
            taken = hypergeometric(rng, room, rest - room, rows)
            line.append(taken)
            rest -= room
            rows -= taken
            free[s] -= taken
        matrix.append(line)
    return matrix


def deal_to_shards(rows: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Return ``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard from 0."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    spark = rows.sparkSession
    rows = rows.select(*(f"`{c}`" for c in rows.columns if c not in ("shard", "slot")))
    # Written once, so that a row's partition and place stay the same when a task runs again.
    placed = materialize(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "placed-rows")
    placed = placed.withColumn("origin", F.shiftright("place", 33))
    counts = sorted(placed.groupBy("origin").count().collect())
    matrix = communication_matrix([c["count"] for c in counts], shards, seed)
    lines = [(c["origin"], list(accumulate(line))) for c, line in zip(counts, matrix, strict=True)]
    cuts = spark.createDataFrame(lines, "origin long, cuts array<long>")
    local = F.row_number().over(Window.partitionBy("origin").orderBy(F.xxhash64("place", F.lit(seed)), "place"))
    dealt = (
        placed.withColumn("local", local)
        .join(cuts, "origin")
        .withColumn("shard", F.size(F.filter("cuts", lambda c: c < F.col("local"))))
        .select("row", "place", "shard")
    )
    slotted = number_within(dealt, "shard", F.xxhash64("place", F.lit(seed + 1)), sum(c["count"] for c in counts), "slot")
    return slotted.select("row.*", "shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to eight training shards with equal numbers of rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = deal_to_shards(narrow, 8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
