"""Co-purchase interactions from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COPURCHASES_SQL = """
WITH bought AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL)
SELECT a.p AS user_id, b.p AS item_id, CAST(count(*) AS DOUBLE) AS rating
FROM bought a JOIN bought b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2
"""


# Rows that one task sorts or counts: more of them go to more tasks, not into more memory.
ROWS_PER_TASK = 1_000_000


def _tasks(spark: SparkSession, rows: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def order_copurchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two products bought together: in how many orders, in both directions."""
    lines = spark.read.parquet(f"{tables_dir}/lineitem.parquet").where("l_partkey is not null").select("l_orderkey", "l_partkey")
    bought = lines.repartition(_tasks(spark, lines.count()), "l_orderkey").distinct()
    n_pairs = bought.groupBy("l_orderkey").count().agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    other = bought.select("l_orderkey", F.col("l_partkey").alias("other"))
    # Each pair is counted once and then given in both directions.
    pairs = bought.join(other, "l_orderkey").where("l_partkey < other").select("l_partkey", "other")
    pairs = pairs.repartition(_tasks(spark, n_pairs), "l_partkey", "other").groupBy("l_partkey", "other").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct(F.col("l_partkey").alias("u"), F.col("other").alias("i")), F.struct(F.col("other").alias("u"), F.col("l_partkey").alias("i")))
    return pairs.select(F.explode(both).alias("p"), "n").select(
        F.col("p.u").cast("long").alias("user_id"), F.col("p.i").cast("long").alias("item_id"), F.col("n").cast("double").alias("rating")
    )
