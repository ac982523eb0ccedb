"""Interleave sources so that every stretch of the mix has the target weights.

Sources with the same number of rows and the same weight share a lane, in which
they take turns row by row. A lane's rows form blocks, one for each slot of the
mix. If all lanes ran at once, each at the speed of its weights until it is
empty, a block would begin and end at certain slots; it is released at the first
and due at the second. In each slot the released block with the earliest
deadline goes next. No deadline is missed, as the speeds always fill the slots,
so every source stays within one block of its share throughout.

There are far fewer lanes than sources: their row counts differ, so n rows have
at most about the square root of 2n lanes with weights that follow from the
counts. Sources stay in Spark tables; the schedule is laid out in one place and
holds a few numbers for each block.

Defined results: all rows stay, once each. Rows of sources without a weight of
their own, or with a null source, count as one source with the weight of
``others``. Ties between deadlines go to the lane listed first. The last block
of a lane may be short. When a source has no rows left, the others share its
slots by their weights.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.llm.numbering import number_within
from cobuy.session import materialize

BLOCK_ROWS = 64
_ROUNDING = 1e-6


def schedule(blocks: list[int], weights: list[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lane, the number within the lane and the slot of every block."""
    count, speed = np.asarray(blocks, np.int64), np.asarray(weights, np.float64)
    lane = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(lane)) - np.repeat(np.cumsum(count) - count, count)
    # Slots filled by the time at which each lane runs out: its forerunners' blocks, and the others' by their speed.
    ends = count / speed
    order = np.argsort(ends)
    running = np.cumsum(speed[order][::-1])[::-1] - speed[order]
    filled = np.cumsum(count[order]) + ends[order] * running
    times, filled = np.append(0.0, ends[order]), np.append(0.0, filled)
    release = np.floor(np.interp(number / speed[lane], times, filled) + _ROUNDING).astype(np.int64)
    due = np.ceil(np.interp((number + 1) / speed[lane], times, filled) - _ROUNDING).astype(np.int64)
    slots, ready, waiting = np.empty(len(lane), np.int64), [], np.argsort(release, kind="stable")
    at = 0
    for slot in range(len(lane)):
        while at < len(lane) and (release[waiting[at]] <= slot or not ready):
            heapq.heappush(ready, (due[waiting[at]], waiting[at]))
            at += 1
        slots[heapq.heappop(ready)[1]] = slot
    return lane, number, slots


def one_period(weights: list[int]) -> list[int]:
    """The lane of each slot when every lane has as many blocks as its weight."""
    lane, _, slots = schedule(weights, weights)
    return lane[np.argsort(slots)].tolist()


def places_in_mix(
    rows: DataFrame,
    weights: dict[str, float] | DataFrame,
    others: float,
    block_rows: int = BLOCK_ROWS,
    seed: int = 42,
) -> DataFrame:
    """The ``id``, ``slot`` and ``place`` of rows given as ``id`` (a hash of the row) and ``name`` (its source)."""
    spark = rows.sparkSession
    if isinstance(weights, dict):
        weights = F.broadcast(spark.createDataFrame([(n, float(w)) for n, w in weights.items()], "name string, weight double"))
    if others <= 0 or not weights.where("weight <= 0 or weight is null").isEmpty():
        raise ValueError("weights are above zero")
    # All sources without a weight are one, with an empty name; the others' names begin with a sign.
    known = F.col("weight").isNotNull()
    source = F.when(known, F.concat(F.lit("="), "name")).otherwise("").alias("source")
    named = materialize(rows.join(weights, "name", "left").select("id", source, F.coalesce("weight", F.lit(float(others))).alias("weight")), "weighted-rows")
    sizes = materialize(named.groupBy("source", "weight").agg(F.count(F.lit(1)).alias("size")), "source-sizes")
    lanes = sizes.groupBy("size", "weight").agg(F.count(F.lit(1)).alias("sources")).orderBy(F.desc("size"), "weight").collect()
    lane, number, slots = schedule([-(-r["size"] * r["sources"] // block_rows) for r in lanes], [r["weight"] * r["sources"] for r in lanes])
    plan = materialize(spark.createDataFrame(pa.table({"lane": lane, "block": number, "slot": slots})), "mix-schedule")
    lane_table = spark.createDataFrame([(i, *r) for i, r in enumerate(lanes)], "lane long, size long, weight double, sources long")
    laned = sizes.join(lane_table, ["size", "weight"]).select("source", "lane", "sources")
    turns = materialize(number_within(laned, "lane", F.xxhash64("source", F.lit(seed)), sum(r["sources"] for r in lanes), "turn"), "source-turns")
    total = sum(r["size"] * r["sources"] for r in lanes)
    numbered = number_within(named.drop("weight"), "source", F.xxhash64("id", F.lit(seed)), total, "number").join(turns, "source")
    in_lane = F.col("number") * F.col("sources") + F.col("turn")
    placed = numbered.select("id", "lane", F.floor(in_lane / block_rows).alias("block"), (in_lane % block_rows).cast("int").alias("place"))
    return placed.join(plan, ["lane", "block"]).select("id", "slot", "place")


def interleave(
    rows: DataFrame,
    weights: dict[str, float] | DataFrame,
    others: float,
    block_rows: int = BLOCK_ROWS,
    source_column: str = "source",
    seed: int = 42,
    key_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Return ``rows`` with ``slot``, the block's place in the mix, and ``place``, the row's place in the block.

    ``weights`` are given by source, as a dictionary or as a table of ``name`` and
    ``weight`` for any number of sources. ``key_columns`` (all, unless given) tell
    rows apart: the same rows get the same places each time, however they are
    stored. The places are worked out from a hash of the keys and the source
    alone; whole rows are exchanged once, to attach their places.
    """
    rows = rows.select(*(f"`{c}`" for c in rows.columns if c not in ("slot", "place")))
    key = F.xxhash64(*(F.col(f"`{c}`") for c in (*(key_columns or rows.columns), source_column))).alias("id")
    name = F.col(f"`{source_column}`").cast("string").alias("name")
    # Rows with the same key share the places that their key was given.
    by_key = places_in_mix(rows.select(key, name), weights, others, block_rows, seed).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("slot", "place"))).alias("places"))
    copy = F.row_number().over(Window.partitionBy("id").orderBy("name"))
    keyed = rows.select(F.struct("*").alias("row"), name, key).withColumn("copy", copy)
    at = F.element_at("places", F.col("copy"))
    return keyed.join(by_key, "id").select("row.*", at["slot"].alias("slot"), at["place"].alias("place"))


def smoothed_weights(rows: DataFrame, power: float = 0.5, source_column: str = "source") -> tuple[DataFrame, float]:
    """A table of each source's weight, its row count to ``power``, and the weight of rows without a source."""
    sizes = rows.groupBy(F.col(f"`{source_column}`").cast("string").alias("name")).count()
    weights = materialize(sizes.select("name", F.pow("count", F.lit(power)).alias("weight")), "source-weights")
    missing = weights.where("name is null").first()
    return weights.where("name is not null"), missing["weight"] if missing else 1.0


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a training mix in which small sources weigh more than their size."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "n_chars")
    weights, others = smoothed_weights(docs)
    return interleave(docs, weights, others, key_columns=("doc_id",))
