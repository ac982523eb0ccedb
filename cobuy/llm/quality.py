"""Tell fluent documents from junk by how well a language model predicts them.

An interpolated modified Kneser-Ney model over runs of five UTF-8 bytes learns
from documents that are trusted. Bytes need no tokenizer and cover any script.

1. One pass over the texts counts, per task, the distinct byte runs and how
   often each occurs in trusted text. Spark sums the counts.
2. For every run that occurs anywhere in the corpus, joins with the counts of
   its shorter endings and contexts give its probability.
3. Runs and probabilities are dealt to shards of a fixed size; each is sent to
   the tasks in turn, and adds its part to the documents' log probabilities.

A document's perplexity is compared with that of trusted documents of the same
language and about the same length: it is rejected beyond their outer quantiles,
widened by a margin. Text that repeats itself is too predictable and falls below
the lower one. One in ``HELD_OUT`` trusted documents does not train the model, as
it predicts its own training text too well to say how odd other good text looks.

Defined results: null and empty texts have no perplexity and are accepted, as
are all documents if none is trusted. A language is never judged by the text of
others: the fewer trusted documents it has, the wider its margin, and without any
its documents are accepted. Documents without a language can be in any; without enough trusted
ones of their own kind they use the limits of all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobuy.llm import arrays
from cobuy.session import materialize

ORDER = 5
SHARD_RUNS = 4_000_000
HELD_OUT = 5
SMALL_SAMPLE_MARGIN = 2.0
MAX_BROADCAST_IDS = 5_000_000
_HELD_RUNS = 2_000_000
_PAD = 0x0A


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run of ``ORDER`` bytes that ends at each byte, oldest byte lowest, and the row offsets.

    Line ends stand before the text. There is one run for each byte of the row.
    """
    pad = ORDER - 1
    rows = len(offsets) - 1
    padded = np.full(len(data) + pad * rows + 16, _PAD, np.uint8)
    text = np.ones(len(data) + pad * rows, bool)
    heads = offsets[:-1] + pad * np.arange(rows)
    for i in range(pad):
        text[heads + i] = False
    padded[: len(text)][text] = data
    runs = np.empty((len(padded) - 8) // 8 * 8, np.uint64)
    for shift in range(8):
        runs[shift::8] = padded[shift : shift + len(runs)].view("<u8")
    runs &= np.uint64((1 << 8 * ORDER) - 1)
    # The run that ends at byte i begins ORDER - 1 bytes before it.
    return runs[: len(text)][np.append(text[pad:], np.zeros(pad, bool))], offsets


def _merge(runs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    flat, sums = np.concatenate(runs), np.concatenate(counts)
    order = np.argsort(flat)
    flat = flat[order]
    first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    return flat[first], np.add.reduceat(sums[order], first)


def _count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs, counts = [], []

    def merged() -> pa.RecordBatch:
        flat, sums = _merge(runs, counts)
        return pa.RecordBatch.from_arrays([pa.array(flat.view(np.int64)), pa.array(sums)], ["run", "n"])

    for batch, data, offsets in arrays.text_chunks(batches, "text"):
        if not len(data):
            continue
        flat, _ = byte_runs(data, offsets)
        trusted = np.repeat(batch.column("trusted").to_numpy(zero_copy_only=False), np.diff(offsets))
        for part, known in ((flat[trusted], 1), (flat[~trusted], 0)):
            if len(part):
                distinct, times = np.unique(part, return_counts=True)
                runs.append(distinct)
                counts.append(times * known)
        if sum(map(len, runs)) > _HELD_RUNS:
            flat, sums = _merge(runs, counts)
            if len(flat) > _HELD_RUNS // 2:
                yield merged()
                runs, counts = [], []
            else:
                runs, counts = [flat], [sums]
    if runs:
        yield merged()


def _discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """How much to take off counts of one, two and more, from how many runs have each count."""
    if not (ones and twos and threes):
        return 0.5, 0.5, 0.5
    share = ones / (ones + 2 * twos)
    raw = 1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes
    return tuple(min(max(d, 0.05), i - 0.05) for i, d in enumerate(raw, 1))


def run_probabilities(runs: DataFrame) -> DataFrame:
    """``log_prob`` (base 2) of the last byte of every ``run`` after the others; ``n``: its count in trusted text."""
    seen = {ORDER: runs.where("n > 0").select("run", F.col("n").alias("c"))}
    wanted = {ORDER: runs.select("run")}
    for size in range(ORDER - 1, 0, -1):
        # A shorter run counts once for each different byte before it.
        shorter = F.shiftright("run", 8).alias("run")
        seen[size] = materialize(seen[size + 1].groupBy(shorter).agg(F.count(F.lit(1)).alias("c")), "shorter-runs")
        wanted[size] = wanted[size + 1].select(shorter).distinct()
    levels = None
    for size, table in seen.items():
        level = table.select(F.lit(size).alias("size"), "c")
        levels = level if levels is None else levels.union(level)
    of_counts = levels.groupBy("size").agg(*(F.count_if(F.col("c") == i).alias(f"n{i}") for i in range(1, 5)))
    discounts = {r["size"]: _discounts(*r[1:]) for r in of_counts.collect()}
    below = None
    for size in range(1, ORDER + 1):
        one, two, more = discounts.get(size, (0.5, 0.5, 0.5))
        context = F.col("run").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1).cast("long"))
        left_over = one * F.count_if(F.col("c") == 1) + two * F.count_if(F.col("c") == 2) + more * F.count_if(F.col("c") > 2)
        contexts = seen[size].groupBy(context.alias("context")).agg(F.sum("c").alias("total"), left_over.alias("left_over"))
        rows = wanted[size].withColumn("context", context).withColumn("shorter", F.shiftright("run", 8))
        rows = rows.join(seen[size], "run", "left").join(contexts, "context", "left")
        rows = rows.withColumn("p", F.lit(1 / 256)) if below is None else rows.join(below, "shorter")
        taken = F.when(F.col("c") == 1, one).when(F.col("c") == 2, two).otherwise(more)
        own = F.coalesce(F.col("c") - taken, F.lit(0.0)) / F.col("total")
        p = F.coalesce(own + F.col("left_over") / F.col("total") * F.col("p"), F.col("p"))
        rows = rows.select("run", p.alias("p"))
        below = rows.withColumnRenamed("run", "shorter")
    return rows.select("run", F.log2("p").cast("float").alias("log_prob"))


class RunTable:
    """A hash table from byte runs to log probabilities, as arrays."""

    def __init__(self, runs: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(runs) * 3).bit_length())
        self.keys = np.full(1 << self.bits, np.iinfo(np.int64).max, np.int64)
        self.values = np.zeros(1 << self.bits, np.float32)
        at, left = self._slots(runs.view(np.uint64)), np.arange(len(runs))
        while len(left):
            free = self.keys[at[left]] == np.iinfo(np.int64).max
            self.keys[at[left[free]]] = runs[left[free]]
            placed = self.keys[at[left]] == runs[left]
            self.values[at[left[placed]]] = values[left[placed]]
            left = left[~placed]
            at[left] = (at[left] + 1) & (len(self.keys) - 1)

    def _slots(self, runs: np.ndarray) -> np.ndarray:
        return ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def sums(self, runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Summed values of each row's runs; runs that the table lacks add nothing."""
        at, wanted = self._slots(runs), runs.view(np.int64)
        key = self.keys[at]
        found = np.where(key == wanted, self.values[at], np.float32(0))
        left = np.flatnonzero((key != wanted) & (key != np.iinfo(np.int64).max))
        while len(left):
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
            key = self.keys[at[left]]
            hit = key == wanted[left]
            found[left[hit]] = self.values[at[left[hit]]]
            left = left[~hit & (key != np.iinfo(np.int64).max)]
        return np.diff(np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])[offsets])


def _add_shard(table) -> object:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrays.text_chunks(batches, "text"):
            total = batch.column("log_prob").to_numpy().copy()
            if len(data):
                total += table.value.sums(*byte_runs(data, offsets))
            yield batch.set_column(batch.schema.get_field_index("log_prob"), "log_prob", pa.array(total))

    return rows


def score_documents(docs: DataFrame, is_trusted: Column, text_column: str = "text") -> DataFrame:
    """Add ``bits_per_byte``, the base-2 logarithm of the perplexity per byte, under a model of the trusted rows."""
    names = [c for c in docs.columns if c not in (text_column, "bits_per_byte")]
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), F.col(f"`{text_column}`").isNull().alias("missing"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names))).alias("document"),
        F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"),
        F.coalesce(is_trusted, F.lit(False)).alias("trusted"),
    )
    counted = rows.select("text", "trusted").mapInArrow(_count_runs, "run long, n long")
    runs = materialize(counted.groupBy("run").agg(F.sum("n").alias("n")), "byte-runs")
    known = materialize(run_probabilities(runs), "run-probabilities")
    shards = -(-known.count() // SHARD_RUNS) or 1
    scored = rows.select("document", "text", F.lit(0.0).alias("log_prob"))
    context = docs.sparkSession.sparkContext
    for shard in range(shards):
        part = known.where(F.pmod(F.xxhash64("run"), F.lit(shards)) == shard).toArrow()
        table = context.broadcast(RunTable(part["run"].to_numpy(), part["log_prob"].to_numpy()))
        scored = scored.mapInArrow(_add_shard(table), scored.schema)
        if shard < shards - 1:
            scored = materialize(scored, "partly-scored")
    size = F.octet_length("text")
    order = {c: F.col(f"document.c{i}").alias(c) for i, c in enumerate(names)}
    order[text_column] = F.when(~F.col("document.missing"), F.col("text")).alias(text_column)
    return scored.select(
        *(order[c] for c in docs.columns if c in order), F.when(size > 0, -F.col("log_prob") / size).alias("bits_per_byte")
    )


def _limits(scored: DataFrame, quantile: float) -> DataFrame:
    """Outer quantiles of trusted documents by language and length, by each alone, and of all (nulls stand for all)."""
    outer = F.percentile_approx("bits_per_byte", F.array(F.lit(quantile), F.lit(1 - quantile)), 10_000)
    unseen = F.percentile_approx(F.when(~F.col("learned"), F.col("bits_per_byte")), F.lit(1 - quantile), 10_000)
    limits = F.array(outer[0], F.greatest(outer[1], unseen))
    known = scored.where("trusted and bits_per_byte is not null")
    name, length = F.col("language"), F.col("band")
    every, any_length = F.lit(None).cast("string"), F.lit(None).cast("int")
    tables = [
        known.groupBy(language.alias("language"), band.alias("band")).agg(limits.alias("limits"), F.count(F.lit(1)).alias("documents"))
        for language, band in ((name, length), (name, any_length), (every, length), (every, any_length))
    ]
    return reduce(DataFrame.union, tables)


def judge_documents(
    docs: DataFrame,
    is_trusted: Column,
    quantile: float = 0.001,
    margin: float = 0.06,
    least_trusted: int = 200,
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Add ``bits_per_byte`` and ``accepted`` to ``docs``.

    A document is accepted within ``margin`` (as a share) of its group's outer
    quantiles. Groups with fewer than ``least_trusted`` trusted documents use the
    limits of their language at all lengths; if that has too few as well, the margin
    grows by ``SMALL_SAMPLE_MARGIN`` times as much as one over the root of their
    number does. Those without a language then use the limits of all
    languages at that length, or at all lengths.
    """
    names = [c for c in docs.columns if c not in ("bits_per_byte", "accepted")]
    language = F.coalesce(F.col(f"`{language_column}`").cast("string"), F.lit(""))
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names) if c != text_column)).alias("row")
        if len(names) > 1
        else F.struct(F.lit(0).alias("_")).alias("row"),
        F.col(f"`{text_column}`").alias("text"),
        F.coalesce(is_trusted, F.lit(False)).alias("trusted"),
        language.alias("language"),
    )
    # Each band of lengths reaches to four times its shortest text.
    band = F.floor(F.log2(F.greatest(F.octet_length("text"), F.lit(1))) / 2).cast("int")
    packed = packed.withColumn("learned", F.col("trusted") & (F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) > 0))
    scored = score_documents(packed, F.col("learned")).withColumn("band", band)
    limits = materialize(_limits(scored.select("trusted", "learned", "language", "band", "bits_per_byte"), quantile), "quality-limits")
    enough = limits.where(F.col("documents") >= least_trusted)
    own = enough.where("language is not null and band is not null").select("language", "band", F.col("limits").alias("own"))
    few = F.lit(SMALL_SAMPLE_MARGIN) * (1 / F.sqrt("documents") - 1 / F.sqrt(F.lit(least_trusted)))
    by_language = limits.where("language is not null and band is null").where((F.col("language") != "") | (F.col("documents") >= least_trusted))
    spoken = by_language.select("language", F.col("limits").alias("spoken"), F.greatest(few, F.lit(0.0)).alias("wider"))
    common = enough.where("language is null and band is not null").select("band", F.col("limits").alias("common"))
    rest = limits.where("language is null and band is null").select(F.col("limits").alias("rest"))
    overall = rest.first()
    overall = overall[0] if overall and overall[0] else [0.0, float("inf")]
    judged = scored.join(own, ["language", "band"], "left").join(spoken, "language", "left").join(common, "band", "left")
    of_all = F.coalesce("common", F.array(*(F.lit(float(x)) for x in overall)))
    limit = F.coalesce("own", "spoken", F.when(F.col("language") == "", of_all))
    around = F.when(F.col("own").isNull() & F.col("spoken").isNotNull(), margin + F.col("wider")).otherwise(F.lit(margin))
    inside = F.col("bits_per_byte").between(limit[0] * (1 - around), limit[1] * (1 + around))
    column = {c: F.col(f"row.c{i}").alias(c) for i, c in enumerate(names)}
    column[text_column] = F.col("text").alias(text_column)
    return judged.select(*(column[c] for c in names), "bits_per_byte", F.coalesce(inside, F.lit(True)).alias("accepted"))


def mark_trusted(docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add ``trusted``: whether a document's ID is among ``trusted_ids`` (one column of that name).

    Up to ``MAX_BROADCAST_IDS`` IDs are sent to all tasks; more are joined by an exchange.
    """
    ids = materialize(trusted_ids.where(F.col(f"`{id_column}`").isNotNull()).distinct().withColumn("trusted", F.lit(True)), "trusted-ids")
    marks = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.drop("trusted").join(marks, id_column, "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether it is accepted."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")
    judged = judge_documents(mark_trusted(docs, good), F.col("trusted"))
    return judged.select("doc_id", "lang", F.pow(F.lit(2.0), "bits_per_byte").alias("perplexity"), "bits_per_byte", "accepted")
