"""Group documents whose word shingles overlap.

A document is the set of its distinct runs of ``words`` lower-cased words (a
shorter text is one run). Two documents are linked if the sets' intersection
is at least ``threshold`` of their union; groups are the connected components.

1. Documents with the same set collapse to one; only distinct sets go on.
2. Every set gets 128 universal hash minima. Bands of four minima send similar
   sets to common buckets (a pair at 0.8 misses all 32 bands with a chance of
   5e-8). In a bucket, members are paired with the one that shares most
   buckets, never all with all.
3. Pairs pass a comparison of their signatures, then one of the full sets.
4. Buckets that hold several groups by then get more pivots, drawn anew by each
   band, for the members outside the pivot's group.
5. In buckets that still hold several groups, members are compared with those of
   all other groups, so no pair that shares a bucket is left out. Large buckets
   are cut into blocks, and a task compares two blocks at a time; only links
   between groups come out.

Defined results: null and empty texts have no shingles, are linked with
nothing and are kept; rows that share an ID are one document with several
texts; rows without an ID are kept on their own; ties go to the smallest ID.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm import arrays
from cobuy.operators.components import connected_components
from cobuy.session import materialize

BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
PIVOT_DRAWS = 4
BLOCK_BYTES = 8 << 20
_multipliers = np.random.PCG64(7001).random_raw(2 * MINIMA)
_A, _B = _multipliers[:MINIMA] | np.uint64(1), _multipliers[MINIMA:]
#: Signatures that agree in fewer places belong to sets further apart than the threshold (4.5 standard deviations).
_DEVIATIONS = 4.5


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every row."""
    starts, _, bounds = arrays.find_words(data, offsets)
    hashes = arrays.word_hashes(data, starts, fold_case=True)
    runs = arrays.window_hashes(hashes, words)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        own = runs[first : last - words + 1] if last - first >= words else arrays.window_hashes(hashes[first:last], last - first) if last > first else runs[:0]
        sets.append(np.unique(own))
    return sets


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit digest of every set, as a signed integer."""
    sums = np.array([s.sum(dtype=np.uint64) ^ np.uint64(len(s)) for s in sets], np.uint64)
    return arrays.mix(sums).view(np.int64)


def _signatures(words: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrays.text_chunks(batches, "text"):
            sets = _shingles(data, offsets, words)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            set_ids = _set_ids(sets)
            minima = np.zeros((len(full), MINIMA), np.uint64)
            if len(full):
                flat = np.concatenate([sets[i] for i in full])
                begins = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                flat >>= np.uint64(32)
                for k in range(MINIMA):
                    minima[:, k] = np.minimum.reduceat(flat * _A[k] + _B[k], begins)
            top = minima >> np.uint64(32)
            bands = np.full((len(full), BANDS), 0, np.uint64)
            for k in range(ROWS):
                bands = arrays.mix(bands + top[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
            counts = np.where(sizes > 0, BANDS, 0)
            marks = iter((top & np.uint64(255)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(set_ids),
                    arrays.list_array(pa.array(bands.reshape(-1).view(np.int64)), counts),
                    pa.array([next(marks).tobytes() if n else None for n in sizes], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "bands", "marks"],
            )

    return rows


def _set_rows(words: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrays.text_chunks(batches, "text"):
            sets = _shingles(data, offsets, words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_set_ids(sets)), pa.array([np.unique(s.astype(np.uint32)).tobytes() for s in sets], pa.binary())],
                ["set_id", "shingles"],
            )

    return rows


def _alike(least: int):
    """Keep the pairs whose signatures agree in at least ``least`` places."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, MINIMA) for c in ("marks_a", "marks_b")
                )
                same = (left == right).sum(axis=1)
                keep = pa.array(same >= least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").filter(keep), batch.column("b").filter(keep), pa.array(same.astype(np.int32)).filter(keep)],
                    ["a", "b", "agree"],
                )

    return rows


def _linked(percent: int):
    """Keep the pairs whose full sets overlap enough."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = np.frombuffer(left.as_buffer(), np.uint32), np.frombuffer(right.as_buffer(), np.uint32)
                merged = np.concatenate([a, b])
                merged.sort()
                common = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * common >= percent * (len(merged) - common))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["u", "v"])

    return rows


def _linked_groups(least: int, percent: int):
    """Links between the groups in each cell of one or two blocks, from all pairs across groups.

    A pair that shares several buckets is compared in the first of them.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for bucket, members in zip(batch.column("bucket").to_pylist(), batch.column("members"), strict=True):
                table = pa.RecordBatch.from_struct_array(members.values)
                block, group = table.column("block").to_numpy(), table.column("group").to_numpy()
                marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, MINIMA)
                bands = table.column("bands").flatten().to_numpy().reshape(-1, BANDS)
                shingles = table.column("shingles").to_pylist()
                sizes = np.array([len(s) // 4 for s in shingles])
                flat, starts = np.frombuffer(b"".join(shingles), np.uint32), np.cumsum(sizes) - sizes
                names, counts = np.unique(group, return_counts=True)
                two_blocks = block.min() != block.max()
                for i in np.flatnonzero(group != names[counts.argmax()]):
                    near = np.flatnonzero(((marks == marks[i]).sum(axis=1) >= least) & (group != group[i]))
                    if two_blocks:
                        near = near[block[near] != block[i]]
                    shared = bands[near] == bands[i]
                    near = near[bands[i][shared.argmax(axis=1)] == bucket]
                    if len(near):
                        own = flat[starts[i] : starts[i] + sizes[i]]
                        others = arrays.gather_spans(flat, starts[near], sizes[near])
                        hits = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
                        common = np.add.reduceat(hits, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                        linked = 100 * common >= percent * (sizes[near] + sizes[i] - common)
                        found += [(group[i], g) for g in np.unique(group[near[linked]])]
            u, v = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    return rows


def _least_agreement(percent: int) -> int:
    """Places in which the signatures of sets with that overlap agree at least."""
    share = percent / 100
    return int(MINIMA * share - _DEVIATIONS * (MINIMA * share * (1 - share)) ** 0.5)


def _buckets(sets: DataFrame) -> DataFrame:
    """Members of buckets that two sets or more share, with their ``fame``.

    The text that others were copied from shares the most buckets with the most
    copies, and is close to all of them.
    """
    member = sets.select("set_id", F.explode("bands").alias("bucket"))
    shared = member.join(member.groupBy("bucket").count().where("count > 1"), "bucket")
    fame = shared.groupBy("set_id").agg(F.sum("count").alias("fame"))
    return shared.select("set_id", "bucket").join(fame, "set_id")


def _alike_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``set_id``, ``pivot``: those with alike signatures, as ``a`` > ``b``."""
    ordered = pairs.select(F.greatest("set_id", "pivot").alias("a"), F.least("set_id", "pivot").alias("b")).distinct()
    return (
        ordered.join(sets.select(F.col("set_id").alias("a"), F.col("marks").alias("marks_a")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("marks").alias("marks_b")), "b")
        .mapInArrow(_alike(_least_agreement(percent)), "a long, b long, agree int")
    )


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("set_id"))


def _shingle_sets(texts: DataFrame, sets: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of all ``set_id`` in ``wanted``."""
    owners = wanted.distinct().join(sets, "set_id").select(F.col("owner").alias("doc_id")).distinct()
    found = texts.join(owners, "doc_id", "left_semi").select("text").mapInArrow(_set_rows(words), "set_id long, shingles binary")
    return materialize(found.dropDuplicates(["set_id"]), "shingle-sets")


def _confirm(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    return (
        pairs.select("a", "b")
        .join(shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .mapInArrow(_linked(percent), "u long, v long")
    )


def _grouped(member: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets with their ``group``; a set without links is its own."""
    named = groups.withColumnRenamed("node", "set_id")
    return member.join(named, "set_id", "left").select("bucket", "set_id", F.coalesce("component", "set_id").alias("group"))


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after ``links`` between groups."""
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return groups.join(merged, "component", "outer").select(
        F.coalesce("node", "component").alias("node"), F.coalesce("merged", "component").alias("component")
    )


def _links_across(texts: DataFrame, sets: DataFrame, grouped: DataFrame, words: int, percent: int) -> DataFrame:
    """All links between different groups that share a bucket."""
    divided = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    member = materialize(grouped.join(divided.select("bucket"), "bucket"), "divided-buckets")
    full = sets.select("set_id", "bands", "marks").join(_shingle_sets(texts, sets, member.select("set_id"), words), "set_id")
    size = F.octet_length("shingles") + 8 * BANDS + MINIMA
    blocks = (
        member.join(full.select("set_id", size.alias("size")), "set_id")
        .groupBy("bucket")
        .agg(F.ceil(F.sum("size") / BLOCK_BYTES).cast("int").alias("blocks"))
    )
    placed = member.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    return (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(full, "set_id")
        .groupBy("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("block", "group", "marks", "bands", "shingles")).alias("members"))
        .select("bucket", "members")
        .mapInArrow(_linked_groups(_least_agreement(percent), percent), "u long, v long")
    )


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ID of the group, ``kept`` marks its row.
    """
    texts = docs.select(
        F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text")
    )
    signed = materialize(
        texts.mapInArrow(_signatures(words), "doc_id long, n_shingles long, set_id long, bands array<long>, marks binary"), "signatures"
    )
    sets = materialize(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("owner"), F.first("bands").alias("bands"), F.first("marks").alias("marks")),
        "distinct-sets",
    )
    member = materialize(_buckets(sets), "shared-buckets")
    known = member.groupBy("bucket").agg(F.max(F.struct("fame", "set_id")).alias("known")).select("bucket", F.col("known.set_id").alias("pivot"))
    pairs = materialize(_alike_pairs(member.join(known, "bucket").where("set_id != pivot"), sets, percent), "candidate-pairs")
    links = materialize(_confirm(pairs, _shingle_sets(texts, sets, _ends(pairs), words), percent), "links")
    groups = connected_components(links)

    # Buckets whose members are in one group by now have nothing to add.
    grouped = _grouped(member, groups)
    drawn = [F.min(F.struct(F.xxhash64("bucket", "set_id", F.lit(i)), "set_id", "group")).alias(f"drawn{i}") for i in range(PIVOT_DRAWS)]
    pivots = (
        grouped.groupBy("bucket")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), *drawn)
        .where("low != high")
        .select("bucket", F.explode(F.array_distinct(F.array(*(F.struct(f"drawn{i}.set_id", f"drawn{i}.group") for i in range(PIVOT_DRAWS))))).alias("p"))
        .select("bucket", F.col("p.set_id").alias("pivot"), F.col("p.group").alias("pivot_group"))
    )
    apart = grouped.join(pivots, "bucket").where(F.col("group") != F.col("pivot_group"))
    pairs = materialize(_alike_pairs(apart, sets, percent).join(pairs, ["a", "b"], "left_anti"), "candidate-pairs")
    more = _confirm(pairs, _shingle_sets(texts, sets, _ends(pairs), words), percent)
    by_set = grouped.select("set_id", "group").distinct()
    between = (
        more.join(by_set.select(F.col("set_id").alias("u"), F.col("group").alias("gu")), "u")
        .join(by_set.select(F.col("set_id").alias("v"), F.col("group").alias("gv")), "v")
        .select(F.col("gu").alias("u"), F.col("gv").alias("v"))
    )
    groups = materialize(_merge(groups, between), "groups")
    groups = _merge(groups, _links_across(texts, sets, _grouped(member, groups), words, percent))
    member = sets.select("set_id", "owner").join(groups, sets["set_id"] == groups["node"], "left")
    member = member.select("set_id", "owner", F.coalesce("component", "set_id").alias("component"))
    first = member.groupBy("component").agg(F.min("owner").alias("component_id"))
    named = member.join(first, "component").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles and keep one of each group."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, words=4)
