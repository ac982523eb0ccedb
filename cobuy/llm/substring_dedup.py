"""Remove passages that occur more than once in a corpus.

A window is a run of ``window`` consecutive words of one document. Every word
covered by a window whose words also start anywhere else, in another document
or in the same one, is removed; all copies go.

Repeated windows are found level by level, at half-window length first:

1. Each window is represented by the half-length run inside it with the
   smallest hash (its anchor). Equal windows have equal anchors, so a window
   whose anchor occurs once in the corpus cannot repeat. Only about a tenth of
   the positions are anchors, and only they are exchanged.
2. Windows whose anchors repeat are extended to twice the length. Neighbouring
   candidates form stretches; equal stretches are counted first, so that the
   many copies of one passage shrink to one row before single windows are
   compared. ``first_length`` adds further levels below the half length.

Defined results: a null or empty text has no words and yields an empty text;
documents shorter than a window are kept whole; identical rows count as two
places, so their windows repeat; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobuy.llm import arrays
from cobuy.session import materialize

WINDOW_WORDS = 35
_STRETCH = 32


def level_lengths(window: int, first_length: int) -> list[int]:
    """Run lengths compared before the full window, each at least half of the next."""
    lengths, length = [], window
    while length > max(first_length, 1):
        length = (length + 1) // 2
        lengths.append(length)
    return lengths[::-1]


def _windows(data: np.ndarray, offsets: np.ndarray, window: int, length: int):
    """Word positions of a chunk: hashes, row bounds, valid window starts, anchor run of each window."""
    starts, _, bounds = arrays.find_words(data, offsets)
    words = arrays.word_hashes(data, starts)
    count = max(0, len(words) - window + 1)
    valid = np.zeros(count + 1, np.int32)
    begins, ends = bounds[:-1], bounds[1:] - window + 1
    long_enough = ends > begins
    valid[begins[long_enough]] += 1
    np.subtract.at(valid, ends[long_enough], 1)
    runs = arrays.window_hashes(words, length)
    anchors = arrays.sliding(np.minimum, runs, window - length + 1) if count else np.empty(0, np.uint64)
    return words, bounds, np.cumsum(valid[:-1]) > 0, runs, anchors


def _candidates(batch: pa.RecordBatch, bounds: np.ndarray, valid: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Valid windows whose anchor of the previous level is known to repeat."""
    if "repeated" not in batch.schema.names:
        return valid
    lists = batch.column("repeated")
    known = np.zeros(len(valid), bool)
    for row in range(batch.num_rows):
        if lists[row].is_valid:
            span = slice(bounds[row], min(bounds[row + 1], len(valid)))
            known[span] = np.isin(anchors[span], lists[row].values.to_numpy(zero_copy_only=False).view(np.uint64))
    return known & valid


def _anchor_rows(window: int, length: int, previous: int | None):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrays.text_chunks(batches, "text"):
            _, bounds, valid, runs, anchors = _windows(data, offsets, window, length)
            if previous:
                valid = _candidates(batch, bounds, valid, _windows(data, offsets, window, previous)[4])
            if not valid.any():
                continue
            # A run is an anchor if it equals the smallest run of some window that covers it.
            width = window - length + 1
            best = np.zeros(len(valid) + 2 * (width - 1), np.uint64)
            best[width - 1 : width - 1 + len(valid)] = np.where(valid, anchors, np.uint64(0))
            at = np.flatnonzero(arrays.sliding(np.maximum, best, width) == runs)
            row = np.searchsorted(bounds, at, "right") - 1
            order = np.lexsort((runs[at], row))
            at, row = at[order], row[order]
            new = np.ones(len(at), bool)
            new[1:] = (runs[at][1:] != runs[at][:-1]) | (row[1:] != row[:-1])
            firsts = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(runs[at[firsts]].view(np.int64)),
                    batch.column("row_key").take(pa.array(row[firsts])),
                    pa.array(np.minimum(np.diff(firsts, append=len(at)), 2).astype(np.int32)),
                ],
                ["run", "row_key", "places"],
            )

    return rows


def _stretch_rows(window: int, length: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrays.text_chunks(batches, "text"):
            words, bounds, valid, _, anchors = _windows(data, offsets, window, length)
            keep = _candidates(batch, bounds, valid, anchors)
            at = np.flatnonzero(keep)
            if not len(at):
                continue
            full = arrays.window_hashes(words, window)
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1] + 1) | (anchors[at[1:]] != anchors[at[:-1]])
            begin = np.flatnonzero(new)
            place = np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))
            # No longer than a window, so that its first and last window hold all its words.
            begin = np.flatnonzero(place % min(_STRETCH, window) == 0)
            counts = np.diff(begin, append=len(at))
            first, last = at[begin], at[begin + counts - 1]
            row = np.searchsorted(bounds, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(full[first].view(np.int64)),
                    pa.array(full[last].view(np.int64)),
                    pa.array(counts.astype(np.int32)),
                    batch.column("row_key").take(pa.array(row)),
                    pa.array((first - bounds[row]).astype(np.int32)),
                    arrays.list_array(pa.array(full[at].view(np.int64)), counts),
                ],
                ["head", "tail", "n", "row_key", "start", "windows"],
            )

    return rows


def _cut(window: int, keep_text: bool):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrays.text_chunks(batches, "text"):
            starts, ends, bounds = arrays.find_words(data, offsets)
            covered = np.zeros(len(starts) + 1, np.int32)
            lists = batch.column("covered")
            for row in range(batch.num_rows):
                if lists[row].is_valid:
                    at = bounds[row] + lists[row].values.to_numpy(zero_copy_only=False)
                    np.add.at(covered, at, 1)
                    np.subtract.at(covered, at + window, 1)
            kept = np.cumsum(covered[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(kept)])
            total = before[bounds[1:]] - before[bounds[:-1]]
            # Each kept word takes one blank with it, but for the last kept word of its row.
            starts, ends = starts[kept], ends[kept]
            final = np.zeros(len(starts), bool)
            final[before[bounds[1:]][total > 0] - 1] = True
            out = data.copy()
            out[ends[~final]] = 0x20
            edges = np.zeros(len(data) + 2, np.int8)
            edges[starts] += 1
            edges[ends + ~final] -= 1
            mask = np.cumsum(edges[: len(data)], dtype=np.int8).astype(bool)
            sizes = np.concatenate([[0], np.cumsum(ends - starts + ~final)])[before[bounds]]
            n_words = np.diff(bounds)
            passed = ["document", "text"] if keep_text else ["document"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in passed), pa.array(n_words), pa.array(n_words - total), arrays.string_array(out[mask], sizes)],
                [*passed, "n_words", "n_removed", "kept_text"],
            )

    return rows


def repeated_starts(stretches: DataFrame, found: DataFrame) -> DataFrame:
    """Per text and stretch, the word positions (``starts``) of the stretch's repeated windows.

    Copies of a text share a ``row_key`` and have equal stretches. One of each is
    returned, so that what is gathered per key stays as small as one text.
    """
    same = ["head", "tail", "n"]
    placed = stretches.select("row_key", "start", *same).distinct().join(found, same)
    return placed.select("row_key", F.transform("places", lambda p: p + F.col("start")).alias("starts"))


def repeated_windows(keyed: DataFrame, window: int, first_length: int) -> DataFrame:
    """Per ``row_key``, the word positions (``covered``) where a repeated window starts."""
    texts, known, previous = keyed, None, None
    for length in level_lengths(window, first_length):
        runs = materialize(
            texts.mapInArrow(_anchor_rows(window, length, previous), "run long, row_key long, places int"), "repeated-runs"
        )
        counts = runs.groupBy("run").agg(F.sum("places").alias("total")).where("total > 1").select("run")
        known = materialize(
            runs.join(counts, "run").groupBy("row_key").agg(F.collect_set("run").alias("repeated")), "repeated-rows"
        )
        texts, previous = keyed.join(known, "row_key"), length
    stretches = materialize(
        texts.mapInArrow(
            _stretch_rows(window, previous), "head long, tail long, n int, row_key long, start int, windows array<long>"
        ),
        "stretches",
    )
    same = ["head", "tail", "n"]
    distinct = materialize(
        stretches.groupBy(*same).agg(F.count(F.lit(1)).alias("copies"), F.first("windows").alias("windows")), "distinct-stretches"
    )
    places = distinct.select(*same, "copies", F.posexplode("windows").alias("place", "window"))
    repeated = places.groupBy("window").agg(F.sum("copies").alias("total")).where("total > 1").select("window")
    # All windows of a stretch with copies repeat; only those of single stretches have to be looked up.
    single = places.where("copies = 1").join(repeated, "window").groupBy(*same).agg(F.collect_set("place").alias("places"))
    copied = distinct.where("copies > 1").select(*same, F.sequence(F.lit(0), F.col("n") - 1).alias("places"))
    found = single.union(copied)
    starts = repeated_starts(stretches, found)
    return starts.groupBy("row_key").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("covered"))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    first_length: int = 18,
    text_column: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Return ``docs`` without the text but with ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` has the remaining words joined by one space. With
    ``keep_text`` the full text stays too (null as an empty text). Columns of
    ``docs`` that have the names of the new ones are replaced.
    """
    if window < 2:
        raise ValueError("a window needs two words at least")
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    others = [c for c in docs.columns if c not in (text_column, "n_words", "n_removed", "kept_text")]
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("document"),
        text.alias("text"),
    )
    # Identical texts share a key: the same windows repeat in each of them.
    keyed = rows.select(F.xxhash64("text").alias("row_key"), "text")
    covered = repeated_windows(keyed, window, first_length)
    cut = rows.withColumn("row_key", F.xxhash64("text")).join(covered, "row_key", "left").select("document", "text", "covered")
    schema = T.StructType([cut.schema["document"]])
    schema = schema.add("text", "string") if keep_text else schema
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept_text", "string")):
        schema = schema.add(name, kind)
    return cut.mapInArrow(_cut(window, keep_text), schema).select(
        *(F.col(f"document.c{i}").alias(c) for i, c in enumerate(others)),
        *([F.col("text").alias(text_column)] if keep_text else []),
        "n_words",
        "n_removed",
        "kept_text",
    )


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat in 35-word passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
