"""Tell in which language each part of a text is written.

1. Learning: for every language, the runs of one to four letters in its words are
   counted over all texts known to be in it. Runs share ``BUCKETS`` places, so the
   model's size depends on the number of languages alone.
2. A word's score in a language is the logarithm of how likely the language is to
   form it. Only languages that use the word's script are candidates.
3. Viterbi's algorithm labels the words of a text so that their scores, less a
   penalty for each change of language, are highest. Runs of equal labels are the
   text's spans; the language with the most letters is that of the text.

Words are runs of letters, in lower case. The words of many texts are labelled
side by side, and each distinct word of a chunk is scored once.

Defined results: texts that are null or have no letter are ``und`` with a score of
0, as are all texts if nothing was learned. Ties go to the language that comes
first by name. Rows without a text or a language teach nothing. At most
``MOST_LANGUAGES`` are learned, those with the most documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobuy.llm import arrays

UNKNOWN = "und"
BUCKETS = 1 << 16
MOST_LANGUAGES = 200
SWITCH_PENALTY = 12.0
_LONGEST_RUN = 4
_SMOOTHING = 0.5
_LEAST_SHARE = 0.01
_FOREIGN_SCRIPT = -50.0
_CHUNK_BYTES = 4 << 20
_CODE_POINTS = 0x40000
_EDGE = 1

# First code points of the scripts' ranges; letters between them belong to the script before.
SCRIPTS = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Indic",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Burmese",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "Mongolian",
    0x1900: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Japanese",
    0x3130: "Hangul",
    0x3190: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xD800: "other",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "Armenian",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Japanese",
    0xFFA0: "Hangul",
    0x10000: "other",
    0x20000: "Han",
}
_SCRIPT_NAMES = sorted(set(SCRIPTS.values()))


@cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: is it a letter, is it part of a word, its lower case and its script."""
    kinds = [unicodedata.category(chr(i))[0] for i in range(_CODE_POINTS)]
    letter = np.array([k == "L" for k in kinds])
    lower = np.arange(_CODE_POINTS, dtype=np.uint32)
    for i in np.flatnonzero(letter):
        small = chr(i).lower()
        if len(small) == 1:
            lower[i] = ord(small)
    starts = np.array(list(SCRIPTS))
    names = np.array([_SCRIPT_NAMES.index(s) for s in SCRIPTS.values()], np.int8)
    return letter, letter | np.array([k == "M" for k in kinds]), lower, names[np.searchsorted(starts, np.arange(_CODE_POINTS), "right") - 1]


@dataclass
class Words:
    """The words of some texts; ``which`` names each word's place among the distinct ones."""

    starts: np.ndarray  # in code points from the start of all texts
    ends: np.ndarray
    before: np.ndarray  # the number of words before each text, and of all
    bases: np.ndarray  # code points before each text
    which: np.ndarray
    distinct: tuple[np.ndarray, np.ndarray]  # buckets of the distinct words' runs, and the places of each word in them
    script: np.ndarray  # of the distinct words


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words | None:
    """All words of the texts between ``offsets`` in UTF-8 ``data``; None if there are none."""
    letter, inside, lower, script = _letters()
    raw = data.tobytes()
    texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    bases = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    points = lower[np.minimum(points, _CODE_POINTS - 1)]
    used = inside[points]
    opens, closes = used.copy(), used.copy()
    opens[1:] &= ~used[:-1]
    closes[:-1] &= ~used[1:]
    cuts = bases[(bases > 0) & (bases < len(points))]
    opens[cuts] = used[cuts]
    closes[cuts - 1] = used[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    letters = np.concatenate([[0], np.cumsum(letter[points])])
    real = letters[ends] > letters[starts]
    starts, ends = starts[real], ends[real]
    if not len(starts):
        return None
    sizes = ends - starts
    flat = arrays.gather_spans(points, starts, sizes)
    heads = np.cumsum(sizes) - sizes
    place = np.arange(len(flat)) - np.repeat(heads, sizes)
    keys = arrays.mix(np.add.reduceat(arrays.mix(flat.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(20))), heads))
    _, example, which = np.unique(keys, return_index=True, return_inverse=True)
    runs = _runs(arrays.gather_spans(points, starts[example], sizes[example]), sizes[example])
    return Words(starts, ends, np.searchsorted(starts, bases), bases, which, runs, script[points[starts[example]]])


def _runs(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of one to four letters, edges included, that end at each letter of a word or its end."""
    heads = np.cumsum(sizes) - sizes
    padded = np.full(len(points) + 2 * len(sizes), _EDGE, np.uint64)
    at = heads + 2 * np.arange(len(sizes))
    padded[np.arange(len(points)) + np.repeat(2 * np.arange(len(sizes)) + 1, sizes)] = points
    place = np.arange(len(padded)) - np.repeat(at, sizes + 2)
    buckets, total = [], np.zeros(len(padded), np.uint64)
    with np.errstate(over="ignore"):
        for size in range(1, _LONGEST_RUN + 1):
            shifted = padded if size == 1 else np.concatenate([np.zeros(size - 1, np.uint64), padded[: 1 - size]])
            total = total * np.uint64(0x9E3779B97F4A7C15) + shifted + np.uint64(size)
            whole = place >= size - 1 if size > 1 else (place > 0) & (place <= np.repeat(sizes, sizes + 2))
            buckets.append(np.where(whole, arrays.mix(total.copy()) >> np.uint64(48), np.uint64(BUCKETS)).astype(np.int64))
    return np.stack(buckets), np.append(at, len(padded))


@dataclass
class LanguageModel:
    """The languages by name, the score of each run in each, and which scripts they use."""

    names: list[str]
    scores: np.ndarray
    uses: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """The score of every distinct word in every language."""
        buckets, heads = words.distinct
        out = np.zeros((len(words.script), len(self.names)), np.float32)
        step = 1 << 15
        for first in range(0, len(out), step):
            edges = heads[first : first + step + 1]
            part = sum(self.scores[b] for b in buckets[:, edges[0] : edges[-1]])
            out[first : first + step] = np.add.reduceat(part, edges[:-1] - edges[0])
        candidates = self.uses[words.script]
        out += np.where(candidates | ~candidates.any(axis=1, keepdims=True), 0, _FOREIGN_SCRIPT)
        return out


def label_words(scores: np.ndarray, which: np.ndarray, before: np.ndarray, penalty: float) -> np.ndarray:
    """The best sequence of languages for the words of each text, many texts side by side."""
    counts = np.diff(before)
    order = np.argsort(-counts, kind="stable")
    first = before[:-1][order]
    # Texts with more words than each place, the longest first.
    active = len(order) - np.searchsorted(counts[order][::-1], np.arange(counts.max() + 1), "right")
    best, now = np.zeros((active[0], scores.shape[1]), np.float32), np.zeros(active[0], np.int64)
    stays, tops = [], []
    for place, n in enumerate(active[:-1]):
        best = best[:n]
        top = best.argmax(axis=1)
        switched = best[np.arange(n), top][:, None] - np.float32(penalty)
        stays.append(best >= switched)
        tops.append(top)
        best = np.maximum(best, switched) + scores[which[first[:n] + place]]
        best -= best.max(axis=1, keepdims=True)
        now[active[place + 1] : n] = best[active[place + 1] :].argmax(axis=1)
    labels = np.empty(len(which), np.int64)
    for place in range(len(tops) - 1, -1, -1):
        n = active[place]
        labels[first[:n] + place] = now[:n]
        now[:n] = np.where(stays[place][np.arange(n), now[:n]], now[:n], tops[place])
    return labels


def _count_runs() -> object:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch, data, offsets in arrays.text_chunks(batches, "text", _CHUNK_BYTES):
            words = find_words(data, offsets)
            if words is None:
                continue
            buckets, heads = words.distinct
            spoken = np.repeat(batch.column("language").to_numpy(zero_copy_only=False), np.diff(words.before))
            for language in np.unique(spoken):
                total = totals.setdefault(int(language), np.zeros(BUCKETS + 1 + len(_SCRIPT_NAMES)))
                times = np.bincount(words.which[spoken == language], minlength=len(words.script))
                for b in buckets:
                    total[: BUCKETS + 1] += np.bincount(b, weights=np.repeat(times, np.diff(heads)), minlength=BUCKETS + 1)
                total[BUCKETS + 1 :] += np.bincount(words.script, weights=times, minlength=len(_SCRIPT_NAMES))
        for language, total in totals.items():
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), language, np.int32)), pa.array(places.astype(np.int32)), pa.array(total[places].astype(np.int64))],
                ["language", "place", "n"],
            )

    return count


def learn_languages(docs: DataFrame, language_column: str = "lang", text_column: str = "text") -> LanguageModel:
    """Count the letters' runs in all ``docs`` with a text and a language."""
    known = docs.select(F.col(f"`{language_column}`").cast("string").alias("name"), F.col(f"`{text_column}`").cast("string").alias("text")).dropna()
    most = known.groupBy("name").count().orderBy(F.desc("count"), "name").limit(MOST_LANGUAGES).collect()
    names = sorted(r["name"] for r in most)
    size = BUCKETS + 1 + len(_SCRIPT_NAMES)
    counts = np.zeros((size, len(names)))
    if names:
        ids = docs.sparkSession.createDataFrame(list(enumerate(names)), "language int, name string")
        rows = known.join(F.broadcast(ids), "name").select("language", "text").mapInArrow(_count_runs(), "language int, place int, n long")
        # One row for each language and place at most, whatever the size of the corpus.
        table = rows.groupBy("language", "place").agg(F.sum("n").alias("n")).toArrow()
        counts[table["place"].to_numpy(), table["language"].to_numpy()] = table["n"].to_numpy()
    runs, scripts = counts[:BUCKETS], counts[BUCKETS + 1 :]
    share = (runs + _SMOOTHING) / (runs.sum(axis=0) + _SMOOTHING * BUCKETS)
    # Each letter ends runs of four lengths, whose mean stands for the letter.
    scores = np.vstack([np.log(share) / _LONGEST_RUN, np.zeros(len(names))]).astype(np.float32)
    return LanguageModel(names, scores, scripts >= _LEAST_SHARE * np.maximum(scripts.sum(axis=0), 1))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Replace the text of ``docs`` by ``lang_pred``, ``score`` and ``spans``.

    ``score`` is the share of the text's letters in that language. ``spans`` lists
    ``start`` and ``stop`` (characters, from 0) and ``lang``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("lang_pred", "score", "spans")
    others = [c for c in docs.columns if c != text_column and c not in added]
    span = T.StructType().add("start", "integer").add("stop", "integer").add("lang", "string")

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.names
        options = pa.array([*names, UNKNOWN], pa.string())
        for batch, data, offsets in arrays.text_chunks(batches, "text", _CHUNK_BYTES):
            rows = batch.num_rows
            words = find_words(data, offsets) if names else None
            if words is None:
                label, score, per_row = np.full(rows, len(names)), np.zeros(rows), np.zeros(rows, np.int64)
                first = last = spoken = np.empty(0, np.int64)
            else:
                labels = label_words(shared.value.word_scores(words), words.which, words.before, penalty)
                row = np.repeat(np.arange(rows), np.diff(words.before))
                letters = np.bincount(row * len(names) + labels, weights=words.ends - words.starts, minlength=rows * len(names)).reshape(rows, -1)
                total = letters.sum(axis=1)
                label = np.where(total > 0, letters.argmax(axis=1), len(names))
                score = letters.max(axis=1) / np.maximum(total, 1)
                change = np.flatnonzero(np.diff(row * len(names) + labels, prepend=-1))
                first = words.starts[change] - words.bases[row[change]]
                last = words.ends[np.append(change[1:], len(row)) - 1] - words.bases[row[change]]
                spoken, per_row = labels[change], np.bincount(row[change], minlength=rows)
            found = pa.StructArray.from_arrays([pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), options.take(pa.array(spoken))], ["start", "stop", "lang"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), options.take(pa.array(label)), pa.array(score), arrays.list_array(found, per_row)], ["document", *added]
            )

    document = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("document")
    rows = docs.select(document, F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["document"]]).add("lang_pred", "string").add("score", "double").add("spans", T.ArrayType(span))
    return rows.mapInArrow(identify, schema).select(*(F.col(f"document.c{i}").alias(c) for i, c in enumerate(others)), *added)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model of three quarters of those whose language is known.

    The others, marked ``held_out``, show how well it does on texts it hasn't seen.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", held_out, "lang", "text")
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
