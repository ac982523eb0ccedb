"""Compare versions of a document by small sketches of its paragraphs.

A text is cut into parts: at line ends, and inside lines after words that their
own hash picks, every eighth on average, so that an edit changes only the parts
it touches. The set of part digests goes into an invertible Bloom lookup table:
each digest is added to three cells, which keep a count, the XOR of the digests
and the XOR of their checks.

Subtracting the cells of two versions leaves only what differs. Cells that hold
one digest give it away; taking it out of its other cells frees more, until all
differing digests are known. If some stay entangled, both versions are sketched
again with twice the cells.

A fingerprint holds as many cells as it takes to recover all parts of its text, so
any two can be compared later without the texts (:func:`compare_fingerprints`).

Defined results: null and empty texts have no parts, and two of them are wholly
alike (1.0); parts that repeat in a text count once; equal texts have equal
fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobuy.llm import arrays

FIRST_CELLS = 15
PART_WORDS = 8
_PLACES = 3
_SPARE_CELLS = 4
_CELL = np.dtype([("count", "<i2"), ("key", "<u8"), ("check", "<u4")])
_STEPS = np.array([0x8CB92BA72F3D8DD7, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def part_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct part digests of all rows, ordered by row, and each one's row."""
    starts, ends, bounds = arrays.find_words(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    words = arrays.word_hashes(data, starts)
    lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    begins = np.zeros(len(starts), bool)
    begins[1:] = ((words[:-1] >> np.uint64(7)) % np.uint64(PART_WORDS) == 0) | (lines[starts[1:]] != lines[ends[:-1]])
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    first = np.flatnonzero(begins)
    place = np.arange(len(starts)) - np.repeat(first, np.diff(first, append=len(starts)))
    digests = arrays.mix(np.add.reduceat(arrays.mix(words + place.astype(np.uint64) * _STEPS[0]), first))
    rows = np.searchsorted(bounds, first, "right") - 1
    order = np.lexsort((digests, rows))
    digests, rows = digests[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (rows[1:] != rows[:-1])
    return digests[new], rows[new]


class Sketches:
    """A table of cells for each row; a third of a row's cells, ``thirds``, for each place of a digest."""

    def __init__(self, thirds: np.ndarray):
        self.thirds = thirds
        self.first = np.concatenate([[0], np.cumsum(thirds * _PLACES)])
        self.owner = np.repeat(np.arange(len(thirds)), thirds * _PLACES)
        self.counts = np.zeros(self.first[-1], np.int32)
        self.keys = np.zeros(self.first[-1], np.uint64)
        self.checks = np.zeros(self.first[-1], np.uint64)

    def add(self, digests: np.ndarray, rows: np.ndarray, sign: np.ndarray | int) -> np.ndarray:
        """Add (1) or take out (-1) digests; returns the cells touched."""
        third = self.thirds[rows]
        places = [(arrays.mix(digests ^ s) % third.astype(np.uint64)).astype(np.int64) + i * third for i, s in enumerate(_STEPS)]
        at = (np.stack(places) + self.first[rows]).reshape(-1)
        np.add.at(self.counts, at, np.tile(np.broadcast_to(sign, digests.shape), _PLACES).astype(np.int32))
        np.bitwise_xor.at(self.keys, at, np.tile(digests, _PLACES))
        np.bitwise_xor.at(self.checks, at, np.tile(_check(digests), _PLACES))
        return at

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recovered digests, their rows and signs, and which rows came out whole."""
        found, look = [], np.arange(len(self.counts))
        while len(look):
            pure = look[(np.abs(self.counts[look]) == 1) & (self.checks[look] == _check(self.keys[look]))]
            if not len(pure):
                break
            row, key = self.owner[pure], self.keys[pure]
            order = np.lexsort((key, row))
            new = np.ones(len(order), bool)
            new[1:] = (key[order][1:] != key[order][:-1]) | (row[order][1:] != row[order][:-1])
            pure = pure[order[new]]
            row, key, sign = self.owner[pure], self.keys[pure], self.counts[pure].copy()
            found.append((key, row, sign))
            look = np.unique(self.add(key, row, -sign))
        left = (self.counts != 0) | (self.keys != 0)
        whole = np.bincount(self.owner, weights=left, minlength=len(self.thirds)) == 0
        keys, rows, signs = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (self.keys[:0], look[:0], self.counts[:0])
        return keys, rows, signs, whole

    def texts(self) -> list[str]:
        cells = np.zeros(len(self.counts), _CELL)
        cells["count"], cells["key"], cells["check"] = self.counts, self.keys, self.checks
        raw, ends = cells.tobytes(), self.first * _CELL.itemsize
        return [base64.b64encode(raw[i:j]).decode() for i, j in zip(ends[:-1], ends[1:], strict=True)]


def _check(digests: np.ndarray) -> np.ndarray:
    """A second digest, of 32 bits, that tells a single digest from a sum of several."""
    return arrays.mix(~digests) & np.uint64(0xFFFFFFFF)


def fingerprints(digests: np.ndarray, rows: np.ndarray, count: int) -> list[str]:
    """Each row's parts in just so many cells that all of them can be recovered from it."""
    thirds = np.bincount(rows, minlength=count) // 2 + _SPARE_CELLS
    texts, todo = [""] * count, np.arange(count)
    while len(todo):
        index = np.full(count, -1)
        index[todo] = np.arange(len(todo))
        here = index[rows] >= 0
        sketches = Sketches(thirds[todo])
        sketches.add(digests[here], index[rows[here]], 1)
        written = sketches.texts()
        *_, whole = sketches.peel()
        for i in np.flatnonzero(whole):
            texts[todo[i]] = written[i]
        todo = todo[~whole]
        thirds[todo] *= 2
    return texts


def _read(fingerprint: str) -> Sketches:
    cells = np.frombuffer(base64.b64decode(fingerprint), _CELL)
    sketch = Sketches(np.array([len(cells) // _PLACES]))
    sketch.counts, sketch.keys, sketch.checks = cells["count"].astype(np.int32), cells["key"].copy(), cells["check"].astype(np.uint64)
    return sketch


def compare_fingerprints(a: str, b: str) -> tuple[float, list[int], list[int]]:
    """The likeness of two texts and the digests of the parts that only one of them has, from their fingerprints alone.

    Fingerprints of equal size are subtracted, which leaves the parts that differ.
    If these are too many, or the sizes differ, the parts of each are recovered.
    """
    first, second = _read(a), _read(b)
    sizes = [int(s.counts.sum()) // _PLACES for s in (first, second)]
    if len(first.counts) == len(second.counts):
        first.counts -= second.counts
        first.keys ^= second.keys
        first.checks ^= second.checks
        keys, _, signs, whole = first.peel()
        if whole[0]:
            only = keys[signs > 0].tolist(), keys[signs < 0].tolist()
            common = sizes[0] - len(only[0])
            return common / (sum(sizes) - common) if sum(sizes) else 1.0, *only
        first, second = _read(a), _read(b)
    mine, other = (set(s.peel()[0].tolist()) for s in (first, second))
    return len(mine & other) / len(mine | other) if mine | other else 1.0, sorted(mine - other), sorted(other - mine)


def differing(a: tuple, b: tuple, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests in one version but not the other: digest, row, and 1 (in ``a``) or -1 (in ``b``)."""
    todo, cells, found = np.arange(count), FIRST_CELLS, []
    while len(todo):
        sketches = Sketches(np.full(len(todo), cells // _PLACES))
        index = np.full(count, -1)
        index[todo] = np.arange(len(todo))
        for (digests, rows), sign in ((a, 1), (b, -1)):
            here = index[rows] >= 0
            sketches.add(digests[here], index[rows[here]], sign)
        keys, rows, signs, whole = sketches.peel()
        done = whole[rows]
        found.append((keys[done], todo[rows[done]], signs[done]))
        todo, cells = todo[~whole], cells * 2
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (a[0][:0], a[1][:0], a[1][:0])


def _compare(versions: list[str], with_digests: bool):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrays.text_chunks(batches, "v0"):
            count = batch.num_rows
            parts = [part_digests(data, offsets)]
            parts += [part_digests(*arrays.string_buffers(batch.column(f"v{i}"))) for i in range(1, len(versions))]
            sizes = [np.bincount(p[1], minlength=count) for p in parts]
            columns, names = [batch.column("document")], ["document"]
            for i, part in enumerate(parts):
                columns.append(pa.array(fingerprints(*part, count), pa.string()))
                names.append(f"fingerprint{i}")
                if not i:
                    continue
                keys, at, signs = differing(parts[0], part, count)
                common = (sizes[0] + sizes[i] - np.bincount(at, minlength=count)) / 2
                union = sizes[0] + sizes[i] - common
                columns.append(pa.array(np.where(union > 0, common / np.maximum(union, 1), 1.0)))
                names.append(f"likeness{i}")
                if with_digests:
                    for name, sign in (("removed", 1), ("added", -1)):
                        mine = np.flatnonzero(signs == sign)
                        mine = mine[np.lexsort((keys[mine], at[mine]))]
                        columns.append(arrays.list_array(pa.array(keys[mine].view(np.int64)), np.bincount(at[mine], minlength=count)))
                        names.append(f"{name}{i}")
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows


def compare_versions(docs: DataFrame, text_column: str, version_columns: list[str], with_digests: bool = True) -> DataFrame:
    """Sketch a text and other versions of it, and recover the parts that differ.

    Text columns are replaced: ``<column>_fingerprint`` for each, and for each
    version ``<column>_likeness`` (common parts by all parts, 0 to 1) and, with
    ``with_digests``, the digests of parts ``<column>_removed`` and ``_added``.
    """
    versions = [text_column, *version_columns]
    others = [c for c in docs.columns if c not in versions]
    inner = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("document")
    rows = docs.select(inner, *(F.coalesce(F.col(f"`{v}`").cast("string"), F.lit("")).alias(f"v{i}") for i, v in enumerate(versions)))
    schema = T.StructType([rows.schema["document"]])
    names = {}
    for i, version in enumerate(versions):
        schema = schema.add(f"fingerprint{i}", "string")
        names[f"fingerprint{i}"] = f"{version}_fingerprint"
        if i:
            schema = schema.add(f"likeness{i}", "double")
            names[f"likeness{i}"] = f"{version}_likeness"
            for part in ("removed", "added") if with_digests else ():
                schema = schema.add(f"{part}{i}", T.ArrayType(T.LongType()))
                names[f"{part}{i}"] = f"{version}_{part}"
    return rows.mapInArrow(_compare(versions, with_digests), schema).select(
        *(F.col(f"document.c{i}").alias(c) for i, c in enumerate(others) if c not in names.values()),
        *(F.col(k).alias(v) for k, v in names.items()),
    )
