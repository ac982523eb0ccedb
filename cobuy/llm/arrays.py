"""Text columns as flat numpy arrays, for the operators that work on words inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All functions work on one bounded chunk of rows; a
document longer than the chunk size forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_PIECE_BYTES = 1 << 20
_WINDOW_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_random = np.random.PCG64(20240229).random_raw(256 + 4096)
_ALL_VALUES = _random[:256]
_BYTE_VALUES = np.where(_IS_WORD, _ALL_VALUES, np.uint64(0))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACE_WEIGHTS = _random[256:] | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its row offsets into them; nulls must have been replaced."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = string_buffers(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield batch.slice(row, stop - row), data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
            row = stop


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row (one entry more than rows).

    ``word_bytes`` tells for each of the 256 bytes whether it belongs to words.
    """
    inside = word_bytes[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``fold_case`` treats A-Z as a-z."""
    return _span_hashes(data, starts, _FOLDED_VALUES if fold_case else _BYTE_VALUES)


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next (the last: to the end), blanks included."""
    return _span_hashes(data, starts, _ALL_VALUES)


def _span_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _PIECE_BYTES)))
        stop = starts[last] if last < len(starts) else len(data)
        begins = starts[first:last] - starts[first]
        piece = values[data[starts[first] : stop]]
        places = np.arange(len(piece)) - np.repeat(begins, np.diff(begins, append=len(piece)))
        piece *= _PLACE_WEIGHTS[places & 4095]
        hashes[first:last] = np.add.reduceat(piece, begins)
        first = last
    return mix(hashes)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words, built by doubling the run length."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    count, done, total = len(words) - length + 1, 0, None
    part, size, base = words, 1, _WINDOW_BASE
    left = length
    with np.errstate(over="ignore"):
        while left:
            if left & 1:
                total = part[:count] if total is None else total * base + part[done : done + count]
                done += size
            left >>= 1
            if left:
                part = part[:-size] * base + part[size:]
                size, base = size * 2, base * base
        return mix(total + np.uint64(length))


def sliding(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` (minimum or maximum) over every run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = op(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return op(values[: len(values) - rest], values[rest:]) if rest else values


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column over ``data`` cut at ``offsets``."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))


def list_array(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column with ``counts[i]`` of the values in row i."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes (or other items) of all spans, one after the other."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]
