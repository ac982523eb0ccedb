"""Pack tokenised documents into rows of fixed length for training.

Every document is followed by an end token. Documents longer than a row are cut
into full rows; what is left of them, and all shorter ones, are packed largest
first, each into the fullest row that still has room (found by a segment tree
over the room left). Nothing is dropped or truncated.

A packed row has ``token_ids`` and ``position_ids`` (little-endian unsigned
integers; positions restart with each segment), ``cu_seqlens`` (where segments
begin and the last one ends; padding follows) and, to put documents together
again, the ``doc_ids`` and ``parts`` (from 0) of its segments.

Packing happens where the documents are read, in groups of about a thousand
rows, so no text or token is exchanged and a lost task repeats its own group.

Defined results: null and empty texts are just an end token; repeated rows and
IDs are packed one by one; a null ID stays null.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm import arrays

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ROW_TOKENS = 2048
GROUP_ROWS = 1024
_CHUNK_BYTES = 12 << 20
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Before a blank, bytes that can end a white-space character; after it, bytes that can begin one.
_NO_CUT_AFTER = np.zeros(256, bool)
_NO_CUT_AFTER[[*range(0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_NO_CUT_BEFORE = np.zeros(256, bool)
_NO_CUT_BEFORE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Tokenizer:
    """Byte-level BPE that encodes each distinct word of a chunk once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end_token = max(ranks.values()) + 1
        self.sizes = np.zeros(self.end_token, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token IDs of all rows, an end token after each, and the rows' token counts."""
        count = len(offsets) - 1
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled):
            return np.full(count, self.end_token), np.ones(count, np.int64)
        # No token reaches across a single blank between two words, so the text can be cut there.
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 0x20) & ~_NO_CUT_AFTER[data[:-2]] & ~_NO_CUT_BEFORE[data[2:]]
        heads = offsets[:-1][filled]
        cut[heads] = True
        tails = offsets[1:][filled] - 1
        cut[tails[tails > heads]] = False
        starts = np.flatnonzero(cut)
        sizes = np.diff(starts, append=len(data))
        inner = np.ones(len(starts), bool)
        at_head = np.searchsorted(starts, heads)
        inner[at_head] = inner[np.append(at_head[1:], len(starts)) - 1] = False
        _, example, unit = np.unique(arrays.span_hashes(data, starts), return_index=True, return_inverse=True)
        # The first and last stretch of a text may border on anything, so they are encoded on their own.
        alone = np.flatnonzero(~inner)
        middle = np.flatnonzero(inner)
        used = np.zeros(len(example), bool)
        used[unit[middle]] = True
        kinds = np.flatnonzero(used)
        lengths = sizes[example[kinds]]
        joined = arrays.gather_spans(data, starts[example[kinds]], lengths)
        tokens = np.array(self.encoding.encode_ordinary(joined.tobytes().decode()), np.int64)
        before = np.concatenate([[0], np.cumsum(self.sizes[tokens])])
        bounds = np.searchsorted(before, np.concatenate([[0], np.cumsum(lengths)]))
        text = data.tobytes()
        extra = [self.encoding.encode_ordinary(text[starts[i] : starts[i] + sizes[i]].decode()) for i in alone]
        pool = np.concatenate([tokens, *(np.array(x, np.int64) for x in extra), [self.end_token]])
        begin, size = np.empty(len(starts), np.int64), np.empty(len(starts), np.int64)
        kind = np.cumsum(used)[unit[middle]] - 1
        begin[middle], size[middle] = bounds[kind], np.diff(bounds)[kind]
        size[alone] = [len(x) for x in extra]
        begin[alone] = len(tokens) + np.cumsum(size[alone]) - size[alone]
        ends = np.searchsorted(starts, offsets[1:])
        begin, size = np.insert(begin, ends, len(pool) - 1), np.insert(size, ends, 1)
        last = ends + np.arange(1, count + 1)
        return arrays.gather_spans(pool, begin, size), np.diff(np.concatenate([[0], np.cumsum(size)])[last], prepend=0)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of item numbers; items go largest first into the fullest row with room for them.

    ``tree`` tells for every range of room whether a row has that much left.
    """
    leaves = 1 << int(capacity).bit_length()
    tree, open_rows, rows = [0] * (2 * leaves), [[] for _ in range(capacity + 1)], []

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        # Climb until a range to the right has a row, then go down to its smallest room.
        node = size + leaves
        while node and not tree[node]:
            while node & 1:
                node >>= 1
            node = node + 1 if node else 0
        if node:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            row = open_rows[room].pop()
            change(room, -1)
        else:
            room, row = capacity, len(rows)
            rows.append([])
        rows[row].append(item)
        if room > size:
            open_rows[room - size].append(row)
            change(room - size, 1)
    return rows


def pack_group(tokens: np.ndarray, counts: np.ndarray, ids: pa.Array, capacity: int, pad: int, kind: str) -> pa.RecordBatch:
    """Pack the documents of one group; ``counts`` has each one's tokens."""
    pieces = -(-counts // capacity)
    doc = np.repeat(np.arange(len(counts)), pieces)
    part = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(np.cumsum(counts) - counts, pieces) + part * capacity
    size = np.minimum(np.repeat(counts, pieces) - part * capacity, capacity)
    rows = best_fit(size, capacity)
    order, per_row = np.concatenate(rows).astype(np.int64), np.array([len(r) for r in rows])
    row = np.repeat(np.arange(len(rows)), per_row)
    within = np.cumsum(size[order]) - size[order]
    within -= within[np.cumsum(per_row) - per_row][row]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size[order]) - size[order], size[order])
    target = np.repeat(row * capacity + within, size[order]) + place
    matrix, positions = np.full(len(rows) * capacity, pad, kind), np.zeros(len(rows) * capacity, kind)
    matrix[target] = arrays.gather_spans(tokens, begin[order], size[order])
    positions[target] = place
    closes = np.bincount(row, weights=size[order]).astype(np.int64)
    after = np.cumsum(per_row)
    width = capacity * matrix.itemsize
    return pa.RecordBatch.from_arrays(
        [
            pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(matrix)]).cast(pa.binary()),
            pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(positions)]).cast(pa.binary()),
            arrays.list_array(pa.array(np.insert(within, after, closes).astype(np.int32)), per_row + 1),
            arrays.list_array(ids.take(pa.array(doc[order])), per_row),
            arrays.list_array(pa.array(part[order].astype(np.int32)), per_row),
        ],
        ["token_ids", "position_ids", "cu_seqlens", "doc_ids", "parts"],
    )


def pack_documents(
    docs: DataFrame, ranks_path: str, capacity: int = ROW_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Packed rows of ``capacity`` tokens, numbered by ``pack_id``."""
    if capacity < 1:
        raise ValueError("a row needs room for one token at least")
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    kind = "<u2" if max(len(ranks.value) + 1, capacity) <= 1 << 16 else "<u4"

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        held, total = [], 0

        def group() -> pa.RecordBatch:
            tokens, counts = (np.concatenate(x) for x in list(zip(*held, strict=True))[:2])
            return pack_group(tokens, counts, pa.concat_arrays([h[2] for h in held]), capacity, tokenizer.end_token, kind)

        for batch, data, offsets in arrays.text_chunks(batches, "text", _CHUNK_BYTES):
            tokens, counts = tokenizer.encode(data, offsets)
            held.append((tokens.astype(np.int32), counts, batch.column("doc_id")))
            total += len(tokens)
            if total >= GROUP_ROWS * capacity:
                yield group()
                held, total = [], 0
        if held:
            yield group()

    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))
    packed = rows.mapInArrow(
        pack, "token_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, parts array<int>"
    )
    return packed.select(F.monotonically_increasing_id().alias("pack_id"), "*")


def packed_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents as packed rows of 2,048 token IDs."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), ranks_path)
