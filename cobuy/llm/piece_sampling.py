"""Encode texts into SentencePiece pieces, sampled anew for every row, and decode them back.

All ways to cut a text into pieces form a lattice; a way's weight is the product
of its pieces' weights to the power ``alpha``. Forward filtering sums the
weights up to each position; backward sampling then walks from the end and picks
each piece by its share. Draws are hashes of the seed, the row's key and the
position, so a row always gets the same pieces, on any cluster.

No piece goes on after a word's end, so each distinct word of a chunk needs its
lattice once, while each occurrence draws its own pieces. Bytes that no piece
covers become byte pieces, so decoding returns the exact text. Sums over runs of
more than ``_LONGEST_SUM`` bytes without a blank are kept as logarithms, as they
would leave the range of numbers.

Defined results: a null text gives null, an empty one no pieces; rows with equal
keys and texts get equal pieces; a null key counts as a key of its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobuy.llm import arrays

MODEL_FILE = "piece_bpe_32k.model"
# The arrays over a chunk take many times its size, in every task at once.
_CHUNK_BYTES = 1 << 20
_LONGEST_SUM = 256
_BLANK = "▁"


@dataclass
class Pieces:
    """A piece vocabulary as arrays: piece bytes, log weights and the trie of all pieces."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    children: np.ndarray
    node_piece: np.ndarray


def load_pieces(model_path: str) -> Pieces:
    """Read a model that has a piece for every byte.

    Pieces of a BPE model have merge ranks for scores; their weights follow
    Zipf's law. Other models' scores are log probabilities already.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = model.get_piece_size()
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    if len(set(byte_ids)) < 256:
        raise ValueError("the model has no byte pieces, so it can't encode every text")
    raw, scores = [b""] * size, np.zeros(size)
    for i in range(size):
        if model.is_byte(i):
            raw[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            raw[i], scores[i] = model.id_to_piece(i).replace(_BLANK, " ").encode(), model.get_score(i)
    plain = np.array([bool(r) and not model.is_byte(i) for i, r in enumerate(raw)])
    ranked = bool(np.all(scores[plain] == np.round(scores[plain])))
    weights = np.where(plain, -np.log(np.minimum(-scores, size) + 10.0) if ranked else scores, 0.0)
    weights[byte_ids] = weights[plain].min() - 10
    if any(b" " in r.lstrip(b" ") or b"\n" in r for r, p in zip(raw, plain, strict=True) if p):
        raise ValueError("pieces that go on after a blank or line end aren't supported")
    nodes: list[dict[int, int]] = [{}]
    node_piece = [-1]
    for i in np.flatnonzero(plain):
        node = 0
        for byte in raw[i]:
            if byte not in nodes[node]:
                nodes[node][byte] = len(nodes)
                nodes.append({})
                node_piece.append(-1)
            node = nodes[node][byte]
        node_piece[node] = i
    # Nodes with children come first, so that the table of children has no rows for the others.
    order = sorted(range(len(nodes)), key=lambda n: not nodes[n])
    place = np.empty(len(nodes), np.int32)
    place[order] = np.arange(len(nodes))
    children = np.zeros((sum(map(bool, nodes)), 256), np.int32)
    for n, below in enumerate(nodes):
        for byte, child in below.items():
            children[place[n], byte] = place[child]
    sizes = np.array([len(r) for r in raw])
    return Pieces(
        np.frombuffer(b"".join(raw), np.uint8), np.cumsum(sizes) - sizes, sizes, weights, byte_ids, children, np.array(node_piece)[order]
    )


def lattice(data: np.ndarray, starts: np.ndarray, pieces: Pieces, alpha: float):
    """Arcs into every position of the units that begin at ``starts``.

    Positions are ranked by their distance from the unit's start, so that the
    sums of all units grow side by side. Returns the rank of every byte's end,
    the arcs before each rank, and for each arc the rank it comes from (-1 at
    the unit's start), its piece and its share among the arcs into its end.
    """
    sizes = np.diff(starts, append=len(data))
    distance = np.arange(len(data)) - np.repeat(starts, sizes)
    is_long = sizes.max() > _LONGEST_SUM
    if not is_long:
        distance = distance.astype(np.uint16)  # sorts faster
    order = np.argsort(distance, kind="stable")
    rank = np.empty(len(data), np.int32)
    rank[order] = np.arange(len(data), dtype=np.int32)
    left = np.repeat(sizes, sizes) - distance

    begin, depth, node = np.arange(len(data), dtype=np.int32), 0, np.zeros(len(data), np.int32)
    by_depth = [(begin, rank, pieces.byte_ids[data])]
    count = np.ones(len(data), np.int32)
    while len(begin):
        node = pieces.children[node, data[begin + depth]]
        depth += 1
        hit = node > 0
        begin, node = begin[hit], node[hit]
        piece = pieces.node_piece[node]
        real = piece >= 0
        end = rank[begin[real] + (depth - 1)]
        count[end] += 1
        by_depth.append((begin[real], end, piece[real]))
        more = (node < len(pieces.children)) & (left[begin] > depth)
        begin, node = begin[more], node[more]

    first = np.concatenate([[0], np.cumsum(count)])
    source, what, share = np.empty(first[-1], np.int32), np.empty(first[-1], np.int32), np.empty(first[-1])
    free = first[:-1].copy()
    # Long pieces first: they are mostly the likeliest, so a draw rarely looks further.
    for size in range(len(by_depth) - 1, -1, -1):
        begin, end, piece = by_depth[size]
        slot = free[end]
        free[end] += 1
        source[slot] = np.where(distance[begin] == 0, -1, rank[begin - 1])
        what[slot] = piece
        # A factor per byte keeps the sums near one; it cancels out in the shares.
        weights = alpha * (pieces.weights + 2.5 * max(size, 1))
        share[slot] = weights[piece] if is_long else np.exp(weights)[piece]
    sums = np.zeros(len(data) + 1) if is_long else np.ones(len(data) + 1)
    levels = np.concatenate([[0], np.cumsum(np.bincount(distance))])
    for low, high in zip(levels[:-1], levels[1:], strict=True):
        arcs = slice(first[low], first[high])
        if is_long:
            logs = share[arcs] + sums[source[arcs]]
            heads = first[low:high] - first[low]
            top = np.maximum.reduceat(logs, heads)
            logs = np.exp(logs - np.repeat(top, count[low:high]))
            total = np.add.reduceat(logs, heads)
            share[arcs] = logs / np.repeat(total, count[low:high])
            sums[low:high] = top + np.log(total)
            continue
        share[arcs] *= sums[source[arcs]]
        sums[low:high] = np.add.reduceat(share[arcs], first[low:high] - first[low])
        share[arcs] /= np.repeat(sums[low:high], count[low:high])
    share[first[1:] - 1] = 2.0
    return rank, first, source, what, share


def sample_pieces(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, pieces: Pieces, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece IDs of all rows, and the number of pieces of each row."""
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return np.empty(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    # Every text starts with one more blank, as words inside a text do.
    data = np.insert(data, offsets[filled], 0x20)
    heads = offsets[filled] + np.arange(len(filled))
    cut = np.zeros(len(data), bool)
    cut[1:] = ((data[1:] == 0x20) & (data[:-1] != 0x20)) | (data[:-1] == 0x0A)
    cut[heads] = True
    starts = np.flatnonzero(cut)
    sizes = np.diff(starts, append=len(data))
    _, example, unit = np.unique(arrays.span_hashes(data, starts), return_index=True, return_inverse=True)
    lengths = sizes[example]
    ends = np.cumsum(lengths)
    rank, first, source, piece, share = lattice(arrays.gather_spans(data, starts[example], lengths), ends - lengths, pieces, alpha)

    row = np.searchsorted(heads, starts, "right") - 1
    with np.errstate(over="ignore"):
        draw = arrays.mix(keys[filled][row] + (starts - heads[row]).astype(np.uint64))
    at, active, steps = rank[ends - 1][unit], np.arange(len(unit)), []
    while len(active):
        draw = arrays.mix(draw + np.uint64(0x9E3779B97F4A7C15))
        chance = (draw >> np.uint64(11)) * 2.0**-53
        arc = first[at]
        chance -= share[arc]
        behind = np.flatnonzero(chance >= 0)
        while len(behind):
            arc[behind] += 1
            chance[behind] -= share[arc[behind]]
            behind = behind[chance[behind] >= 0]
        steps.append((active, piece[arc]))
        at = source[arc]
        more = at >= 0
        at, active, draw = at[more], active[more], draw[more]
    counts = np.zeros(len(unit), np.int64)
    for who, _ in steps:
        counts[who] += 1
    stop = np.cumsum(counts)
    ids = np.empty(stop[-1], np.int64)
    for back, (who, what) in enumerate(steps, 1):
        ids[stop[who] - back] = what
    per_row = np.zeros(len(offsets) - 1, np.int64)
    per_row[filled] = np.bincount(row, weights=counts, minlength=len(filled)).astype(np.int64)
    return ids, per_row


def join_pieces(ids: np.ndarray, counts: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and row offsets for piece IDs with ``counts`` pieces in each row."""
    sizes = pieces.sizes[ids]
    data = arrays.gather_spans(pieces.data, pieces.starts[ids], sizes)
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    filled = np.diff(ends) > 0
    keep = np.ones(len(data), bool)
    keep[ends[:-1][filled]] = False
    return data[keep], ends - np.concatenate([[0], np.cumsum(filled)])


def _split(docs: DataFrame, replaced: tuple[str, ...]) -> tuple[list[str], object]:
    others = [c for c in docs.columns if c not in replaced]
    return others, F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("document")


def encode_texts(
    docs: DataFrame, model_path: str, key_column: str = "doc_id", text_column: str = "text", seed: int = 42, alpha: float = 1.0
) -> DataFrame:
    """Add ``piece_ids`` to ``docs``; a column of that name is replaced."""
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    others, document = _split(docs, ("piece_ids",))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrays.text_chunks(batches, "text", _CHUNK_BYTES):
            keys = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            ids, counts = sample_pieces(data, offsets, keys, pieces.value, alpha)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), batch.column("missing"), arrays.list_array(pa.array(ids.astype(np.int32)), counts)],
                ["document", "missing", "piece_ids"],
            )

    text = F.col(f"`{text_column}`").cast("string")
    rows = docs.select(
        document, text.isNull().alias("missing"), F.xxhash64(F.lit(seed), f"`{key_column}`").alias("key"), F.coalesce(text, F.lit("")).alias("text")
    )
    schema = T.StructType([rows.schema["document"]]).add("missing", "boolean").add("piece_ids", T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(encode, schema).select(
        *(F.col(f"document.c{i}").alias(c) for i, c in enumerate(others)), F.when(~F.col("missing"), F.col("piece_ids")).alias("piece_ids")
    )


def decode_pieces(docs: DataFrame, model_path: str, text_name: str = "decoded_text") -> DataFrame:
    """Replace ``piece_ids`` by the text they stand for, in ``text_name``."""
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    others, document = _split(docs, ("piece_ids", text_name))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                lists = batch.column("piece_ids")
                counts = np.diff(lists.offsets.to_numpy())
                data, offsets = join_pieces(lists.flatten().to_numpy(), counts, pieces.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document"), batch.column("missing"), arrays.string_array(data, offsets)], ["document", "missing", "text"]
                )

    ids = F.col("piece_ids").cast("array<int>")
    rows = docs.select(document, ids.isNull().alias("missing"), F.coalesce(ids, F.array().cast("array<int>")).alias("piece_ids"))
    schema = T.StructType([rows.schema["document"]]).add("missing", "boolean").add("text", "string")
    return rows.mapInArrow(decode, schema).select(
        *(F.col(f"document.c{i}").alias(c) for i, c in enumerate(others)), F.when(~F.col("missing"), F.col("text")).alias(text_name)
    )


def piece_report(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Sampled pieces of every document, with checksums of its text before encoding and after decoding."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, model_path).select("doc_id", F.crc32("text").alias("text_crc32"), "piece_ids")
    decoded = decode_pieces(encoded.withColumn("pieces", F.col("piece_ids")), model_path)
    return decoded.select(
        "doc_id", F.col("pieces").alias("piece_ids"), F.size("pieces").alias("n_pieces"), "text_crc32", F.crc32("decoded_text").alias("decoded_crc32")
    )
