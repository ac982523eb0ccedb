"""The corpus operators against brute-force versions on small made-up rows, odd ones included."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cobuy.llm import (
    mixing,
    near_dedup,
    packing,
    paragraph_sketch,
    piece_sampling,
    quality,
    sharding,
    substring_dedup,
    toxicity,
    vector_search,
)
from cobuy.session import materialize

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "se", "ti") for b in ("da", "fo", "gu", "lem", "nor", "pis", "ta", "vek")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_documents():
    """Made-up texts: nulls, empty and short ones, repeated rows, copies, near copies and a shared passage."""
    base, passage = prose(1, 300), prose(2, 60)
    words = base.split(" ")
    edited = " ".join([*words[:150], "changed", *words[151:]])
    texts = [None, "", " \n\t", "one", "Two words", base, base, edited, base.upper(), f"{prose(3, 80)} {passage} {prose(4, 20)}"]
    texts += [f"{prose(5, 10)}\n{passage}", "again " * 90, "日本語 é😀 ▁", prose(6, 6000)]
    rows = [(i, t, "extra", i % 3) for i, t in enumerate(texts)]
    return [*rows, rows[9]]


SCHEMA = "doc_id long, text string, source string, slot int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


@pytest.mark.parametrize("first_length", [5, 18])
def test_repeated_passages(docs, first_length):
    size = 35
    rows = odd_documents()
    windows = collections.Counter(tuple(w[i : i + size]) for w in (words_of(r[1]) for r in rows) for i in range(len(w) - size + 1))
    want = []
    for doc_id, text, *_ in rows:
        words = words_of(text)
        covered = {j for i in range(len(words) - size + 1) if windows[tuple(words[i : i + size])] > 1 for j in range(i, i + size)}
        want.append((doc_id, len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
    cut = substring_dedup.remove_repeated_passages(docs, size, first_length)
    assert sorted(map(tuple, cut.select("doc_id", "n_words", "n_removed", "kept_text").collect())) == sorted(want)


def test_copies_of_a_text_are_gathered_once(spark, monkeypatch):
    gathered = []
    find = substring_dedup.repeated_starts
    monkeypatch.setattr(substring_dedup, "repeated_starts", lambda *a: gathered.append(find(*a)) or gathered[-1])
    for copies in (2, 300):
        texts = spark.range(copies).select(F.lit(1).cast("long").alias("row_key"), F.lit(prose(8, 100)).alias("text"))
        assert sorted(substring_dedup.repeated_windows(texts, 35, 18).first()["covered"]) == list(range(66))
    assert gathered[0].count() == gathered[1].count()


def test_near_duplicates(docs):
    found = {r["doc_id"]: r for r in near_dedup.near_duplicate_groups(docs, words=4).collect()}
    assert [found[i]["component_id"] for i in (5, 6, 7, 8)] == [5] * 4
    assert [i for i, r in found.items() if not r["kept"]] == [i for i in found if i in (6, 7, 8)]
    for doc_id, text, *_ in odd_documents():
        words = [w.lower() for w in words_of(text)]
        assert found[doc_id]["n_shingles"] == len({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} - {()})


@pytest.mark.parametrize("block_bytes", [2_000, near_dedup.BLOCK_BYTES])
def test_no_link_is_missed_in_a_crowded_group(spark, monkeypatch, block_bytes):
    """Made-up variants of one text, most of them just too different from each other to be linked."""
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block_bytes)
    rng, base = random.Random(5), prose(7, 200).split(" ")
    texts = []
    for i in range(120):
        words = list(texts[rng.randrange(i)] if i % 4 == 3 else base)
        for place in rng.sample(range(200), 3 if i % 4 == 3 else 8):
            words[place] = f"new{i}"
        texts.append(words)
    sets = [{tuple(w[i : i + 4]) for i in range(197)} for w in texts]
    links = [(i, j) for i in range(120) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = list(range(120))
    for _ in want:
        for i, j in links:
            want[i] = want[j] = min(want[i], want[j])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs, words=4).collect()}
    assert 20 < len(set(want)) < 120
    assert [found[i] for i in range(120)] == want


def test_shards_have_exact_sizes(docs):
    rows = sharding.deal_to_shards(docs, 4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(odd_documents())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_hypergeometric_matrix_sums_and_mean():
    matrix = sharding.communication_matrix([5, 0, 17, 100], 3, seed=1)
    assert [sum(line) for line in matrix] == [5, 0, 17, 100]
    assert sorted(sum(column) for column in zip(*matrix)) == [40, 41, 41]
    rng = random.Random(3)
    drawn = [sharding.hypergeometric(rng, 50, 150, 30) for _ in range(4000)]
    assert abs(np.mean(drawn) - 7.5) < 0.15 and abs(np.var(drawn) - 4.8) < 0.5


def test_mix_stays_within_a_block_of_the_weights(spark):
    weights = [400, 100, 7, 493]
    done = [0] * 4
    for slot, lane in enumerate(mixing.one_period(weights), 1):
        done[lane] += 1
        assert all(abs(done[i] - w * slot / 1000) < 1 for i, w in enumerate(weights))
    rows = spark.range(500).select("id", F.when(F.col("id") < 350, "a").when(F.col("id") < 450, "b").alias("source"))
    mixed = mixing.interleave(rows, {"a": 2, "b": 1}, 1, block_rows=10).collect()
    blocks = collections.defaultdict(set)
    for r in mixed:
        blocks[r["slot"]].add(r["source"])
    assert len(mixed) == 500 and sorted(blocks) == list(range(50)) and all(len(s) == 1 for s in blocks.values())
    assert collections.Counter(next(iter(blocks[i])) for i in range(20)) == {"a": 10, "b": 5, None: 5}


def test_every_source_of_many_keeps_its_share(spark):
    sizes = {f"site{i}": 30 + i % 7 for i in range(300)} | {"large": 4000, "medium": 900}
    rows = spark.createDataFrame([(n, i) for n, size in sizes.items() for i in range(size)], "source string, id long")
    mixed = mixing.interleave(rows, *mixing.smoothed_weights(rows), block_rows=8, key_columns=("source", "id")).orderBy("slot", "place").collect()
    assert len({(r["slot"], r["place"]) for r in mixed}) == len(mixed) == sum(sizes.values())
    total, done = sum(n**0.5 for n in sizes.values()), collections.Counter()
    # Until the first of the small sources runs out.
    for place, row in enumerate(mixed[: int(30**0.5 * total)], 1):
        done[row["source"]] += 1
        if place % 80 == 0:
            assert all(abs(done[n] - place * size**0.5 / total) <= 8 + 1 for n, size in sizes.items())


def test_mix_order_survives_several_files(spark, monkeypatch):
    """Encoding is left out: only the places of the documents matter here."""
    monkeypatch.setenv("TOKENIZER_DIR", "unused")
    monkeypatch.setattr(piece_sampling, "encode_texts", lambda docs, path: docs)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.col("id").cast("int") % 50).alias("text"), F.concat(F.lit("s"), F.floor(F.log2(F.col("id") + 1))).alias("source"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = corpus_pipeline.mix_sources(spark, docs, "")
        want = [r["doc_id"] for r in mixed.collect()]
        stored = materialize(corpus_pipeline.encode_pieces(spark, materialize(mixed).repartition(5), ""))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(stored.inputFiles()) > 1
    assert [r["doc_id"] for r in stored.orderBy("slot", "place").collect()] == want


def test_pieces_decode_to_the_text_and_repeat(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL_FILE)
    encoded = piece_sampling.encode_texts(docs, model)
    first, second = (dict(map(tuple, e.select("doc_id", "piece_ids").collect())) for e in (encoded, piece_sampling.encode_texts(docs.coalesce(1), model)))
    assert first == second and first[5] != first[6] and first[0] is None and first[1] == []
    decoded = piece_sampling.decode_pieces(encoded.drop("text"), model, "text")
    assert sorted(map(tuple, decoded.select("doc_id", "text").collect()), key=str) == sorted(((r[0], r[1]) for r in odd_documents()), key=str)


def test_packed_rows_hold_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)
    tokenizer, parts = packing.Tokenizer(packing.load_ranks(path)), collections.defaultdict(list)
    for row in packing.pack_documents(docs, path, capacity=128).collect():
        ids, positions = np.frombuffer(row["token_ids"], "<u2"), np.frombuffer(row["position_ids"], "<u2")
        assert len(ids) == 128 and row["cu_seqlens"][0] == 0
        for begin, end, doc, part in zip(row["cu_seqlens"], row["cu_seqlens"][1:], row["doc_ids"], row["parts"]):
            assert positions[begin:end].tolist() == list(range(end - begin))
            parts[doc].append((part, ids[begin:end].tolist()))
    for doc_id, text, *_ in odd_documents()[:9]:
        want = [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end_token]
        assert [t for _, ids in sorted(parts[doc_id]) for t in ids] == want


def test_best_fit_fills_rows():
    rows = packing.best_fit(np.array([6, 5, 5, 4, 3, 3, 2, 2]), 10)
    assert sorted(i for row in rows for i in row) == list(range(8)) and len(rows) == 3


def test_quality_accepts_prose_and_rejects_junk(spark):
    rows = [(i, prose(i, 120), "xx", True) for i in range(300)] + [(1000 + i, prose(i, 120).upper().replace(" ", "!! "), None, False) for i in range(20)]
    rows += [(2000 + i, prose(5000 + i, 120), "xx", False) for i in range(50)] + [(3000, None, None, None), (3001, "", "xx", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, known boolean")
    accepted = dict(map(tuple, quality.judge_documents(docs, F.col("known")).select("doc_id", "accepted").collect()))
    assert len(accepted) == len(rows) and not any(accepted[1000 + i] for i in range(20))
    assert all(v for k, v in accepted.items() if not 1000 <= k < 2000)


def test_a_small_language_is_judged_by_its_own_texts(spark):
    """Made-up languages: "xx" has most texts, "yy" consists of numbers, and nothing is known of "zz"."""

    def numbers(seed, n):
        rng = random.Random(seed)
        return " ".join(str(rng.randrange(10**5, 10**6)) for _ in range(n))

    rows = [(i, prose(i, 120), "xx", True) for i in range(400)]
    rows += [(1000 + i, numbers(i, 90 if i % 2 else 400), "yy", True) for i in range(24)]
    rows += [(2000 + i, numbers(100 + i, 90), "yy", False) for i in range(10)] + [(3000, numbers(200, 90), "zz", False)]
    rows += [(4000, "?!" * 300, "yy", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, known boolean")
    judged = quality.judge_documents(docs, F.col("known"), quantile=0.05, least_trusted=20)
    accepted = dict(map(tuple, judged.select("doc_id", "accepted").collect()))
    assert all(accepted[i] for i in (*range(2000, 2010), 3000)) and not accepted[4000]


def test_sketches_recover_what_differs(spark):
    lines = [prose(i, 6) for i in range(60)]
    rows = [(0, "\n".join(lines), "\n".join([*lines[:59], "new line"])), (1, None, ""), (2, lines[0], lines[1]), (3, "\n".join(lines), "\n".join(lines))]
    found = paragraph_sketch.compare_versions(spark.createDataFrame(rows, "id long, text string, later string"), "text", ["later"])
    found = {r["id"]: r for r in found.collect()}
    assert 0.9 < found[0]["later_likeness"] < 1 and found[0]["later_removed"] and found[0]["later_added"]
    assert [found[i]["later_likeness"] for i in (1, 2, 3)] == [1, 0, 1]
    assert found[3]["text_fingerprint"] == found[3]["later_fingerprint"] == found[0]["text_fingerprint"] != found[0]["later_fingerprint"]


def test_toxicity_on_held_out_texts(spark):
    """The marked word is made up and stands for an insult."""
    rows = []
    for i in range(400):
        words = prose(i, 60).split(" ")
        if i % 2:
            words[i % 60] = f"zorg{WORDS[i % 50]}"
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, toxic int")
    network = toxicity.train_on_sample(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, network).collect()}
    right = [(scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)]
    assert np.mean(right) > 0.9 and 0 <= scores[1000] <= 1


def test_nearest_vectors(spark):
    rng = random.Random(1)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(40)]) for i in range(300)]
    odd = [(300, None), (301, [None] * 40), (302, [float("nan")] * 40), (303, [1.0]), (None, [9.0] * 40), (7, rows[7][1])]
    found = vector_search.nearest_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 1, 5)
    want = []
    for query in range(1, 300, 50):
        scores = sorted((-float(np.dot(rows[query][1], v)), i) for i, v in [*rows, rows[7]] if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_empty_tables(spark, empty):
    path = os.environ["TOKENIZER_DIR"]
    results = [
        substring_dedup.remove_repeated_passages(empty),
        near_dedup.near_duplicate_groups(empty),
        sharding.deal_to_shards(empty, 8),
        mixing.interleave(empty, *mixing.smoothed_weights(empty)),
        piece_sampling.encode_texts(empty, os.path.join(path, piece_sampling.MODEL_FILE)),
        packing.pack_documents(empty, os.path.join(path, packing.RANK_FILE)),
        quality.judge_documents(empty, F.lit(True), language_column="source"),
        paragraph_sketch.compare_versions(empty, "text", ["source"]),
        vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True), 5),
    ]
    assert [r.count() for r in results] == [0] * len(results)
