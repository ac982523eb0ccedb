"""Texts without blanks, languages with few examples, and fingerprints compared without their texts."""

import collections
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cobuy.llm import arrays, paragraph_sketch, piece_sampling, quality, toxicity


@pytest.fixture(scope="module")
def pieces():
    return piece_sampling.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL_FILE))


def sample(text, pieces, keys):
    data = np.frombuffer((text * len(keys)).encode(), np.uint8)
    size = len(text.encode())
    ids, counts = piece_sampling.sample_pieces(data, np.arange(len(keys) + 1) * size, arrays.mix(np.array(keys, np.uint64)), pieces, 1.0)
    return np.split(ids, np.cumsum(counts)[:-1])


def test_pieces_cross_every_place_of_a_long_run(pieces):
    text = "internationalisation" * 30
    crossed = set()
    for ids in sample(text, pieces, range(40)):
        ends = np.cumsum(pieces.sizes[ids]) - 1  # less the blank in front
        assert ends[-1] == len(text)
        crossed |= {place for place in (256, 512) if place not in ends}
    assert crossed == {256, 512}


def test_samples_follow_the_weights_of_all_ways(pieces, monkeypatch):
    raw = {bytes(pieces.data[s : s + n]): i for i, (s, n) in enumerate(zip(pieces.starts, pieces.sizes, strict=True)) if n and i not in set(pieces.byte_ids)}
    text, ways = b" other", {}
    for cuts in itertools.product((0, 1), repeat=len(text) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(text)]
        parts = [text[a:b] for a, b in itertools.pairwise([0, *ends])]
        options = [[raw[p]] * (p in raw) + [int(pieces.byte_ids[p[0]])] * (len(p) == 1) if p in raw or len(p) == 1 else [] for p in parts]
        for way in itertools.product(*options):
            ways[way] = math.exp(sum(pieces.weights[i] for i in way))
    total = sum(ways.values())
    for longest in (256, 1):
        monkeypatch.setattr(piece_sampling, "_LONGEST_SUM", longest)
        seen = collections.Counter(tuple(map(int, ids)) for ids in sample("other", pieces, range(20_000)))
        assert set(seen) <= set(ways)
        assert all(abs(seen[way] / 20_000 - weight / total) < 0.015 for way, weight in ways.items())


def test_junk_is_rejected_in_a_language_with_few_trusted_texts(spark):
    """All texts are made up; junk has random letters."""
    rng = random.Random(2)
    syllables = {"big": ("ka", "lo", "mi", "ren", "sta"), "small": ("zu", "vy", "ček", "ňo", "hra")}

    def text(kind):
        return " ".join("".join(rng.choices(syllables[kind], k=3)) for _ in range(150))

    def junk():
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz#$%", k=6)) for _ in range(150))

    rows = [("big", text("big"), True, "good") for _ in range(300)] + [("small", text("small"), i < 40, "good") for i in range(100)]
    rows += [(kind, junk(), False, "junk") for kind in ("big", "small", "none") for _ in range(10)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "lang string, text string, trusted boolean, kind string").repartition(4), F.col("trusted"))
    counts = {(r["lang"], r["kind"], r["accepted"]): r["count"] for r in judged.groupBy("lang", "kind", "accepted").count().collect()}
    assert counts == {("big", "good", True): 300, ("small", "good", True): 100, ("big", "junk", False): 10, ("small", "junk", False): 10, ("none", "junk", True): 10}


def test_likeness_follows_from_the_fingerprints_alone(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=n)) for n in (0, 1, 5, 30, 200, 900, 5000, 5000)] + ["one two " * 3000, " \n"]
    rows = [(i, t, t[: len(t) * 3 // 4] + texts[i - 1][: len(t) // 4], texts[i - 1]) for i, t in enumerate(texts)]
    found = paragraph_sketch.compare_versions(spark.createDataFrame(rows, "id int, text string, edited string, other string"), "text", ["edited", "other"])

    def parts(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return set(paragraph_sketch.part_digests(data, np.array([0, len(data)]))[0].tolist())

    for r in found.collect():
        for name, version in zip(("edited", "other"), rows[r["id"]][2:], strict=True):
            mine, other = parts(rows[r["id"]][1]), parts(version)
            want = len(mine & other) / len(mine | other) if mine | other else 1.0
            likeness, removed, added = paragraph_sketch.compare_fingerprints(r["text_fingerprint"], r[f"{name}_fingerprint"])
            assert likeness == pytest.approx(want) == r[f"{name}_likeness"]
            assert set(removed) == mine - other and set(added) == other - mine


def test_no_documents_give_no_scores(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity.toxicity_report(spark, str(tmp_path)).collect() == []


def test_whole_pipeline(spark, tiny):
    out = corpus_pipeline.run(spark, tiny)
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    rows = out.collect()
    assert 100 < len(rows) <= docs.count() and len({r["doc_id"] for r in rows}) == len({(r["slot"], r["place"]) for r in rows}) == len(rows)
    assert all(r["piece_ids"] for r in rows) and out.columns == [*docs.columns, "slot", "place", "piece_ids"]
