"""Spelling variants against a comparison of all pairs, on made-up words."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from cobuy.llm import spelling_variants as variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def all_pairs(words, least_length=5, least_count=3):
    counts = {w: n for w, n in collections.Counter(words).items() if w and len(w) >= least_length and n >= least_count}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_words():
    rng = random.Random(11)
    common = ["".join(rng.choices(("an", "on", "ti", "é", "sou", "x"), k=rng.randint(2, 6))) for _ in range(120)]
    words = []
    for word in common:
        for _ in range(3):
            at = rng.randrange(len(word))
            words += [word] * rng.choice((1, 3, 9, 40)) + [word[:at] + word[at + 1 :]] * 3 + [word[:at] + rng.choice("aé😀") + word[at:]] * rng.choice((3, 5))
    return words + ["banana"] * 3 + ["bananana"] * 3 + ["banan"] * 6 + [None, "", "aaaaa", "aaaaaa"] * 4 + ["a" * 5000] * 3 + ["a" * 5001] * 6


@pytest.mark.parametrize("frequent", [0, 300])
def test_equal_to_comparing_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(variants, "_FREQUENT", frequent)
    words = made_up_words()
    rows = spark.createDataFrame([(w, 1) for w in words], "token string, n int").repartition(5)
    got = variants.spelling_variants(rows, "token").collect()
    assert len(got) == len({r["word"] for r in got}) and {tuple(r) for r in got} == all_pairs(words)


def test_words_of_texts_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "Été d'UN 3x\nÀ-b", "w"), (2, None, "w"), (3, "", None)], "doc_id int, text string, word string")
    assert sorted(map(tuple, variants.words_of(docs).collect())) == sorted((1, w) for w in ("Été", "d", "un", "x", "À", "b"))
    assert variants.spelling_variants(variants.words_of(docs.where(F.lit(False)))).count() == 0
