"""Language identification on made-up words, against a plain search for the best labels."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobuy.llm import language_id as lid

ENDINGS = {"north": ("ka", "sto", "vim", "dur"), "south": ("lé", "nia", "ròu", "fea"), "east": ("да", "не", "мор", "ску")}


def made_up_text(language, seed, words):
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(ENDINGS[language], k=rng.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(name, made_up_text(name, i, 40)) for name in ENDINGS for i in range(30)] + [(None, "kasto"), ("north", None), ("north", "12 !")]
    return lid.learn_languages(spark.createDataFrame(rows, "lang string, text string").repartition(3))


def test_new_texts_and_spans_of_mixed_ones(spark, model):
    assert model.names == ["east", "north", "south"]
    texts = {f"{name}{i}": made_up_text(name, i, 25) for name in ENDINGS for i in range(100, 110)}
    mixed = f"«{made_up_text('north', 7, 12)}», {made_up_text('south', 8, 30)}. {made_up_text('east', 9, 9)}"
    odd = {"none": None, "empty": "", "numbers": "12 + 3 = 15", "mixed": mixed, "long": made_up_text("north", 3, 5000), "run": "sto" * 3000, "mark": "́ 1"}
    rows = [(k, t, "extra", 0.0) for k, t in (texts | odd).items()] + [("mixed", mixed, None, None)]
    got = lid.identify_languages(spark.createDataFrame(rows, "id string, text string, lang_pred string, score double").repartition(4), model).collect()
    by_id = {r["id"]: r for r in got}
    assert len(got) == len(rows) and "text" not in by_id["none"].asDict()
    for name, text in texts.items():
        r = by_id[name]
        assert name.startswith(r["lang_pred"]) and r["score"] == 1 and [(s["start"], s["stop"]) for s in r["spans"]] == [(0, len(text))]
    for name in ("none", "empty", "numbers", "mark"):
        assert (by_id[name]["lang_pred"], by_id[name]["score"], by_id[name]["spans"]) == ("und", 0, [])
    assert by_id["long"]["lang_pred"] == by_id["run"]["lang_pred"] == "north"
    assert [(s["lang"], mixed[s["start"] : s["stop"]]) for s in by_id["mixed"]["spans"]] == [
        ("north", made_up_text("north", 7, 12)), ("south", made_up_text("south", 8, 30)), ("east", made_up_text("east", 9, 9))
    ]
    assert by_id["mixed"]["lang_pred"] == "south" and 0 < by_id["mixed"]["score"] < 1


def test_labels_are_the_best_of_all():
    rng = np.random.default_rng(3)
    scores = rng.normal(size=(20, 3)).astype(np.float32) * 2
    before = np.array([0, 4, 4, 9, 10])
    which = rng.integers(0, 20, 10)
    labels = lid.label_words(scores, which, before, 1.5)
    for a, b in itertools.pairwise(before):
        def value(way):
            return sum(scores[which[a + i], x] for i, x in enumerate(way)) - 1.5 * sum(x != y for x, y in itertools.pairwise(way))

        assert value(labels[a:b]) >= max(map(value, itertools.product(range(3), repeat=b - a))) - 1e-4


def test_nothing_learned_and_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    nothing = lid.learn_languages(empty)
    assert nothing.names == []
    assert lid.identify_languages(empty, nothing).count() == 0
    row = lid.identify_languages(empty.sparkSession.range(1).select(F.lit("some words").alias("text")), nothing).first()
    assert (row["lang_pred"], row["score"]) == ("und", 0)
