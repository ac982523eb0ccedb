"""Find words that differ by one character, and group spelling variants under their commonest form.

An index of variable-length grams finds the near words without comparing all:

1. Grams of two to ``LONGEST_GRAM`` characters are counted over the distinct words.
   The dictionary of grams to extend is pruned to the frequent ones.
2. A word gives one gram for each place: the shortest that isn't frequent, or the
   longest allowed. What a gram is depends on its own characters alone, so editing
   one character affects only the grams that cover it.
3. The bound of affected grams is one for grams that share no character. So of two
   such grams one is also in every near word, at the same place or one further. Each
   word merges the lists of its two rarest, at those places and lengths.
4. Words found this way are compared character by character, unless a mask of
   which characters occur an odd number of times rules them out.

The frequency limit follows the number of words, so that at most
``MOST_FREQUENT`` grams of each length are frequent and fit into every task.

Defined results: words occur as often as there are rows with them; null and empty
ones and those below the least length or count are left out. Of near words with
equal counts the first in code-point order is the form.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.session import materialize

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
LONGEST_GRAM = 5
MOST_FREQUENT = 100_000
_FREQUENT = 300
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_EDGE = "\n"


def words_of(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, and ``word``: a row for each run of Latin letters, A-Z in lower case."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_column, "word")]
    run = F.explode(F.regexp_extract_all(F.col(f"`{text_column}`"), F.lit(LETTER_RUN), F.lit(0))).alias("word")
    plain = F.octet_length("word") == F.char_length("word")
    return docs.select(*others, run).withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER)))


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """How many times each frequent gram occurs in the distinct ``words``."""
    size = F.char_length("edged")
    places = F.sequence(F.lit(1), size - 1)
    grams = F.transform(places, lambda at: F.transform(F.sequence(F.lit(2), F.least(F.lit(longest), size - at + 1)), lambda n: F.substring("edged", at, n)))
    edged = words.select(F.concat(F.lit(_EDGE), "word", F.lit(_EDGE)).alias("edged"))
    total = edged.agg(F.sum(size)).first()[0] or 0
    counted = edged.select(F.explode(F.flatten(grams)).alias("gram")).groupBy("gram").count()
    table = counted.where(F.col("count") > max(_FREQUENT, total // MOST_FREQUENT)).toArrow()
    return dict(zip(table["gram"].to_pylist(), table["count"].to_pylist(), strict=True))


def variable_grams(word: str, frequent: dict[str, int], longest: int) -> tuple[list[str], tuple[int, int]]:
    """The word's gram at each place, and the places of the two rarest that share no character."""
    edged = f"{_EDGE}{word}{_EDGE}"
    grams, counts = [], []
    # The rarest gram that ends at or before each place.
    ended = [(float("inf"), 0)] * (len(edged) + 1)
    best, pair = float("inf"), (0, 0)
    for start in range(len(edged) - 1):
        stop = start + 2
        while stop < len(edged) and stop - start < longest and edged[start:stop] in frequent:
            stop += 1
        grams.append(edged[start:stop])
        counts.append(frequent.get(grams[-1], 0))
        if start:
            ended[start] = min(ended[start], ended[start - 1])
        ended[stop] = min(ended[stop], (counts[-1], start))
        if ended[start][0] + counts[-1] < best:
            best, pair = ended[start][0] + counts[-1], (ended[start][1], start)
    return grams, pair


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Pairs of distinct ``words`` (``word``, ``n``) with one character inserted, deleted or replaced.

    Each pair comes once: ``word``, ``n``, ``near`` and ``near_n``.
    """
    # A gram that covers a whole word would leave none unchanged.
    longest = min(LONGEST_GRAM, least_length)
    if least_length < 3:
        raise ValueError("words of fewer than three characters have no grams to tell them by")
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            grams, probes, sizes, masks = [], [], [], []
            for word in batch.column("word").to_pylist():
                own, pair = variable_grams(word, frequent, longest)
                chosen = np.zeros(len(own), bool)
                chosen[list(pair)] = True
                grams += own
                probes.append(chosen)
                sizes.append(len(own))
                mask = 0
                for character in word:
                    mask ^= 1 << (ord(character) & 63)
                masks.append(mask)
            row = np.repeat(np.arange(len(sizes)), sizes)
            places = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            taken = batch.take(pa.array(row))
            mask = pa.array(np.array(masks, np.uint64).view(np.int64)[row])
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, mask, pa.array(grams, pa.string()), pa.array(places.astype(np.int32)), pa.array(np.concatenate(probes))],
                ["word", "n", "mask", "gram", "place", "probe"],
            )

    listed = materialize(words.select("word", "n").mapInArrow(index, "word string, n long, mask long, gram string, place int, probe boolean"), "word-grams")
    size = F.char_length("word")
    at = F.xxhash64("gram", "place", size)
    # Lists are probed for words of the same length and for those one longer, where the gram may stand one further.
    wanted = F.array(at, F.xxhash64("gram", "place", size + 1), F.xxhash64("gram", F.col("place") + 1, size + 1))
    probes = listed.where("probe").select("word", "n", "mask", F.explode(wanted).alias("key"))
    lists = listed.select(at.alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("mask").alias("near_mask"))
    # One edit changes how often one character occurs, or two.
    alike = F.bit_count(F.col("mask").bitwiseXOR(F.col("near_mask"))) <= 2
    longer = F.char_length("near") > F.char_length("word")
    found = probes.join(lists, "key").where(alike & (longer | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    return found.select("word", "n", "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last of the forms that each ``word`` leads to, by joining ever longer steps."""
    steps = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, word_column: str = "word", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word with its likely correct form, from a table with one row for each time a word occurs.

    ``form`` is the commonest near word if it occurs at least twice as often
    (``form_n`` times against ``n``), else null; ``root`` is the last word that
    forms lead to, ``n_near`` the number of near words.
    """
    word = F.col(f"`{word_column}`").cast("string").alias("word")
    counted = words.select(word).where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted.where(F.col("n") >= least_count), "word-counts")
    pairs = materialize(near_words(counted, least_length), "near-words")
    both = pairs.union(pairs.select(F.col("near"), F.col("near_n"), F.col("word"), F.col("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = F.col("best.form_n") >= 2 * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, F.col("best.form_n")).alias("form_n")), "word-forms")
    roots = _roots(near.where("form is not null"))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
