"""Customer ratings, lists and model settings from made-up dumps with reviews."""

import re

import pytest
from pyspark.sql import functions as F

from cobuy.operators import records, reviews
from cobuy.plans import review_jobs

RECORD = "Id: {}\n  ASIN: {}\n  title: T{}\n  group: Book\n  reviews: total: 3\n"


def land(folder, texts):
    for file_id, text in texts.items():
        (folder / f"file_id={file_id}").mkdir(parents=True)
        (folder / f"file_id={file_id}" / "dump.txt").write_bytes(text.encode())
    return str(folder)


def manifest(spark, days):
    files = spark.createDataFrame(list(days.items()), "file_id long, day int")
    return files.select("file_id", F.timestamp_seconds(F.col("day") * 86400).alias("snapshot_at"))


def test_last_valid_review_counts(spark, tmp_path):
    first = RECORD.format(1, "A", 1) + (
        "    2004-1-9  customer: ann  rating: 3  votes: 1\n"
        "    2004-1-9\tcustomer:\tbob\trating:\t4\r\n"
        "    2004-1-10  customer: ann  rating: 5\n"
        "    2004-1-10  customer: ann  rating: 0\n"
        "    2004-1-10  customer: eve  rating: 55\n"
        "    2004-1-10  customer: eve  rating:\n"
        "    x2004-1-10  customer: eve  rating: 2\n"
        "    2004-1-10  customer: Ann  rating: 1 x y\n"
        "Id: 2\n  title: no key\n    2004-1-9  customer: eve  rating: 3\n"
        "Id: 3\n  ASIN: a\n    2004-1-9  customer: ann  rating: 2\n"
    )
    newer = RECORD.format(1, "A", 1) + "    2003-1-9  customer: bob  rating: 2\n"
    landing = land(tmp_path, {7: first, 3: newer, 9: newer.replace("rating: 2", "rating: 1")})
    got = review_jobs.review_ratings(spark, landing, manifest(spark, {7: 2, 3: 3, 9: 1})).collect()
    assert sorted(map(tuple, got)) == [("Ann", "A", 1.0), ("ann", "A", 5.0), ("ann", "a", 2.0), ("bob", "A", 2.0)]


def test_ratings_of_the_test_dumps(spark, odd):
    """Against a plain pass over the texts."""
    dumps = sorted(spark.read.parquet(f"{odd}/dump_text.parquet").collect(), key=lambda r: (r["snapshot_at"], r["file_id"]))
    review, want, rows = re.compile(r"\d+-\d+-\d+\s+customer:\s+(\S+)\s+rating:\s+([1-5])(\s.*)?", re.S), {}, []
    for dump in dumps:
        lines = re.split(r"\r\n|\r|\n", dump["content"].removeprefix("﻿"))
        rows += [(dump["file_id"], i, line) for i, line in enumerate(lines, 1)]
        found, key = [], None
        for line in [*(x.strip() for x in lines), "Id:"]:
            if line.startswith("Id:"):
                if key:
                    want.update({(customer, key): rating for customer, rating in found})
                found, key = [], None
            elif line.startswith("ASIN:") and line[5:].split():
                key = line[5:].split()[0]
            elif match := review.fullmatch(line):
                found.append((match[1], float(match[2])))
    lines = spark.createDataFrame(rows, "file_id long, line_no int, value string")
    keyed = records.keyed_products(records.record_fields(lines))
    got = reviews.review_ratings(lines, keyed, spark.read.parquet(f"{odd}/dump_text.parquet").drop("content")).collect()
    assert len(want) > 100 and {(r["customer"], r["asin"]): r["rating"] for r in got} == want and len(got) == len(want)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Two kinds of customers, who like either the first or the last half of the products."""
    text = ""
    for p in range(12):
        text += RECORD.format(p, f"P{p:02}", p)
        text += "".join(f"    2004-1-9  customer: c{c:02}  rating: {5 if (c % 2 == 0) == (p < 6) else 1}\n" for c in range(30) if (c * 7 + p * 3) % 5)
    return land(tmp_path_factory.mktemp("shop"), {1: text})


def test_every_customer_gets_a_full_list(spark, shop, tmp_path):
    files = manifest(spark, {1: 1})
    got = review_jobs.recommend_to_customers(spark, shop, files, str(tmp_path / "lists"), k=4).collect()
    lists = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        lists.setdefault(r["customer"], []).append(r)
        assert r["title"] == f"T{int(r['asin'][1:])}" and r["product_group"] == "Book"
    assert len(lists) == 30
    for customer, rows in lists.items():
        scores = [r["predicted_rating"] for r in rows]
        assert [r["rank"] for r in rows] == [1, 2, 3, 4] and len({r["asin"] for r in rows}) == 4 and scores == sorted(scores, reverse=True)
        assert all((int(customer[1:]) % 2 == 0) == (r["asin"] < "P06") for r in rows)
    assert spark.read.parquet(str(tmp_path / "lists")).count() == 120


def test_settings_are_compared_on_held_out_ratings(spark, shop):
    rows = review_jobs.tune_rating_model(spark, shop, manifest(spark, {1: 1}), ranks=(2, 3), reg_params=(0.05, 1.0)).collect()
    assert [(r["rank"], r["reg_param"]) for r in rows] == [(2, 0.05), (2, 1.0), (3, 0.05), (3, 1.0)]
    (best,) = (r for r in rows if r["best"])
    assert best["rmse"] == min(r["rmse"] for r in rows) < 1 < best["constant_rmse"] and len({(r["n_scored"], r["constant_rmse"]) for r in rows}) == 1


def test_nothing_to_score_and_no_reviews(spark, tmp_path):
    files = manifest(spark, {1: 1})
    landing = land(tmp_path / "one", {1: RECORD.format(1, "A", 1) + "  2004-1-9  customer: ann  rating: 3\n"})
    rows = review_jobs.tune_rating_model(spark, landing, files, ranks=(2,), reg_params=(0.1,)).collect()
    assert [tuple(r) for r in rows] == [(2, 0.1, 0, None, None, False)]
    with pytest.raises(ValueError, match="no review"):
        review_jobs.recommend_to_customers(spark, land(tmp_path / "none", {1: RECORD.format(1, "A", 1)}), files)
    with pytest.raises(FileNotFoundError):
        review_jobs.review_ratings(spark, str(tmp_path / "missing"), files)
