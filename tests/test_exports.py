"""CSV dialect round trip and report rules on hand-made export rows."""

import datetime as dt

from cobuy.operators import reports

SCHEMA = ("run_id long, exported_at timestamp, user_id int, item_id int, asin string, title string, "
          "product_group string, predicted_rating double")
T0 = dt.datetime(2026, 2, 1)
# Made-up export rows with the awkward cases of the CSV dialect.
ROWS = [
    (1, T0, 1, 10, "0000000010", "Atlas", "Book", 0.9),
    (1, T0, 1, 11, "B000000011", "Atlas", "DVD", 0.8),
    (1, T0, 1, 12, "B000000012", "N/A", "N/A", 0.7),
    (1, T0, 2, 10, "0000000010", "Atlas", "Book", 0.95),
    (1, T0, 2, 12, "B000000012", "N/A", "N/A", 0.85),
    (1, T0, 2, 13, "000000013X", 'Bell, "Book"', "N/A", 0.6),
    (1, T0, 3, 12, "B000000012", "N/A", "N/A", 0.75),
    (1, T0, 3, 12, "B000000012", "N/A", "N/A", 0.25),
    (2, T0, 5, 6, "0123456789", "Étude\nin two lines", None, None),
    (2, T0, 5, 7, "B0AAAAAAAA", " padded ", "None", 0.9418471455574036),
]


def test_report_resolves_latest_first_appearing_group(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).where("run_id = 1")
    top = reports.top_titles(df)
    report = reports.top_products_report(top, reports.resolve_title_group(reports.top_title_groups(df, top)))
    got = [tuple(r) for r in report.orderBy("rank").collect()]
    assert got == [(1, 1, "Atlas", "DVD", 3, "Atlas (DVD)"), (1, 2, 'Bell, "Book"', "N/A", 1, 'Bell, "Book" (N/A)')]


def test_first_positions_are_counted_across_ranges_of_users(spark, monkeypatch):
    monkeypatch.setattr(reports, "RANGE_USERS", 3)
    groups = ["Book", "DVD", None, "N/A", "Toy"]
    scores = [0.5, None, float("nan"), 0.9, 0.5]
    rows = [(run, T0, u, i, f"K{i}", f"T{i % 3}", groups[(u + i) // 4 % 5], scores[(u * i) % 5])
            for run in (1, 2) for u in range(20 * run) for i in range(7)]
    rows += rows[::9]  # repeated rows

    def order(r):
        score = r[7]
        descending = (2, 0) if score is None else (0, 0) if score != score else (1, -score)
        return (r[2], descending, r[3], r[6] is None, r[6] or "")

    want = {}
    for run in (1, 2):
        for place, r in enumerate(sorted((r for r in rows if r[0] == run), key=order), 1):
            want.setdefault((run, r[5], r[6] or "N/A"), place)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = reports.top_title_groups(df, reports.top_titles(df))
    assert {(r["run_id"], r["title"], r["product_group"]): r["first_seen"] for r in found.collect()} == want


def test_sample_is_exact_and_matrix_averages_repeats(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert reports.sample_rows(df, 1000).count() == len(ROWS)
    assert reports.sample_rows(df, 3).groupBy("run_id").count().orderBy("run_id").collect()[0]["count"] == 3
    cells = {(r["user_id"], r["item_id"]): r["score"] for r in reports.score_matrix(df).collect()}
    assert cells[(3, 12)] == 0.5
    assert cells[(5, 6)] == 0.0
