"""Record framing and field extraction on a hand-written dump, at any split."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cobuy.operators import catalog as cat
from cobuy.operators import graph, records

# A small made-up catalog dump exercising the parsing rules.
DUMP = """# synthetic catalog dump
Total items: 8

Id:   0
ASIN: 0000000001
  discontinued product

Id:   1
ASIN: 0000000002
  title: Tides, "Moons": A Primer
  group: Book
  salesrank: 12
  similar: 3  B00000000A  0000000001  Z999999999

Id:   2
ASIN: B00000000A
  title: Étude similar: 1 X
  group: Music
  similar: 1  0000000002  0000000002  B00000000A

Id:   3
ASIN: B00000000B
  title: Lonely
  group: DVD
  similar: 0

Id:   4
  title: No key
  similar: 1  0000000002

Id:   5
ASIN: B00000000C  trailing
  title: First
  title:
  group: Video
  similar: 1  B00000000A
  similar: 1  0000000002
  similar: 0

  Id:   6
ASIN: B00000000D
  title: Old name
  group: Book
  similar: 1  0000000002

Id:   7
ASIN: B00000000D
ASIN:
  title: New name
  similar: 1  B00000000C"""


def _tables(spark, line_end="", file_id=1):
    rows = [(file_id, i + 1, text + line_end) for i, text in enumerate(DUMP.split("\n"))]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, value string")
    files = spark.createDataFrame(
        [(file_id, "dump.txt", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2))],
        "file_id long, path string, snapshot_at timestamp, delivered_at timestamp",
    )
    return files, lines


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_fixture_catalog_links_and_ids(spark):
    files, lines = _tables(spark)
    fields = records.record_fields(lines)
    assert fields.count() == 9
    keyed = records.keyed_products(fields)
    assert keyed.count() == 7
    catalog = cat.build_catalog(records.fill_missing(keyed), files)
    assert _as_set(catalog) == [
        ("0000000001", "N/A", "N/A"),
        ("0000000002", 'Tides, "Moons": A Primer', "Book"),
        ("B00000000A", "Étude similar: 1 X", "Music"),
        ("B00000000B", "Lonely", "DVD"),
        ("B00000000C", "N/A", "Video"),
        ("B00000000D", "New name", "N/A"),
    ]
    links = graph.explode_links(keyed)
    assert links.count() == 9
    ids = dict(graph.assign_ids(graph.link_vertices(links)).collect())
    assert ids == {"0000000001": 0, "0000000002": 1, "B00000000A": 2, "B00000000C": 3,
                   "B00000000D": 4, "Z999999999": 5}
    encoded = sorted(tuple(r) for r in graph.encode_links(links, graph.assign_ids(graph.link_vertices(links))).collect())
    assert encoded == sorted([(1, 2), (1, 0), (1, 5), (2, 1), (2, 1), (2, 2), (3, 1), (4, 1), (4, 3)])


def test_similar_and_key_rules(spark):
    _, lines = _tables(spark)
    fields = {r["line_no"]: r for r in records.record_fields(lines).collect()}
    assert fields[1]["asin"] is None and not fields[1]["opened"]
    assert fields[31]["asin"] == "B00000000C"
    assert fields[31]["title"] == ""
    assert fields[31]["targets"] == ["0000000002"] and fields[31]["declared"] == 1
    assert fields[15]["targets"] == ["0000000002", "0000000002", "B00000000A"]
    assert fields[15]["declared"] == 1
    assert fields[21]["targets"] == [] and fields[21]["declared"] is None
    assert fields[27]["asin"] is None and fields[27]["opened"]
    assert fields[46]["asin"] == "B00000000D" and fields[46]["title"] == "New name"
    assert fields[40]["title"] == "Old name" and fields[40]["opened"]


@pytest.mark.parametrize("bucket_lines", [1, 2, 3, 7, 16])
def test_framing_does_not_depend_on_buckets(spark, bucket_lines):
    _, lines = _tables(spark)
    base = _as_set(records.frame_records(lines).select("file_id", "line_no", "n_lines", F.col("lines").cast("string")))
    cut = records.frame_records(lines, bucket_lines)
    assert _as_set(cut.select("file_id", "line_no", "n_lines", F.col("lines").cast("string"))) == base
    assert _as_set(records.record_fields(lines, bucket_lines).select(
        "file_id", "line_no", "asin", "title", "product_group", "declared", F.col("targets").cast("string"))) == \
        _as_set(records.record_fields(lines).select(
            "file_id", "line_no", "asin", "title", "product_group", "declared", F.col("targets").cast("string")))


def test_crlf_lines_parse_like_lf(spark):
    _, lf = _tables(spark)
    _, crlf = _tables(spark, "\r")
    cols = ["file_id", "line_no", "asin", "title", "product_group", "declared", F.col("targets").cast("string")]
    assert _as_set(records.record_fields(lf).select(*cols)) == _as_set(records.record_fields(crlf).select(*cols))


def test_file_without_header_and_without_marker(spark):
    rows = [(1, 1, "Id: 1"), (1, 2, "ASIN: K1"), (2, 5, "ASIN: K2"), (2, 6, "similar: 1 K1")]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, value string")
    got = _as_set(records.record_fields(lines).select("file_id", "line_no", "opened", "asin"))
    assert got == [(1, 1, True, "K1"), (2, 5, False, "K2")]


def test_missing_input_path_fails_clearly(spark, tmp_path):
    from cobuy.sources.tables import read_dump_lines

    with pytest.raises(FileNotFoundError):
        read_dump_lines(spark, str(tmp_path / "absent"))


def test_history_merge_handles_late_files_and_is_idempotent(spark, tmp_path):
    from cobuy.operators.history import HistoryTable

    # Made-up snapshots of two keys; file 3 is delivered last but holds the middle snapshot.
    def dump(file_id, title_k1, title_k2):
        rows = [(file_id, 1, "Id: 1"), (file_id, 2, "ASIN: K1"), (file_id, 3, f"title: {title_k1}"),
                (file_id, 4, "Id: 2"), (file_id, 5, "ASIN: K2"), (file_id, 6, f"title: {title_k2}")]
        return spark.createDataFrame(rows, "file_id long, line_no int, value string")

    snaps = {1: dt.datetime(2026, 1, 1), 2: dt.datetime(2026, 3, 1), 3: dt.datetime(2026, 2, 1)}
    files = spark.createDataFrame([(f, f"f{f}", s, s) for f, s in snaps.items()],
                                  "file_id long, path string, snapshot_at timestamp, delivered_at timestamp")
    contents = {1: ("A", "X"), 2: ("A", "Y"), 3: ("B", "X")}
    table = HistoryTable(spark, str(tmp_path / "history"))
    for merge_id, f in enumerate([1, 2, 3, 3]):
        lines = dump(f, *contents[f])
        filled = records.fill_missing(records.keyed_products(records.record_fields(lines)))
        table.merge(filled, files.where(files.file_id == f), merge_id)
    got = sorted((r["asin"], r["file_id"], r["title"], r["is_current"]) for r in table.read().collect())
    # K1: A (f1), B (f3, Feb), A (f2, Mar); K2: X (f1), Y (f2) - f3 repeats X.
    assert got == [("K1", 1, "A", False), ("K1", 2, "A", True), ("K1", 3, "B", False),
                   ("K2", 1, "X", False), ("K2", 2, "Y", True)]
