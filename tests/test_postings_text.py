"""Text postings export, import and the legacy line rules."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import AnalysisException

from termgrove.plans import catalog
from termgrove.sources.postings_text import parse_posting_lines, read_postings, write_hits, read_hits, write_postings


def test_round_trip_keeps_odd_terms_and_ids(spark, tmp_path):
    rows = [
        ("#", "my file.txt", 1.5),
        (".###", "k=v.txt", 0.1),
        ("#####", "UP.txt", 1e-05),
        ("a\tb", "x", 2.0 / 3.0),
        ("- -", "x", 123456789.123),
    ]
    df = spark.createDataFrame(rows, "term string, doc_id string, tfidf double")
    out = str(tmp_path / "export")
    write_postings(df, out, "tfidf")
    back = sorted((r.term, r.doc_id, r.weight) for r in read_postings(spark, out).collect())
    assert back == sorted(rows)
    with open(sorted((tmp_path / "export").glob("part-*"))[0], encoding="utf-8") as fh:
        keys = [line.split("\t")[0] for line in fh.read().splitlines()]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_export_refuses_existing_path_and_bad_ids(spark, tmp_path):
    df = spark.createDataFrame([("a", "d", 1.0)], "term string, doc_id string, tfidf double")
    out = str(tmp_path / "e")
    write_postings(df, out, "tfidf")
    with pytest.raises(AnalysisException):
        write_postings(df, out, "tfidf")
    for bad in ["", "#x", "a#####b", "a\nb"]:
        bad_df = spark.createDataFrame([("a", bad, 1.0)], "term string, doc_id string, tfidf double")
        with pytest.raises(ValueError):
            write_postings(bad_df, str(tmp_path / f"bad{len(bad)}"), "tfidf")


def test_hits_round_trip(spark, tmp_path):
    hits = spark.createDataFrame([("b", 0.5), ("a", 1.25)], "doc_id string, score double")
    out = str(tmp_path / "hits")
    write_hits(hits, out)
    assert [(r.doc_id, r.score) for r in read_hits(spark, out).collect()] == [("a", 1.25), ("b", 0.5)]


# Made-up export lines, including deliberately corrupted ones.
LEGACY = [
    ("t#####doc.txt\t1.5", ("t", "doc.txt", 1.5)),
    ("a##b#######d\t2", ("a##b##", "d", 2.0)),
    ("x#####d\t-1.5e3\r", ("x", "d", -1500.0)),
    ("x#####d\tNaN", None),
    ("x#####d\t", None),
    ("x#####d\t1,25", None),
    ("x####d\t1.0", None),
    ("no tab here", None),
    ("", None),
    ("#####d\t1.0", None),
    ("x#####\t1.0", None),
    ("x#####d\textra\t1.0", None),
    ("x#####d\t1e999", None),
    ("x#####d\t.5", None),
    ("x#####d\t1.5\r\r", None),
    ("x#####d\t1.5\x85", None),
    ("x#####d\t1.5\u2028", None),
]


def test_legacy_line_rules(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LEGACY)], "byte_offset long, line string")
    got = {r.byte_offset: r for r in parse_posting_lines(df).collect()}
    for i, (line, expected) in enumerate(LEGACY):
        row = got[i]
        if expected is None:
            assert row.valid is False and row.term is None and row.weight is None, repr(line)
        else:
            assert row.valid is True and (row.term, row.doc_id, row.weight) == expected, repr(line)


def test_import_writes_postings_and_quarantine(spark, odd_tables, monkeypatch, tmp_path):
    monkeypatch.setattr(catalog, "fresh_work_path", lambda spark, label: str(tmp_path / label))
    rows = catalog.legacy_index_import(spark, odd_tables).collect()
    postings, quarantine = (spark.read.parquet(str(tmp_path / "import" / name)) for name in ("postings", "quarantine"))
    assert len(rows) == spark.read.parquet(f"{odd_tables}/index_export.parquet").count()
    assert postings.count() == sum(r.valid for r in rows) > 0
    assert quarantine.where("reason IS NOT NULL").count() == sum(not r.valid for r in rows) > 0
