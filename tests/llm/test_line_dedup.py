"""Line deduplication against a plain rule-by-rule version."""

import hashlib
from collections import defaultdict

import pytest

from termgrove.llm.line_dedup import documents_line_dedup, drop_repeated_lines, line_dedup_report

BLANKS = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key := key_of(x)) < 20 or len(holders[key]) < 3 or doc_id == max(holders[key])]
        yield doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


LONG = "a line that is long enough to count"
ROWS = [
    (1, LONG),
    (2, f"x\n  {LONG.upper()}\r\ny\n{LONG}"),
    (3, f"{LONG}\n{LONG}\n"),
    (4, None),
    (5, ""),
    (6, "\n".join(["held by two documents only", "short", "é" * 20] * 70)),
    (7, "held by two documents only\nshort\n" + "é" * 20),
    (8, "short\n" + "é" * 20 + "\nÉ" + "é" * 19),
    (9, "nineteen characters\nnineteen characters"),
    (10, "nineteen characters"),
    (11, "nineteen characters\x1c"),
    (12, "nul \0 and   inside of a line\n" * 200 + LONG),
]


def test_report_equals_the_plain_version(spark):
    docs = spark.createDataFrame([(d, t, 0) for d, t in ROWS], "doc_id long, text string, line int")
    assert sorted(map(tuple, line_dedup_report(docs).collect())) == sorted(expected(ROWS))


def test_texts_are_cut_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(d, t, "k", 5, None) for d, t in ROWS], "doc_id long, text string, kept string, n_chars long, lines int")
    cut = drop_repeated_lines(docs)
    assert cut.columns == docs.columns
    texts = {r.doc_id: r for r in cut.collect()}
    assert (texts[1].text, texts[2].text, texts[1].n_chars, texts[2].kept) == ("", "x\ny", 0, "k")


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup_report(docs).collect() == []
    docs = spark.createDataFrame([(None, LONG)] * 3 + [(1, LONG), (2, LONG)], "doc_id long, text string")
    assert {r.n_dropped for r in line_dedup_report(docs).collect()} == {0}


def test_rows_with_one_id_lose_their_own_lines_only(spark):
    rows = [(1, LONG), (1, "an important line that nobody else has"), (2, LONG), (3, LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, line_dedup_report(docs).collect())) == sorted(expected(rows))
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == ["", "", LONG, rows[1][1]]


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_documents_table(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, documents_line_dedup(spark, tables).collect())) == sorted(expected(rows))
