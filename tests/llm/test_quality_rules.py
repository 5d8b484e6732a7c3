"""Quality counts and verdicts against a plain rule-by-rule version."""

import random
import re
from collections import Counter

import pytest

from termgrove.llm.quality_rules import documents_quality_rules, quality_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def normal(line):
    return tuple("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(line))


def expected(rows):
    holders = {(host, normal(x), (i,) if doc_id is None else doc_id) for i, (doc_id, text, host) in enumerate(rows) for x in (text or "").split("\n")}
    documents = Counter(holder[:2] for holder in holders)
    for doc_id, text, host in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
        lost = sum(len(normal(x)) for x in lines if documents[host, normal(x)] > 10)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        kept = not failed and 100 * (len(words) - lost) >= 30 * len(words)
        yield doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed, kept, lost


def built_rows():
    rng = random.Random(2)
    shared = [" ".join(f"b{i}{k}" for k in range(40)) for i in range(3)]
    for doc_id in range(120):
        lines = [" ".join(rng.choices(["é", "Ab", "ab", "#x", "日本", "q" * 9, *map(str, range(400))], k=rng.randrange(30))) for _ in range(rng.randrange(8))]
        lines += rng.choices([*shared, shared[0].upper() + " \t", "", " \r", *lines], k=rng.randrange(4))
        rng.shuffle(lines)
        yield doc_id, "\n".join(lines), rng.choice(["a", "a", "b", None])
    yield from ((d, "\n".join(shared), "a") for d in range(600, 615))
    yield from [(500, None, "a"), (501, "", None), (502, "\n\n", "a"), (503, "x " * 300, "a"), (None, "y", "a"), (503, "x " * 300, "a")]


def test_report_equals_the_plain_version(spark):
    rows = list(built_rows())
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, lines int")
    found = [tuple(r) for r in quality_report(docs).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)
    assert {r[7] for r in found} == {True, False} and any(r[8] and not r[6] and not r[7] for r in found)


def test_repeated_rows_are_one_document(spark):
    text = "\n".join(" ".join(f"w{i}{k}" for k in range(20)) for i in range(4))
    copies = spark.createDataFrame([(1, text, "a")] * 12, "doc_id long, text string, source string")
    assert {r.kept for r in quality_report(copies).collect()} == {True}
    others = spark.createDataFrame([(i, text, "a") for i in range(12)], copies.schema)
    assert {r.kept for r in quality_report(others).collect()} == {False}


def test_empty_table(spark):
    assert quality_report(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_documents_table(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source").collect()]
    assert {tuple(r) for r in documents_quality_rules(spark, tables).collect()} == set(expected(rows))
