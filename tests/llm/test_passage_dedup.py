"""Repeated passages against a brute-force search over all 100-byte strings."""

import hashlib
import random

import pytest

from termgrove.llm.passage_dedup import documents_passage_dedup, remove_repeated_passages


def expected(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - 99):
            key = raw[start : start + 100]
            if key in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(key)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        yield doc_id, kept, sum(gone), spans


def built_rows():
    rng = random.Random(11)
    def text(n):
        return "".join(rng.choices("abcdé \n", k=n))
    shared = [text(n) for n in (99, 100, 101, 130, 400, 2000)]
    rows = [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 100), (4, "x" * 101), (5, "ab" * 200), (6, "x" * 70000)]
    for doc_id in range(7, 160):
        parts = [text(rng.randrange(200)) for _ in range(rng.randrange(5))] + rng.choices(shared, k=rng.randrange(3))
        rng.shuffle(parts)
        whole = list("".join(parts))
        for _ in range(rng.randrange(3) if whole else 0):
            whole[rng.randrange(len(whole))] = "#"
        rows.append((doc_id, "".join(whole)))
    rng.shuffle(rows)
    return rows


def test_removed_bytes_equal_brute_force(spark):
    rows = built_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, variant int").repartition(5)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_passages(docs).collect()}
    for doc_id, *wanted in expected(rows):
        assert found[doc_id] == tuple(wanted), doc_id


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    text = " ".join(map(str, range(60)))
    rows = [(1, text), (1, text), (1, text + " more"), (None, text), (2, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_removed > 0) for r in remove_repeated_passages(docs).collect())
    assert [r for r in found if r[0] != "1"] == [("2", True), ("None", False)]
    assert sorted(gone for doc_id, gone in found if doc_id == "1") in ([False, False, True], [False, True, True])
    assert remove_repeated_passages(docs.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_documents_table(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    wanted = {(d, len(kept) + gone, gone, spans, hashlib.sha256(kept).hexdigest()) for d, kept, gone, spans in expected([(d, t or "") for d, t in rows])}
    assert {tuple(r) for r in documents_passage_dedup(spark, tables).collect()} == wanted
