"""Benchmark items found inside documents, against exact containment of all pairs."""

import random

import pytest

from termgrove.llm.decontaminate import contained_items, contained_short_items, documents_with_benchmark_items, drop_contaminated


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(docs, items):
    own = {d: shingles(t) for d, t in docs}
    for item_id, text in items:
        item = shingles(text)
        for doc_id, have in own.items():
            if item and 100 * len(item & have) >= 80 * len(item):
                yield doc_id, item_id, len(item & have), len(item)


@pytest.fixture
def tables():
    rng = random.Random(8)
    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([3, 5, 6, 12, 40, 90])))) for i in range(60)] + [(60, None), (61, ""), (62, "a b c d e")]
    docs = [(0, None), (1, ""), (2, "A  b\nc D e"), (3, "a b c d")]
    for doc_id in range(4, 200):
        text = words(rng.choice([2, 50, 400, 6000]))
        for _ in range(rng.randrange(3)):
            item = items[rng.randrange(60)][1].split(" ")
            if rng.random() < 0.5:
                item[rng.randrange(len(item))] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = item
        docs.append((doc_id, " ".join(text)))
    return docs, items


def test_items_equal_exact_containment(spark, tables, monkeypatch):
    docs, items = tables
    left = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int")
    right = spark.createDataFrame([(d, t, 1) for d, t in items], "item_id long, text string, doc_id int")
    wanted = set(expected(docs, items))
    assert len(wanted) > 50
    assert {tuple(r) for r in contained_items(left, right).collect()} == wanted
    monkeypatch.setattr("termgrove.llm.decontaminate.BLOCK_SHINGLES", 300)
    assert {tuple(r) for r in contained_items(left, right).collect()} == wanted
    clean = {r.doc_id for r in drop_contaminated(left, right).collect()}
    assert clean == {d for d, _ in docs} - {d for d, *_ in wanted}


def test_short_items_are_found_as_word_sequences(spark):
    docs = spark.createDataFrame([(1, "Who  wrote\nit and who wrote it"), (2, "who"), (3, "wrote it"), (4, None), (5, "it")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "who wrote it"), (2, "WHO wrote it"), (3, "it"), (4, ""), (5, None), (6, "it who"), (7, "a b c d e")], "item_id long, text string")
    found = sorted(map(tuple, contained_short_items(docs, items).collect()))
    assert found == [(1, 1, 0, 0), (1, 2, 0, 0), (1, 3, 0, 0), (3, 3, 0, 0), (5, 3, 0, 0)]


def test_items_without_an_id_are_reported_without_one(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three four five"), (None, "six"), (-1, "two three")], "item_id long, text string")
    assert [r.item_id for r in contained_items(docs, items).collect()] == [None]
    assert {r.item_id for r in contained_short_items(docs, items).collect()} == {None, -1}


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert contained_items(docs, items.limit(0)).collect() == []
    assert contained_items(docs.limit(0), items).collect() == []


def test_documents_table(spark, small_tables):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{small_tables}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in documents_with_benchmark_items(spark, small_tables).collect()} == set(expected(docs, items))
