"""The shingle similarity join against brute force on built texts."""

import random
from collections import Counter, defaultdict

import pytest

from termgrove.llm.components import connected_components
from termgrove.llm.jaccard_join import drop_similar, similar_document_groups, similar_groups


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lowered = lowered.replace(blank, " ")
    return [w for w in lowered.split(" ") if w]


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    group = {d: d for d in sets}
    holders = defaultdict(list)
    for doc_id, own in sets.items():
        for shingle in own:
            holders[shingle].append(doc_id)
    for a, own in sets.items():
        shared = Counter(b for shingle in own for b in holders[shingle] if b > a)
        for b, n in shared.items():
            if 100 * n >= 80 * (len(own) + len(sets[b]) - n) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {(d, len(sets[d]), group[d]) for d in sets}


def near_copies(rng, count, length, edits):
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    for _ in range(count):
        copy = list(base)
        for _ in range(rng.randrange(edits + 1)):
            copy[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
        yield " ".join(copy)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "One", "a b c d", "A  b\tc d", "a b c e", "é É", "é é"]
    texts += near_copies(rng, 120, 150, 6)
    texts += near_copies(rng, 40, 30, 1)
    texts += near_copies(rng, 30, 700, 25)
    texts += [" ".join(f"u{rng.randrange(900)}" for _ in range(60)) for _ in range(40)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, "s") for d, t in rows], "doc_id long, text string, node string")
    assert {tuple(r) for r in similar_groups(docs).collect()} == brute_groups(rows)
    kept = {r.doc_id for r in drop_similar(docs).collect()}
    assert kept == {d for d, _, g in brute_groups(rows) if d == g}


def test_a_large_grove_is_cut_into_blocks_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("termgrove.llm.jaccard_join.BLOCK_SHINGLES", 2000)
    rng = random.Random(6)
    rows = list(enumerate(near_copies(rng, 150, 120, 5)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in similar_groups(docs).collect()} == brute_groups(rows)


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "z"), (4, None)], "doc_id long, text string")
    found = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert found == sorted([(None, 1, 3), (3, 1, 3), (3, 1, 3), (None, 1, None), (4, 0, 4)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_documents_table_equals_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    found = {tuple(r) for r in similar_document_groups(spark, tables).collect()}
    assert found == brute_groups([tuple(r) for r in docs])
