"""Manifests and proofs against a plain version that builds every tree in memory."""

import hashlib
import random

import pytest

from termgrove.llm import merkle_manifest
from termgrove.llm.merkle_manifest import verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, now string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def path_of(levels, place):
    """Digests before and after a leaf and each node above it."""
    for level in levels[:-1]:
        first = place // 16 * 16
        yield level[first:place], level[place + 1 : first + 16]
        place //= 16


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = {}
    for source, own in by_source.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:5]), r[5] != r[4], leaf_of(*r[:4], r[5])))
        trees[source] = tree_of([leaf_of(*r[:5]) for r in own])
    top = tree_of([trees[s][-1][0] for s in order])
    for at, source in enumerate(order):
        for place, row in enumerate(by_source[source]):
            path = [*path_of(trees[source], place), *path_of(top, at)]
            folded = leaf_of(*row[:4], row[5])
            for before, after in path:
                folded = digest(*before, folded, *after)
            proof = digest(*(d for before, after in path for d in [*before, *after]))
            yield row[0], leaf_of(*row[:5]), trees[source][-1][0], top[-1][0], proof, folded, folded == top[-1][0]


def documents(sizes, seed=3):
    rng = random.Random(seed)
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "Ab é\n日", "x" * 50_000, str(rng.random())])
            row = (rng.choice([None, rng.randrange(10**6), rng.randrange(10**6)]), source, rng.choice([None, "en"]), rng.choice([None, 5]), text)
            yield *row, text.upper() if text and rng.random() < 0.2 else text


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {None: 17}, {"a": 16, "b": 256, "é": 257, None: 40}, {f"s{i}": 1 + i % 3 for i in range(300)}, {"hot": 4200, "b": 2, None: 1}],
)
@pytest.mark.parametrize("run", [100, 4096])
def test_proofs_equal_the_plain_version(spark, monkeypatch, sizes, run):
    monkeypatch.setattr(merkle_manifest, "LEAVES_PER_RUN", run)
    rows = list(documents(sizes))
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, verify_documents(docs, "now").collect()), key=key) == sorted(expected(rows), key=key)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(7, "a", "en", 3, "abc", "abc"), (8, "b", None, None, None, None)] * 20
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = verify_documents(docs, "now").collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows)) and all(r.verified for r in found)
    assert verify_documents(docs.limit(0), "now").collect() == []
