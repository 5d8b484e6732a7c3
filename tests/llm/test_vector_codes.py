"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from termgrove.llm.vector_codes import compress_vectors, decode_parts, embedding_codes, encode_parts, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))


def expected(rows):
    """The same result with plain loops, for vectors of one length."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // 16
    parts = [[v[p * size : (p + 1) * size] for p in range(16)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda k: kept[k][:2])[:64]
    books = [[parts[k][p] for k in first] for p in range(16)]
    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for own in parts:
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else entry for k, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    found = [[nearest(own[p], books[p]) for p in range(16)] for own in parts]
    errors, by_label = [sum(d for d, _ in f) for f in found], defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    return sorted((i, "".join(f"{k:02x}" for _, k in f), error, by_label[label], digest) for (i, _, label), f, error in zip(kept, found, errors))


def built_rows(rng, n, width=32):
    centres = rng.normal(size=(9, width))
    rows = [(i, (centres[i % 9] + rng.normal(size=width) / 5).astype(np.float32).tolist(), [None, 1, 1, 2][i % 4]) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [None] + [0.5] * (width - 1), 1), (n + 2, [math.nan] * width, None), (n + 3, [math.inf] * width, 2)]
    return rows + [rows[3], rows[3], (n + 4, rows[5][1], 2), (n + 5, [0.0] * width, None), (n + 6, [0.0] * width, None)]


@pytest.mark.parametrize("n", [7, 300])
def test_codes_equal_the_plain_version(spark, n):
    rows = built_rows(np.random.default_rng(n), n)
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, compress_vectors(table).collect())) == expected(rows)


def test_tables_equal_the_plain_version(spark, small_tables):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_codes(spark, small_tables).collect())) == expected(rows)


def test_search_finds_the_nearest_entry_and_breaks_ties():
    rng = np.random.default_rng(1)
    entries = rng.integers(-3, 4, size=(50, 4))
    points = rng.integers(-5, 6, size=(2000, 4))
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    number, best = nearest_entries(points, entries)
    assert (number == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_codes_stand_for_near_vectors():
    rng = np.random.default_rng(2)
    books = rng.integers(-99, 99, size=(4, 20, 3))
    vectors = decode_parts(rng.integers(0, 20, size=(100, 4)), books)
    codes, distances = encode_parts(vectors, books)
    assert (decode_parts(codes, books) == vectors).all() and not distances.any()


def test_empty_tables_other_lengths_and_huge_components(spark):
    def codes(rows):
        return compress_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()

    assert codes([]) == [] and codes([(1, None, 1)]) == [] and codes([(1, [], 1)])[0].code is None
    found = {r.vec_id: (r.code, r.error) for r in codes([(1, [1.0] * 16, 1), (2, [1.0] * 8, 1), (3, [], None)])}
    assert found == {1: ("00" * 16, 0), 2: (None, None), 3: (None, None)}
    with pytest.raises(PySparkException, match="out of range"):
        codes([(1, [1e9] * 16, 1)])
