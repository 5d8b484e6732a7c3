"""Quality scores: held-out accuracy, the sum over pairs against a plain one, and odd rows."""

import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from termgrove.llm.quality_classifier import BUCKETS, STATISTICS, FactorisationMachine, documents_quality, quality_scores, text_features, train_quality_model


@pytest.mark.parametrize(("folder", "caught"), [("sf0.1", 0.95), ("sf0.01", 0.9)])
def test_held_out_documents_are_told_apart(spark, data_root, folder, caught):
    tables = os.path.join(data_root, folder)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = documents_quality(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = np.array([(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels])
    good = held[:, 0] == 1
    assert held[good, 1].mean() > 0.98 and 1 - held[~good, 1].mean() > caught


def test_scores_equal_a_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    n_features = BUCKETS + len(STATISTICS) + 2
    machine = FactorisationMachine(0.5, 0.3, rng.normal(size=n_features), rng.normal(size=(n_features, 4)))
    texts, numbers = pa.array(["a b c a b", None, "", "Ab, é\nAb, é\n\n42 #", " "]), pa.array([5, None, 0, 7, -1])
    rows, features, values = text_features(texts, [numbers])
    for text, score in enumerate(machine.scores(texts, [numbers])):
        own = [(f, x) for r, f, x in zip(rows, features, values) if r == text]
        total = machine.bias + sum(machine.weights[f] * x for f, x in own)
        total += sum(machine.factors[f] @ machine.factors[g] * x * y for i, (f, x) in enumerate(own) for g, y in own[:i])
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def test_statistics_of_a_text():
    _, features, values = text_features(pa.array(["AB ab a# a#\nxy\nxy\n"]))
    found = dict(zip(STATISTICS, values[features >= BUCKETS]))
    assert found["symbols"] == pytest.approx(2 / 18) and found["capitals"] == pytest.approx(2 / 10)
    assert found["repeated_words"] == pytest.approx(3 / 6) and found["repeated_lines"] == pytest.approx(1 / 3) and found["repeated_runs"] == 0


def test_documents_do_not_affect_each_other(spark):
    texts = ["one two three", "", "x " * 50_000, None, "four"]
    machine = FactorisationMachine(0.5, 0.0, np.ones(BUCKETS + len(STATISTICS)), np.ones((BUCKETS + len(STATISTICS), 4)) / 9)
    assert machine.scores(pa.array(texts)) == pytest.approx([machine.scores(pa.array([t], pa.string()))[0] for t in texts])


def test_odd_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, t, None, 0.5) for i, t in enumerate(["some text", None, "", "some text"])] + [(None, "x", 1, 0.5)], "doc_id long, text string, n_chars long, score double")

    def found(labels):
        model = train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        return [r.score for r in quality_scores(docs, model).collect()]

    assert found([]) == [0.5] * 5
    assert found([(1, 1), (2, 7), (3, None), (None, 0), (1, 1)]) == [pytest.approx(2 / 3)] * 5
    assert len(found([(0, 1), (1, 0), (2, 0), (3, 1)])) == 5
    empty = docs.limit(0)
    assert quality_scores(empty, train_quality_model(empty, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))).collect() == []
