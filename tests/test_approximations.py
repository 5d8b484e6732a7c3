"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from termgrove.operators.tokenize import tokenize_lines
from termgrove.plans import catalog
from termgrove.plans.corpus_index import CorpusIndex


def test_vocabulary_size_estimates(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    est = {r.collection: r.n_terms_est for r in catalog.approx_vocabulary_size(spark, tables).collect()}
    idx = CorpusIndex.from_tables(spark, tables)
    tokens = tokenize_lines(idx.lines, ["collection"])
    exact = {r.collection: r["n"] for r in tokens.groupBy("collection").agg(F.count_distinct("term").alias("n")).collect()}
    exact[None] = tokens.select("term").distinct().count()
    assert set(est) == set(exact)
    errors = [abs(est[c] - exact[c]) / exact[c] for c in exact]
    assert abs(est[None] - exact[None]) <= 0.02 * exact[None]
    assert max(errors) <= 0.10
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_length_quantiles_are_within_rank_bounds(spark, small_tables):
    lengths = sorted(r.n_tokens for r in catalog.document_lengths(spark, small_tables).collect())
    m = len(lengths)
    for row in catalog.document_length_quantiles(spark, small_tables).collect():
        if row.q == 1.0:
            assert row.n_tokens_est == lengths[-1]
            continue
        lo = sum(v < row.n_tokens_est for v in lengths)
        hi = sum(v <= row.n_tokens_est for v in lengths)
        target = row.q * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m + 1


def test_heavy_terms_and_document_frequency_bounds(spark, small_tables):
    stats = {r.term: (r.occurrences, r.doc_freq) for r in catalog.collection_term_stats(spark, small_tables).collect()}
    total = sum(o for o, _ in stats.values())
    heavy = {r.term: r.occurrences_est for r in catalog.heavy_terms(spark, small_tables).collect()}
    assert {t for t, (o, _) in stats.items() if o >= 0.001 * total} <= set(heavy)
    assert all(stats[t][0] >= 0.0005 * total and abs(v - stats[t][0]) <= 0.0001 * total for t, v in heavy.items())
    est = {r.term: r.doc_freq_est for r in catalog.approx_document_frequency(spark, small_tables).collect()}
    assert set(est) == set(stats) and all(est[t] >= 1 for t in est)
    assert all(abs(est[t] - stats[t][1]) <= 0.02 * stats[t][1] for t in est)
