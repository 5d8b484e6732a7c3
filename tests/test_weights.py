"""Weights on the four-document corpus, and their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from termgrove.operators.search import batch_search, match_terms, search
from termgrove.operators.stats import collection_term_stats, document_lengths, index_summary
from termgrove.operators.tokenize import tokenize_documents
from termgrove.operators.weights import (
    corpus_size,
    doc_word_count,
    document_frequency,
    inverted_index,
    term_frequency,
    weighted_postings,
)

CORPUS = [
    ("a.txt", "Spark spark data"),
    ("b.txt", "data, science"),
    ("c.txt", "Science of data\nscience science"),
    ("d.txt", ""),
]

EXPECTED = {
    (",", "b.txt"): (1, 1.0, 1, 0.698970, 0.698970),
    ("data", "a.txt"): (1, 1.0, 3, 0.367977, 0.367977),
    ("data", "b.txt"): (1, 1.0, 3, 0.367977, 0.367977),
    ("data", "c.txt"): (1, 1.0, 3, 0.367977, 0.367977),
    ("of", "c.txt"): (1, 1.0, 1, 0.698970, 0.698970),
    ("science", "b.txt"): (1, 1.0, 2, 0.477121, 0.477121),
    ("science", "c.txt"): (3, 1.477121, 2, 0.477121, 0.704766),
    ("spark", "a.txt"): (2, 1.301030, 1, 0.698970, 0.909381),
}


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(CORPUS, "doc_id string, text string")


@pytest.fixture(scope="module")
def postings(corpus):
    return weighted_postings(doc_word_count(tokenize_documents(corpus)), corpus_size(corpus))


def test_postings_match_expected_weights(postings):
    got = {
        (r.term, r.doc_id): (r.term_count, round(r.tf, 6), r.doc_freq, round(r.idf, 6), round(r.tfidf, 6))
        for r in postings.collect()
    }
    assert got == EXPECTED


def test_empty_document_counts_toward_n(corpus):
    assert corpus_size(corpus).first()["n_docs"] == 4


@pytest.mark.parametrize(
    "query, hits",
    [
        ("data science", {"a.txt": 0.367977, "b.txt": 0.845098, "c.txt": 1.072743}),
        ("SPARK", {"a.txt": 0.909381}),
        ("spark spark", {"a.txt": 1.818762}),
        ("spark missing", {"a.txt": 0.909381}),
        ("  spark ", {"a.txt": 0.909381}),
        (",", {"b.txt": 0.698970}),
        ("data,", {}),
        ("", {}),
    ],
)
def test_search_cases(postings, query, hits):
    got = {r.doc_id: round(r.score, 6) for r in search(postings, query).collect()}
    assert got == hits


def test_search_is_additive_and_batch_equals_single(spark, postings):
    ab = {r.doc_id: r.score for r in search(postings, "data science").collect()}
    a = {r.doc_id: r.score for r in search(postings, "data").collect()}
    b = {r.doc_id: r.score for r in search(postings, "science").collect()}
    for doc in set(a) | set(b):
        assert math.isclose(ab[doc], a.get(doc, 0.0) + b.get(doc, 0.0), rel_tol=1e-12)
    queries = spark.createDataFrame(
        [(1, "data science"), (2, "SPARK"), (2, "SPARK"), (3, None), (4, "   "), (5, "Data  SCIENCE")],
        "query_id long, query string",
    )
    batch = {(r.query_id, r.doc_id): round(r.score, 9) for r in batch_search(postings, queries).collect()}
    single = {}
    for qid, q in [(1, "data science"), (2, "SPARK"), (5, "Data  SCIENCE")]:
        for r in search(postings, q).collect():
            single[(qid, r.doc_id)] = round(r.score, 9)
    assert batch == single


def test_match_terms_counts_repeats(postings):
    rows = {(r.term, r.doc_id): r.query_count for r in match_terms(postings, "spark Spark data").collect()}
    assert rows[("spark", "a.txt")] == 2
    assert rows[("data", "c.txt")] == 1


def test_inverted_index_lists_are_sorted_and_sized(corpus):
    counts = doc_word_count(tokenize_documents(corpus))
    lists = {r.term: r.postings for r in inverted_index(term_frequency(counts)).collect()}
    dfs = {r.term: r.doc_freq for r in document_frequency(counts).collect()}
    for term, plist in lists.items():
        ids = [p.doc_id for p in plist]
        assert ids == sorted(ids) and len(ids) == dfs[term]


def test_statistics_laws(spark, corpus):
    tokens = tokenize_documents(corpus)
    counts = doc_word_count(tokens)
    n = corpus_size(corpus)
    stats = collection_term_stats(counts, n).collect()
    assert sum(r.occurrences for r in stats) == tokens.count()
    assert all(r.occurrences >= r.doc_freq >= 1 for r in stats)
    lines = tokenize_documents(corpus).select("doc_id").limit(0)
    lengths = {r.doc_id: (r.n_tokens, r.n_terms) for r in document_lengths(corpus.select("doc_id"), lines, counts).collect()}
    assert lengths["d.txt"] == (0, 0) and lengths["a.txt"] == (3, 2)
    summary = index_summary(corpus.select("doc_id"), counts).first()
    assert (summary.n_docs, summary.n_empty_docs, summary.n_terms, summary.n_postings, summary.n_tokens) == (4, 1, 5, 8, 11)
    assert summary.max_doc_freq == 3
