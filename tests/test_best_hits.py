"""Best hits of many queries, scored where a document's postings lie."""

from __future__ import annotations

import random

import pyarrow as pa
from termgrove.operators.search import best_hits, rank_hits, score_texts


def _index_and_words(spark):
    rng = random.Random(5)
    postings = [(f"t{t}", f"d{d}", rng.random()) for d in range(60) for t in rng.sample(range(40), 12)]
    words = [(f"q{q}", f"t{t}", rng.randint(1, 3)) for q in range(30) for t in rng.sample(range(45), 4)]
    return spark.createDataFrame(postings, "term string, doc_id string, tfidf double"), spark.createDataFrame(words, "norm_query string, term string, query_count long")


def _rows(hits):
    return sorted((r.norm_query, r["rank"], r.doc_id, round(r.score, 9)) for r in hits.collect())


def test_any_number_of_passes_gives_the_hits_of_a_full_search(spark):
    index, words = _index_and_words(spark)
    want = _rows(rank_hits(score_texts(index, words), ["norm_query"], 5))
    assert _rows(best_hits(index, words, 5)) == want
    assert _rows(best_hits(index, words, 5, words_per_pass=25)) == want
    assert best_hits(index, words.limit(0), 5).isEmpty()


def test_scores_are_summed_without_a_shuffle_of_their_own(spark):
    index, words = _index_and_words(spark)
    plan = best_hits(index, words, 5)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(doc_id" in plan
    assert "hashpartitioning(norm_query#" in plan and not any("norm_query" in line and "doc_id" in line for line in plan.splitlines() if "Exchange" in line)


def test_no_row_is_held_for_each_query_and_document(spark):
    index, words = _index_and_words(spark)
    plan = best_hits(index, words, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("norm_query" in line and "doc_id" in line for line in plan.splitlines() if "Aggregate" in line)
