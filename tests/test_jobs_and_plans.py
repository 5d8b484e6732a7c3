"""End-to-end jobs on the smallest tables, and the shape of their physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from termgrove.operators.search import search
from termgrove.operators.weights import weighted_postings
from termgrove.plans import catalog, jobs
from termgrove.plans.corpus_index import CorpusIndex
from termgrove.sources.postings_text import read_postings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_jobs_write_sorted_postings_and_refuse_existing_output(spark, small_tables, tmp_path):
    out = str(tmp_path / "counts")
    jobs.doc_word_count_job(spark, small_tables, out)
    back = {(r.term, r.doc_id): r.weight for r in read_postings(spark, out).collect()}
    want = {(r.term, r.doc_id): float(r.term_count) for r in catalog.word_counts(spark, small_tables).collect()}
    assert back == want
    with pytest.raises(AnalysisException):
        jobs.doc_word_count_job(spark, small_tables, out)


def test_tfidf_job_keeps_term_frequencies(spark, small_tables, tmp_path):
    weights = jobs.tfidf_job(spark, small_tables, str(tmp_path / "tf"), str(tmp_path / "out"))
    tf = spark.read.parquet(str(tmp_path / "tf" / "tf"))
    assert tf.count() == weights.count() > 0
    assert tf.filter(F.col("tf") < 1).count() == 0


def test_stored_index_search_reads_only_its_terms(spark, small_tables, tmp_path):
    root = str(tmp_path / "index")
    stored = jobs.index_build_job(spark, small_tables, root)
    hits = search(stored.postings.select("term", "doc_id", "tfidf"), catalog.DEFAULT_QUERY)
    plan = _plan(hits)
    assert "PushedFilters: [In(term," in plan or "PushedFilters: [IsNotNull(term), In(term," in plan
    expected = {r.doc_id: round(r.score, 9) for r in catalog.keyword_search(spark, small_tables).collect()}
    assert {r.doc_id: round(r.score, 9) for r in hits.collect()} == expected
    out = str(tmp_path / "hits")
    jobs.search_job(spark, root, out, catalog.DEFAULT_QUERY)
    with pytest.raises(AnalysisException):
        jobs.search_job(spark, root, out, catalog.DEFAULT_QUERY)


def test_incremental_update_equals_rebuild_and_reruns_identically(spark, small_tables, tmp_path):
    root = str(tmp_path / "index")
    t1, t2 = catalog.UPDATE_FROM_TIME, catalog.UPDATE_TO_TIME
    jobs.index_build_job(spark, small_tables, root, t1)
    first = jobs.incremental_index_update(spark, small_tables, root, t2)
    rows = sorted((r.term, r.doc_id, r.term_count, r.doc_freq, round(r.tfidf, 9)) for r in first.postings.collect())
    again = jobs.incremental_index_update(spark, small_tables, root, t2)
    assert sorted((r.term, r.doc_id, r.term_count, r.doc_freq, round(r.tfidf, 9)) for r in again.postings.collect()) == rows
    rebuilt = jobs.index_build_job(spark, small_tables, str(tmp_path / "rebuilt"), t2)
    assert sorted((r.term, r.doc_id, r.term_count, r.doc_freq, round(r.tfidf, 9)) for r in rebuilt.postings.collect()) == rows


@pytest.mark.parametrize(
    "query",
    [catalog.full_index, catalog.keyword_search, catalog.logged_query_hits, catalog.ranked_search_top_k, catalog.documents_tfidf],
)
def test_index_and_search_plans_have_no_python(spark, small_tables, query):
    df = query(spark, small_tables)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counts_combine_before_the_shuffle(spark, small_tables):
    plan = catalog.word_counts(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_weights_need_one_shuffle_by_term(spark, small_tables):
    idx = CorpusIndex.from_tables(spark, small_tables)
    assert _plan(weighted_postings(idx.counts, idx.n_docs)).count("hashpartitioning(term") == 1


def test_collection_weights_need_one_shuffle_by_term(spark, small_tables):
    dealt = re.findall(r"hashpartitioning\([^)]*\bterm\b", _plan(catalog.collection_tfidf(spark, small_tables)))
    assert len(dealt) == 1


def test_top_k_limits_groups_before_the_shuffle(spark, small_tables):
    df = catalog.ranked_search_top_k(spark, small_tables)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
