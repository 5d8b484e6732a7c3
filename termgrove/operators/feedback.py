"""Query expansion from the index itself: pseudo-relevance feedback and more-like-this.

Both stay inside Spark: the first-round hits, the expansion terms and the second
round are DataFrames; only the user's query string is parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.functions.text import normalized_query
from termgrove.operators.search import parse_query, query_word_table, rank_hits, ranking_score, score_texts, top_k
from termgrove.operators.stats import top_keywords
from termgrove.session import cut_lineage


def _score(index: DataFrame, words: DataFrame) -> DataFrame:
    """Scores of a word table ``(term, query_count)`` against ``(term, doc_id, tfidf)``."""
    return (
        words.join(index.select("term", "doc_id", "tfidf"), "term")
        .groupBy("doc_id")
        .agg(F.sum(F.col("tfidf") * F.col("query_count")).alias("score"))
    )


def _rank(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_k(hits, [], [ranking_score(F.col("score")).desc(), F.col("doc_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "doc_id", "score")


def pseudo_relevance_feedback(
    index: DataFrame, query: str, feedback_docs: int = 10, terms_per_doc: int = 5, k: int = 20
) -> DataFrame:
    """Search, expand the query with the top terms of the best hits, search again.

    Round 1 takes the ``feedback_docs`` best hits; each contributes its
    ``terms_per_doc`` heaviest terms; terms already in the query are dropped and the
    rest are added once each. Returns round-2 ranks 1..k: ``(rank, doc_id, score)``.
    If round 1 has no hits, round 2 is round 1.
    """
    spark = index.sparkSession
    words = spark.createDataFrame(parse_query(spark, query), "term string, query_count long")
    first = _rank(_score(index, words), feedback_docs)
    best_docs = first.select("doc_id")
    # ``best_docs`` has at most ``feedback_docs`` rows, so broadcasting it is bounded.
    expansion = (
        top_keywords(index.join(F.broadcast(best_docs), "doc_id", "left_semi"), terms_per_doc)
        .select("term")
        .distinct()
        .join(words, "term", "left_anti")
        .select("term", F.lit(1).cast("long").alias("query_count"))
    )
    return _rank(_score(index, words.unionByName(expansion)), k)


def batch_feedback(index: DataFrame, queries: DataFrame, feedback_docs: int = 10, terms_per_doc: int = 5, k: int = 20) -> DataFrame:
    """Pseudo-relevance feedback for every query of a table at once: ``(query_id, rank, doc_id, score)``.

    Each query gives what :func:`pseudo_relevance_feedback` gives for it alone. Equal texts
    are searched once, and a document's heaviest terms are picked once for all queries that
    it expands.
    """
    keyed = queries.select("query_id", normalized_query(F.col("query")).alias("norm_query")).dropna(subset=["norm_query"])
    words = query_word_table(keyed, "norm_query").transform(cut_lineage)
    best = rank_hits(score_texts(index, words), ["norm_query"], feedback_docs).select("norm_query", "doc_id").transform(cut_lineage)
    keywords = top_keywords(index.join(best.select("doc_id").distinct(), "doc_id", "left_semi"), terms_per_doc)
    added = (
        best.join(keywords.select("doc_id", "term"), "doc_id")
        .select("norm_query", "term")
        .distinct()
        .join(words, ["norm_query", "term"], "left_anti")
        .withColumn("query_count", F.lit(1).cast("long"))
    )
    second = rank_hits(score_texts(index, words.unionByName(added)), ["norm_query"], k)
    return keyed.join(second, "norm_query").select("query_id", F.col("rank").cast("int"), "doc_id", "score")


def more_like_this(index: DataFrame, doc_id: str, n_keywords: int = 10, k: int = 20) -> DataFrame:
    """Documents most similar to ``doc_id``: search with its top keywords, itself excluded.

    Returns ``(rank, doc_id, score)``, ranks 1..k; nothing for a document without terms.
    """
    keywords = (
        top_keywords(index.filter(F.col("doc_id") == F.lit(doc_id)), n_keywords)
        .select("term", F.lit(1).cast("long").alias("query_count"))
    )
    hits = _score(index, keywords).filter(F.col("doc_id") != F.lit(doc_id))
    return _rank(hits, k)
