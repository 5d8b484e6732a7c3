"""Corpus and vocabulary statistics built from the token and posting tables.

Every statistic is an aggregate that Spark combines map-side before its shuffle, so
a hot document or a very frequent term contributes one partial row per partition,
not one row per token. Scalars such as ``N`` or the total token count are one-row
tables joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.functions.times import utc_date
from termgrove.functions.weights import idf
from termgrove.operators.joins import checked_side
from termgrove.operators.search import top_k
from termgrove.operators.tokenize import tokenize_lines


def document_lengths(documents: DataFrame, lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Lines, term occurrences and distinct terms of every document, empty ones included.

    ``documents``: ``doc_id`` of every document; ``lines``: the used lines
    ``(doc_id, ...)``, one row per line; ``counts``: ``(term, doc_id, term_count)``.
    Columns: ``doc_id, n_lines, n_tokens, n_terms``.
    """
    line_counts = lines.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines"))
    term_stats = counts.groupBy("doc_id").agg(
        F.sum("term_count").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms")
    )
    return (
        documents.select("doc_id")
        .join(line_counts, "doc_id", "left")
        .join(term_stats, "doc_id", "left")
        .select(
            "doc_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_lines", "n_tokens", "n_terms")],
        )
    )


def collection_term_stats(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Total occurrences, document frequency and idf of each term.

    Columns: ``term, occurrences, doc_freq, idf``.
    """
    per_term = counts.groupBy("term").agg(
        F.sum("term_count").alias("occurrences"), F.count(F.lit(1)).alias("doc_freq")
    )
    return per_term.crossJoin(F.broadcast(n_docs.select("n_docs"))).select(
        "term", "occurrences", "doc_freq", idf(F.col("n_docs"), F.col("doc_freq")).alias("idf")
    )


def top_keywords(weights: DataFrame, k: int = 10, weight_col: str = "tfidf") -> DataFrame:
    """Each document's ``k`` heaviest terms: weight rounded to 6 decimals descending, then term.

    Columns: ``doc_id, rank, term, tfidf``.
    """
    ranked = top_k(
        weights.select("doc_id", "term", weight_col),
        ["doc_id"],
        [F.round(F.col(weight_col), 6).desc(), F.col("term").asc()],
        k,
    )
    return ranked.select("doc_id", F.col("rank").cast("int"), "term", weight_col)


def stopword_candidates(doc_freq: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Terms found in at least half of all documents: ``(term, doc_freq, share)``."""
    return (
        doc_freq.crossJoin(F.broadcast(n_docs.select("n_docs")))
        .filter(F.col("doc_freq") * 2 >= F.col("n_docs"))
        .select("term", "doc_freq", (F.col("doc_freq") / F.col("n_docs")).alias("share"))
    )


def hapax_terms(counts: DataFrame) -> DataFrame:
    """Terms occurring exactly once in the corpus, with their document: ``(term, doc_id)``."""
    per_term = counts.groupBy("term").agg(
        F.sum("term_count").alias("occurrences"), F.max("doc_id").alias("doc_id")
    )
    return per_term.filter(F.col("occurrences") == 1).select("term", "doc_id")


def index_summary(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: documents, empty documents, vocabulary, postings, tokens, largest doc_freq."""
    per_term = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("term_count").alias("occurrences")
    )
    term_side = per_term.agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.coalesce(F.sum("doc_freq"), F.lit(0)).alias("n_postings"),
        F.coalesce(F.sum("occurrences"), F.lit(0)).alias("n_tokens"),
        F.coalesce(F.max("doc_freq"), F.lit(0)).alias("max_doc_freq"),
    )
    docs_with_terms = counts.select("doc_id").distinct()
    doc_side = (
        documents.select("doc_id")
        .join(docs_with_terms.withColumn("has_terms", F.lit(True)), "doc_id", "left")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.count(F.when(F.col("has_terms").isNull(), F.lit(1))).alias("n_empty_docs"),
        )
    )
    return doc_side.crossJoin(term_side).select(
        *[F.col(c).cast("long").alias(c) for c in ("n_docs", "n_empty_docs", "n_terms", "n_postings", "n_tokens", "max_doc_freq")]
    )


def heavy_terms(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """Terms making up at least ``share`` of all term occurrences: ``(term, occurrences_est)``.

    Occurrences are counted exactly with a map-side combined aggregate; the total is
    a one-row aggregate of those counts.
    """
    per_term = tokens.groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
    total = per_term.agg(F.sum("occurrences").alias("total"))
    return (
        per_term.crossJoin(F.broadcast(total))
        .filter(F.col("occurrences") >= F.col("total") * F.lit(share))
        .select("term", F.col("occurrences").alias("occurrences_est"))
    )


def vocabulary_size_estimates(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct terms per collection and overall (collection null).

    A HyperLogLog++ sketch per collection is built map-side from the token stream, so
    the vocabulary itself is never shuffled. Columns: ``collection, n_terms_est``.
    """
    return (
        tokens.rollup("collection")
        .agg(F.approx_count_distinct("term", rsd).alias("n_terms_est"))
        .select("collection", F.col("n_terms_est").cast("long"))
    )


def length_quantiles(lengths: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 20000) -> DataFrame:
    """Approximate quantiles of ``n_tokens`` plus the exact maximum: ``(q, n_tokens_est)``.

    ``percentile_approx`` keeps a bounded-size sketch per partition (rank error at most
    ``1/accuracy`` of the count); the maximum is an exact aggregate.
    """
    summary = lengths.agg(
        F.percentile_approx("n_tokens", list(qs), accuracy).alias("est"), F.max("n_tokens").alias("mx")
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs], F.lit(1.0)).alias("q"),
        F.concat(F.col("est"), F.array(F.col("mx"))).alias("v"),
    )
    return summary.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.v").cast("long").alias("n_tokens_est")
    )


def search_facets(versions: DataFrame, lines: DataFrame, words: DataFrame) -> DataFrame:
    """Matching files of each query by collection and month of last change, with all totals.

    ``versions``: current files ``(file_id, collection, modified_at)``; ``lines``: their
    lines ``(file_id, line)``; ``words``: ``(query_id, term)``. A null collection or month
    stands for all. Columns: ``query_id, collection, month, n_files``.
    """
    matches = tokenize_lines(lines, "file_id").distinct().join(checked_side(words.distinct()), "term").select("query_id", "file_id").distinct()
    month = F.trunc(utc_date(F.col("modified_at")), "month").alias("month")
    counted = matches.join(versions.select("file_id", "collection", month), "file_id").groupBy("query_id", "collection", "month").agg(F.count("*").alias("n"))
    # Totals are made from these few counts, not from the files.
    sets = [["query_id", "collection", "month"], ["query_id", "collection"], ["query_id", "month"], ["query_id"]]
    return counted.groupingSets(sets, "query_id", "collection", "month").agg(F.sum("n").alias("n_files"))
