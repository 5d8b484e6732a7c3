"""Term weights: counts, log term frequency, document frequency, idf and TF-IDF.

All operators take and return DataFrames and compose with ``DataFrame.transform``.

Plan shape at scale
-------------------
* ``doc_word_count`` is one aggregate on ``(term, doc_id)``; Spark combines counts
  map-side, so a hot document or a frequent term never ships one row per token.
* ``stretch_counts`` counts the words of each stretch of a file where its lines lie, and
  ``counts_by_term`` deals these counts out by term, once: sums per document, document
  frequencies and weights all follow without a further shuffle. A term has at most one
  posting in each document, so even the most frequent one is a small part of a task's rows.
* ``document_frequency`` aggregates the postings per term, again partial first.
* ``weighted_postings`` counts each term's postings beside them, in a window over the term.
  ``N`` is a one-row table and is broadcast explicitly.
* No posting list is ever materialised per term on the way to TF-IDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.weights import idf, log_tf
from termgrove.operators.joins import checked_side
from termgrove.operators.tokenize import tokenize_lines

POSTING_COLUMNS = ("term", "doc_id", "term_count", "tf", "doc_freq", "idf", "tfidf")


def doc_word_count(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Occurrences of each term in each document: ``(term, id_col, term_count)``."""
    return tokens.groupBy("term", id_col).agg(F.count(F.lit(1)).alias("term_count"))


def stretch_counts(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences of each term in each stretch of a file: ``(*keys, term, term_count)``.

    ``lines``: as :func:`termgrove.sources.feed.used_lines` deals them out by stretch. A file
    of several stretches has several rows for a term, to be summed by whoever reads them.
    """
    place = ["file_id", "stretch", *keys]
    counted = tokenize_lines(lines.select(*place, "line"), place).groupBy(*place, "term").agg(F.count(F.lit(1)).alias("term_count"))
    return counted.select(*keys, "term", "term_count")


def counts_by_term(counts: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Sum partial counts to ``(term, *keys, term_count)``, with the rows of a term in one place."""
    return counts.repartition("term").groupBy("term", *keys).agg(F.sum("term_count").alias("term_count"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """Add ``tf = 1 + log10(term_count)`` to a count table."""
    return counts.withColumn("tf", log_tf(F.col("term_count")))


def corpus_size(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row ``n_docs``: distinct document ids, documents without terms included."""
    return documents.agg(F.count_distinct(F.col(id_col)).alias("n_docs"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Documents containing each term: ``(term, doc_freq)``. Postings are unique per pair.

    Every posting has ``term_count >= 1``, so ``sum(least(term_count, 1))`` counts
    postings exactly. Reading ``term_count`` (a plain row count lets the optimizer
    drop it) keeps this branch's plan below the per-term aggregate identical to the
    posting branch's, so Spark reuses that shuffle instead of tokenizing twice.
    """
    return counts.groupBy("term").agg(
        F.sum(F.least(F.col("term_count"), F.lit(1))).cast("long").alias("doc_freq")
    )


def inverse_document_frequency(doc_freq: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Attach ``N`` and ``idf = log10(1 + N / doc_freq)``: ``(term, doc_freq, idf)``."""
    return doc_freq.crossJoin(F.broadcast(n_docs.select("n_docs"))).select(
        "term", "doc_freq", idf(F.col("n_docs"), F.col("doc_freq")).alias("idf")
    )


def weighted_postings(counts: DataFrame, n_docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The full index: one row per posting with every weight.

    Columns: ``term, id_col, term_count, tf, doc_freq, idf, tfidf``.
    """
    return weights_of(with_document_frequency(counts), n_docs, id_col)


def with_document_frequency(counts: DataFrame) -> DataFrame:
    """Add to each posting the number of documents that contain its term, ``doc_freq``."""
    return counts.withColumn("doc_freq", F.count(F.lit(1)).over(Window.partitionBy("term")))


def weights_of(counted: DataFrame, n_docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every weight of postings that have their ``doc_freq``, computed row by row."""
    tf, per_term = log_tf(F.col("term_count")), idf(F.col("n_docs"), F.col("doc_freq"))
    return counted.crossJoin(F.broadcast(n_docs.select("n_docs"))).select(
        "term",
        id_col,
        "term_count",
        tf.alias("tf"),
        "doc_freq",
        per_term.alias("idf"),
        (tf * per_term).alias("tfidf"),
    )


def tfidf(counts: DataFrame, n_docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """TF-IDF weights ``(term, id_col, tfidf)``."""
    return weighted_postings(counts, n_docs, id_col).select("term", id_col, "tfidf")


def inverted_index(tf_table: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One posting list per term: ``(term, postings array<struct<doc_id, tf>>)``.

    The list is sorted by document id (byte-wise). A row grows with the term's
    document frequency, so this is an output format only; weights and searches are
    computed from the flat posting table, never from these lists.
    """
    return tf_table.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct(F.col(id_col).alias("doc_id"), F.col("tf")))).alias(
            "postings"
        )
    )


def collection_weights(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """A separate TF-IDF index per collection, with its own ``N_c`` and document frequencies.

    ``versions``: current files ``(collection, doc_id, ...)``; ``lines``: their used
    lines, dealt out by stretch. Columns: ``collection, term, doc_id, tfidf``.
    """
    counts = counts_by_term(stretch_counts(lines, ["collection", "doc_id"]), ("collection", "doc_id"))
    n_c = versions.groupBy("collection").agg(F.count_distinct("doc_id").alias("n_docs"))
    doc_freq = F.count(F.lit(1)).over(Window.partitionBy("term", "collection"))
    weight = log_tf(F.col("term_count")) * idf(F.col("n_docs"), F.col("doc_freq"))
    return counts.withColumn("doc_freq", doc_freq).join(checked_side(n_c), "collection").select("collection", "term", "doc_id", weight.alias("tfidf"))
