"""Jobs over a folder of plain text files, and searches of a text export by its path.

This is the shortest way from files to hits::

    text_files_index_job(spark, "/data/texts", "/data/index")
    export_index_job(spark, "/data/index", "/data/export")
    exported_search_job(spark, "/data/export", queries, "/data/hits")

The last step needs only the export, not the stored index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.operators.search import batch_search, query_word_table
from termgrove.operators.tokenize import tokenize_lines
from termgrove.operators.weights import corpus_size, doc_word_count, weighted_postings
from termgrove.plans.incremental import document_counts
from termgrove.plans.index_store import StoredIndex, load_index, new_run, run_path, save_index
from termgrove.sources.files import read_corpus
from termgrove.sources.postings_text import files_with_terms, parse_posting_lines, write_postings, write_term_ranges
from termgrove.sources.tables import require_new


def text_files_index_job(spark: SparkSession, folder: str, index_root: str) -> StoredIndex:
    """Build and store the index of a folder of text files, one document per file.

    A document is named by its file, ending included. Files in subfolders and hidden ones
    (``_x``, ``.x``) are skipped; empty files count as documents. Fails if ``index_root``
    exists. The index can be searched like one of a file feed, but not updated from one.
    """
    require_new(spark, index_root)
    lines, documents = read_corpus(spark, [folder])
    run = new_run()
    counts_path = run_path(index_root, run, "file_counts")
    counts = doc_word_count(tokenize_lines(lines))
    counts.select(F.col("doc_id").alias("path"), "doc_id", "term", "term_count").write.parquet(counts_path)
    n_docs = corpus_size(documents)
    postings = weighted_postings(document_counts(spark.read.parquet(counts_path).repartitionByRange("term")), n_docs)
    save_index(postings, n_docs, documents, index_root, run, feed_time="")
    return load_index(spark, index_root)


def export_index_job(spark: SparkSession, index_root: str, export_path: str) -> None:
    """Export a stored index as sorted lines ``term#####doc_id<TAB>tfidf``; fails if ``export_path`` exists."""
    write_postings(load_index(spark, index_root).postings, export_path, "tfidf")
    write_term_ranges(spark, export_path)


def exported_postings(spark: SparkSession, export_path: str, terms: DataFrame) -> DataFrame:
    """Valid postings ``(term, doc_id, weight)`` of the export's files that may hold the given terms."""
    files = files_with_terms(spark, export_path, terms)
    if not files:
        return spark.createDataFrame([], "term string, doc_id string, weight double")
    lines = spark.read.text(files).withColumnRenamed("value", "line")
    return parse_posting_lines(lines).filter("valid").select("term", "doc_id", "weight")


def exported_search_job(spark: SparkSession, export_path: str, queries: DataFrame, output_path: str) -> DataFrame:
    """Score a table of queries ``(query_id, query)`` against a text export, found by its path alone.

    Writes and returns ``(query_id, doc_id, score)``; fails if ``output_path`` exists.
    """
    require_new(spark, output_path)
    index = exported_postings(spark, export_path, query_word_table(queries))
    batch_search(index, queries, weight_col="weight").write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)
