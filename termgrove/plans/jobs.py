"""End-to-end jobs: read a feed folder, compute, write results to given locations.

Every job takes its input and output locations as arguments. Text exports refuse
to overwrite an existing location. Errors of any stage propagate, so a failed first
stage fails the job.

* :func:`doc_word_count_job`, :func:`term_frequency_job`, :func:`tfidf_job` export
  counts, log term frequencies and TF-IDF weights as ``term#####doc_id<TAB>value``
  lines sorted byte-wise by key.
* :func:`index_build_job` stores the searchable Parquet index with ``N`` and the
  document list (see :mod:`termgrove.plans.index_store`).
* :func:`posting_pages_job` stores an index in pages that a ranked search can skip.
* :func:`search_job` and :func:`batch_search_job` score one query or a query table
  against a stored index.
* :func:`incremental_index_update` moves a stored index to a later feed time.
* :func:`corpus_ingest_job`, :func:`legacy_index_import_job`,
  :func:`query_log_validation_job`, :func:`merged_index_job` write cleaned tables
  and quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.text import fold_case
from termgrove.operators import feedback
from termgrove.operators import search as search_ops
from termgrove.operators.phrases import phrase_search
from termgrove.operators.posting_pages import posting_pages
from termgrove.operators.query_log import flagged_rows, unique_queries
from termgrove.operators.weights import term_frequency, weighted_postings, weights_of, with_document_frequency
from termgrove.plans.corpus_index import CorpusIndex
from termgrove.plans.incremental import document_counts, file_counts, updated_file_counts, updated_postings
from termgrove.plans.index_store import StoredIndex, load_index, new_run, run_path, save_index
from termgrove.session import saved_table
from termgrove.sources import feed
from termgrove.sources.postings_text import parse_posting_lines, read_postings, write_hits, write_postings
from termgrove.sources.tables import corpus_feed, read_table


def doc_word_count_job(spark: SparkSession, input_dir: str, output_path: str) -> None:
    """Export ``term#####doc_id<TAB>term_count`` for the current visible corpus."""
    # Saved first: the export reads the counts twice, to check the ids and to write.
    write_postings(saved_table(CorpusIndex.from_tables(spark, input_dir).counts), output_path, "term_count")


def term_frequency_job(spark: SparkSession, input_dir: str, output_path: str) -> None:
    """Export ``term#####doc_id<TAB>tf`` with ``tf = 1 + log10(term_count)``."""
    tf = term_frequency(saved_table(CorpusIndex.from_tables(spark, input_dir).counts))
    write_postings(tf, output_path, "tf")


def tfidf_job(spark: SparkSession, input_dir: str, intermediate_path: str, output_path: str) -> DataFrame:
    """Export TF-IDF weights; keeps the term frequencies as an intermediate table.

    Stage 1 writes ``(term, doc_id, term_count, doc_freq, tf)`` and the corpus size to
    ``intermediate_path``; stage 2 reads them back (the tokens are computed once) and
    writes the weights, which follow from each row. Returns the weights read from the intermediate table.
    """
    idx = CorpusIndex.from_tables(spark, input_dir)
    term_frequency(with_document_frequency(idx.counts)).write.mode("errorifexists").parquet(f"{intermediate_path}/tf")
    idx.n_docs.write.mode("errorifexists").parquet(f"{intermediate_path}/n_docs")
    tf = spark.read.parquet(f"{intermediate_path}/tf")
    n_docs = spark.read.parquet(f"{intermediate_path}/n_docs")
    weights = weights_of(tf, n_docs).select("term", "doc_id", "tfidf")
    write_postings(weights, output_path, "tfidf")
    return weights


def posting_pages_job(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Store the weights of a feed in pages for ranked searches, sorted by term; returns the stored pages."""
    pages = posting_pages(CorpusIndex.from_tables(spark, input_dir).tfidf)
    pages.repartitionByRange("term", "block").sortWithinPartitions("term", "block").write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def index_build_job(spark: SparkSession, input_dir: str, index_root: str, as_of: str | None = None) -> StoredIndex:
    """Build and store the index of the corpus (as of a feed time, or all of the feed)."""
    idx = CorpusIndex.from_tables(spark, input_dir, as_of)
    # Taken before the feed is read: an update from here then counts no change as known
    # that arrived while the build ran.
    feed_time = as_of or feed.latest_arrival(idx.files)
    # Per-file counts are written first; document counts are summed from the written
    # table, so the corpus is tokenized once and later updates can re-read single files.
    # Dealt out in ranges of terms, they are summed, weighted and stored without another shuffle.
    run = new_run()
    counts_path = run_path(index_root, run, "file_counts")
    file_counts(idx.versions, idx.raw_lines).write.parquet(counts_path)
    postings = weighted_postings(document_counts(spark.read.parquet(counts_path).repartitionByRange("term")), idx.n_docs)
    save_index(postings, idx.n_docs, idx.documents, index_root, run, feed_time)
    return load_index(spark, index_root)


def search_job(spark: SparkSession, index_root: str, output_path: str, query: str) -> DataFrame:
    """Score every document of a stored index against one query and export the hits."""
    stored = load_index(spark, index_root)
    hits = search_ops.search(stored.postings.select("term", "doc_id", "tfidf"), query)
    write_hits(hits, output_path)
    return hits


def batch_search_job(spark: SparkSession, index_root: str, queries_dir: str, output_path: str) -> DataFrame:
    """Score every logged query against a stored index in one run; write hits as a table."""
    stored = load_index(spark, index_root)
    hits = search_ops.batch_search(
        stored.postings.select("term", "doc_id", "tfidf"), read_table(spark, queries_dir, "search_log")
    )
    hits.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def phrase_search_job(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Look up every logged query as a phrase in one run; write ``(query, doc_id, occurrences)`` as a table."""
    idx = CorpusIndex.from_tables(spark, input_dir)
    texts = unique_queries(read_table(spark, input_dir, "search_log")).select(F.col("norm_query").alias("query")).dropna().distinct()
    phrase_search(idx.lines, idx.counts, texts).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def incremental_index_update(spark: SparkSession, input_dir: str, index_root: str, to_time: str) -> StoredIndex:
    """Bring the stored index, however it was built, to the feed time ``to_time``.

    Only files whose versions changed since the stored index's own feed time are
    tokenized again. Readers keep the old index until the new one is complete; a rerun
    after a stop starts from the old index again and gives the same result.
    """
    files, lines = corpus_feed(spark, input_dir)
    old = load_index(spark, index_root)
    new_counts, affected, versions = updated_file_counts(old.file_counts, files, lines, old.feed_time, to_time)
    run = new_run()
    counts_path = run_path(index_root, run, "file_counts")
    new_counts.write.parquet(counts_path)
    postings, n_docs, documents = updated_postings(old.postings, spark.read.parquet(counts_path), affected, versions)
    save_index(postings, n_docs, documents, index_root, run, to_time)
    return load_index(spark, index_root)


def corpus_ingest_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the clean documents table and the quarantine of unused lines."""
    files, lines = corpus_feed(spark, input_dir)
    feed.line_quarantine(files, lines).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    feed.documents_table(feed.current_versions(files), lines).write.mode("errorifexists").parquet(
        f"{output_dir}/documents"
    )
    return spark.read.parquet(f"{output_dir}/documents")


def legacy_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every ``index_export`` row parsed: ``source_file, byte_offset, term, doc_id, weight, valid, reason``."""
    raw = read_table(spark, input_dir, "index_export").select("source_file", "byte_offset", "line")
    return parse_posting_lines(raw).drop("line")


def legacy_index_import_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write valid legacy postings as a typed table and invalid lines to a quarantine table."""
    raw = read_table(spark, input_dir, "index_export").select("source_file", "byte_offset", "line")
    parsed = parse_posting_lines(raw)
    parsed.filter("valid").select("source_file", "byte_offset", "term", "doc_id", "weight").write.mode(
        "errorifexists"
    ).parquet(f"{output_dir}/postings")
    parsed.filter(~F.col("valid")).select("source_file", "byte_offset", "line", "reason").write.mode(
        "errorifexists"
    ).parquet(f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/postings")


def legacy_search(legacy: DataFrame, query: str) -> DataFrame:
    """Search valid legacy lines as the old engine did: every matching line adds its weight.

    Terms are compared after case folding; a line repeated in the export counts
    twice. Columns: ``doc_id, score``.
    """
    spark = legacy.sparkSession
    words = search_ops.parse_query(spark, query)
    if not words:
        return legacy.select("doc_id", F.col("weight").alias("score")).limit(0)
    word_table = spark.createDataFrame(words, "word string, query_count long")
    folded = legacy.filter("valid").select(fold_case(F.col("term")).alias("word"), "doc_id", "weight")
    return (
        folded.filter(F.col("word").isin([w for w, _ in words]))
        .join(F.broadcast(word_table), "word")
        .groupBy("doc_id")
        .agg(F.sum(F.col("weight") * F.col("query_count")).alias("score"))
    )


def query_table_search(index: DataFrame, legacy: DataFrame, queries: DataFrame) -> DataFrame:
    """Answer every query of a table with all three searches in one go.

    ``search`` scores the current index, ``feedback`` ranks the 20 best hits after adding the
    first hits' top terms, ``legacy`` sums the matching lines of the older index. Every
    query gives the rows that the search gives for it alone. Columns: ``job, query_id,
    doc_id, score``.
    """
    saved = index.select("term", "doc_id", "tfidf").transform(saved_table)
    old = legacy.filter("valid").select(fold_case(F.col("term")).alias("term"), "doc_id", "weight")
    found = {
        "search": search_ops.batch_search(saved, queries),
        "feedback": feedback.batch_feedback(saved, queries).drop("rank"),
        "legacy": search_ops.batch_search(old, queries, weight_col="weight"),
    }
    search, expanded, older = (hits.select(F.lit(job).alias("job"), "query_id", "doc_id", "score") for job, hits in found.items())
    return search.unionByName(expanded).unionByName(older)


def merged_postings(current: DataFrame, current_docs: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current TF-IDF postings plus legacy postings of documents the corpus lacks.

    A legacy pair seen in several lines keeps its largest weight. Columns: ``term,
    doc_id, weight, origin``.
    """
    old = (
        legacy.filter("valid")
        .join(current_docs.select("doc_id"), "doc_id", "left_anti")
        .groupBy("term", "doc_id")
        .agg(F.max("weight").alias("weight"))
        .withColumn("origin", F.lit("legacy"))
    )
    new = current.select("term", "doc_id", F.col("tfidf").alias("weight"), F.lit("current").alias("origin"))
    return new.unionByName(old)


def merged_index_job(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Write the merged current and legacy index as a table ordered by term."""
    idx = CorpusIndex.from_tables(spark, input_dir)
    merged = merged_postings(idx.tfidf, idx.documents, legacy_postings(spark, input_dir))
    merged.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id").write.mode(
        "errorifexists"
    ).parquet(output_path)
    return spark.read.parquet(output_path)


def index_export_roundtrip(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Export the TF-IDF index as text postings and read it back with the legacy rule."""
    weights = CorpusIndex.from_tables(spark, input_dir).tfidf
    write_postings(weights, output_path, "tfidf")
    back = read_postings(spark, output_path)
    return back.select("term", "doc_id", F.col("weight").alias("tfidf"))


def query_log_validation_job(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Write flagged query log rows (duplicates, null and word-less queries) to a quarantine table."""
    flagged_rows(read_table(spark, input_dir, "search_log")).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)
