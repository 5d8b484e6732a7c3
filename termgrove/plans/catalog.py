"""Named queries over a tables folder.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs from
that folder and returns a lazy DataFrame. Parameterised queries use the defaults
below; the underlying operators take any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.text import query_words
from termgrove.operators import evaluation, feedback, history, hit_lines, learning, phrases, posting_pages, query_log, similarity, spelling, stats
from termgrove.operators import search as search_ops
from termgrove.operators.tokenize import dealt_by_document, tokenize_documents, tokenize_lines
from termgrove.operators.weights import (
    corpus_size as corpus_size_op,
    doc_word_count,
    document_frequency as document_frequency_op,
    inverse_document_frequency as idf_op,
    inverted_index as inverted_index_op,
    term_frequency,
    weighted_postings,
)
from termgrove.operators.weights import collection_weights
from termgrove.plans import growth, incremental, jobs
from termgrove.plans.corpus_index import CorpusIndex
from termgrove.session import fresh_work_path
from termgrove.sources import feed
from termgrove.sources.postings_text import read_hits, read_postings
from termgrove.sources.tables import corpus_feed, read_table

# Default parameters of the parameterised queries.
DEFAULT_QUERY = "Groul  thaigadöty groul koudovoob, Saigekrease"
DOCUMENTS_QUERY = "tion ble que"
SNAPSHOT_TIME = "2026-04-01T00:00:00Z"
UPDATE_FROM_TIME = "2026-03-01T00:00:00Z"
UPDATE_TO_TIME = "2026-05-01T00:00:00Z"


# --- the corpus ------------------------------------------------------------------


def current_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current, visible version of every file, with its line count."""
    files, lines = corpus_feed(spark, tables_dir)
    return feed.corpus_files_with_line_counts(feed.current_versions(files), lines)


def corpus_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_TIME) -> DataFrame:
    """The corpus as the feed knew it at ``as_of``."""
    files, lines = corpus_feed(spark, tables_dir)
    return feed.corpus_files_with_line_counts(feed.current_versions(files, as_of), lines)


def corpus_documents_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document with its whole text, file and line counts."""
    files, lines = corpus_feed(spark, tables_dir)
    return feed.documents_table(feed.current_versions(files), lines)


def corpus_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines the corpus does not use, with the reason."""
    files, lines = corpus_feed(spark, tables_dir)
    return feed.line_quarantine(files, lines)


def file_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path change history of the feed."""
    return feed.version_history(read_table(spark, tables_dir, "corpus_files"))


# --- terms and weights -----------------------------------------------------------


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term occurrence of the corpus."""
    return CorpusIndex.from_tables(spark, tables_dir).tokens


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents, empty ones included."""
    return CorpusIndex.from_tables(spark, tables_dir).n_docs


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term in each document."""
    return CorpusIndex.from_tables(spark, tables_dir).counts


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scaled term frequency of each posting."""
    return term_frequency(CorpusIndex.from_tables(spark, tables_dir).counts).select("term", "doc_id", "tf")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents containing each term."""
    return document_frequency_op(CorpusIndex.from_tables(spark, tables_dir).counts)


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and idf of each term."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return idf_op(document_frequency_op(idx.counts), idx.n_docs)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of each posting."""
    return CorpusIndex.from_tables(spark, tables_dir).tfidf


def full_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weight of every posting: count, tf, doc_freq, idf, tfidf."""
    return CorpusIndex.from_tables(spark, tables_dir).postings


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One posting list of (doc_id, tf) per term, sorted by document."""
    return inverted_index_op(term_frequency(CorpusIndex.from_tables(spark, tables_dir).counts))


# --- search ----------------------------------------------------------------------


def match_terms(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Postings of the default query's words with their repeat counts."""
    return search_ops.match_terms(CorpusIndex.from_tables(spark, tables_dir).tfidf, query)


def keyword_search(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Score every document against the default query by TF-IDF."""
    return search_ops.search(CorpusIndex.from_tables(spark, tables_dir).tfidf, query)


def search_by_count(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Keyword search weighting each match by its raw count."""
    hits = search_ops.search(CorpusIndex.from_tables(spark, tables_dir).counts, query, "term_count")
    return hits.select("doc_id", F.col("score").cast("double").alias("score"))


def search_by_tf(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Keyword search weighting each match by its log term frequency."""
    return search_ops.search(term_frequency(CorpusIndex.from_tables(spark, tables_dir).counts), query, "tf")


def logged_query_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of every logged query, scored in one job."""
    index = CorpusIndex.from_tables(spark, tables_dir).tfidf
    return search_ops.batch_search(index, read_table(spark, tables_dir, "search_log"))


# --- the shared documents table ---------------------------------------------------


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Dealt out by document whatever the table's size: a file with one large row group
    # would otherwise be tokenized by a single task.
    return dealt_by_document(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def _documents_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _documents(spark, tables_dir)
    counts = doc_word_count(tokenize_documents(docs))
    return weighted_postings(counts, corpus_size_op(docs))


def documents_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights of the shared documents table, one document per row."""
    return _documents_postings(spark, tables_dir).select("term", "doc_id", "term_count", "doc_freq", "tfidf")


def documents_keyword_search(spark: SparkSession, tables_dir: str, query: str = DOCUMENTS_QUERY) -> DataFrame:
    """One keyword query against the shared documents table."""
    return search_ops.search(_documents_postings(spark, tables_dir).select("term", "doc_id", "tfidf"), query)


def benchmark_batch_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage, used as a query, against the shared documents table."""
    index = _documents_postings(spark, tables_dir).select("term", "doc_id", "tfidf")
    passages = read_table(spark, tables_dir, "benchmark").select("item_id", F.col("text").alias("query"))
    return search_ops.batch_search(index, passages, query_id_col="item_id")


# --- corpus statistics -------------------------------------------------------------


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, term occurrences and distinct terms of every document."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return stats.document_lengths(idx.documents, idx.lines.select("doc_id"), idx.counts)


def collection_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences, document frequency and idf of each term."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return stats.collection_term_stats(idx.counts, idx.n_docs)


def top_keywords_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's ten heaviest terms by TF-IDF."""
    return stats.top_keywords(CorpusIndex.from_tables(spark, tables_dir).tfidf, 10)


def stopword_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms found in at least half of all documents."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return stats.stopword_candidates(document_frequency_op(idx.counts), idx.n_docs)


def hapax_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms occurring exactly once in the corpus, with their document."""
    return stats.hapax_terms(CorpusIndex.from_tables(spark, tables_dir).counts)


def index_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the index."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return stats.index_summary(idx.documents, idx.counts)


def collection_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate TF-IDF index per collection folder."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return collection_weights(idx.versions, idx.stretches)


def heavy_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms making up at least one in a thousand occurrences."""
    return stats.heavy_terms(CorpusIndex.from_tables(spark, tables_dir).tokens, 0.001)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terms per collection and overall."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return stats.vocabulary_size_estimates(tokenize_lines(idx.lines, ["collection"]))


def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency of every term (exact counts meet every error bound)."""
    return document_frequency_op(CorpusIndex.from_tables(spark, tables_dir).counts).select(
        "term", F.col("doc_freq").alias("doc_freq_est")
    )


def document_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of document length in term occurrences."""
    return stats.length_quantiles(document_lengths(spark, tables_dir))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of words that stand side by side far more often than chance."""
    return phrases.collocations(CorpusIndex.from_tables(spark, tables_dir).lines.select("line"))


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms entering the vocabulary on each day of file arrival."""
    files, lines = corpus_feed(spark, tables_dir)
    return growth.vocabulary_growth(files, lines)


# --- feed audits and incremental maintenance ------------------------------------------


def term_count_diff(
    spark: SparkSession, tables_dir: str, t1: str = UPDATE_FROM_TIME, t2: str = UPDATE_TO_TIME
) -> DataFrame:
    """Term counts that changed between two feed times."""
    files, lines = corpus_feed(spark, tables_dir)
    return incremental.term_count_changes(files, lines, t1, t2)


def incremental_index_update(
    spark: SparkSession, tables_dir: str, t1: str = UPDATE_FROM_TIME, t2: str = UPDATE_TO_TIME
) -> DataFrame:
    """The index as of ``t2``, reached from a stored index as of ``t1`` by applying changes only."""
    root = fresh_work_path(spark, "index")
    jobs.index_build_job(spark, tables_dir, root, t1)
    return jobs.incremental_index_update(spark, tables_dir, root, t2).postings


def index_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TF-IDF index exported as text postings and read back."""
    return jobs.index_export_roundtrip(spark, tables_dir, fresh_work_path(spark, "export"))


# --- the older text index ----------------------------------------------------------


def legacy_index_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the older export, read back from the tables of postings and of quarantined lines."""
    root = fresh_work_path(spark, "import")
    postings = jobs.legacy_index_import_job(spark, tables_dir, root).withColumn("valid", F.lit(True))
    quarantine = spark.read.parquet(f"{root}/quarantine").select("source_file", "byte_offset", F.lit(False).alias("valid"))
    return postings.unionByName(quarantine, allowMissingColumns=True)


def legacy_index_search(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """A keyword query answered from the older index, summing every matching line."""
    return jobs.legacy_search(jobs.legacy_postings(spark, tables_dir), query)


def merged_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current TF-IDF postings merged with legacy postings of documents the corpus lacks."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return jobs.merged_postings(idx.tfidf, idx.documents, jobs.legacy_postings(spark, tables_dir))


# --- the query log -------------------------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")


def query_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query log rows that batch search skips or counts once, with the reason."""
    return query_log.flagged_rows(_log(spark, tables_dir))


def ranked_search_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every logged query."""
    index = CorpusIndex.from_tables(spark, tables_dir).tfidf
    return search_ops.ranked_batch_search(index, _log(spark, tables_dir), 10)


def paged_search_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every logged query, from stored pages of which only the promising are read."""
    pages = jobs.posting_pages_job(spark, tables_dir, fresh_work_path(spark, "pages"))
    return posting_pages.ranked_page_search(pages, _log(spark, tables_dir), 10)


def zero_hit_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged queries matching no document, with how often they were asked."""
    vocabulary = CorpusIndex.from_tables(spark, tables_dir).counts.select("term")
    return query_log.zero_hit_queries(_log(spark, tables_dir), vocabulary)


def popular_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most asked queries and how many documents each hits."""
    index = CorpusIndex.from_tables(spark, tables_dir).tfidf
    return query_log.popular_queries(_log(spark, tables_dir), index, 100)


def query_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct query: its words and how many the index knows."""
    vocabulary = CorpusIndex.from_tables(spark, tables_dir).counts.select("term")
    return query_log.query_term_coverage(_log(spark, tables_dir), vocabulary)


def approx_query_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per normalized query."""
    return query_log.distinct_users_per_query(_log(spark, tables_dir))


def trending_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent queries of each hour."""
    return query_log.trending_queries(_log(spark, tables_dir), 5)


def query_volume_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries and distinct users per ten-minute window."""
    return query_log.query_volume_windows(_log(spark, tables_dir), 10)


def query_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, split by 30 minutes of inactivity."""
    return query_log.query_sessions(_log(spark, tables_dir), 30)


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query words that the index doesn't know, each with a known term one edit away."""
    return spelling.spelling_suggestions(_log(spark, tables_dir), document_frequency(spark, tables_dir))


def query_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the corpus and number of hits at the moment that each query was asked."""
    return history.replay_query_log(*corpus_feed(spark, tables_dir), _log(spark, tables_dir))


def related_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each query, the five others whose users overlap most with its own."""
    return query_log.related_queries(_log(spark, tables_dir))


# --- saved queries --------------------------------------------------------------------


def saved_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of saved queries."""
    return read_table(spark, tables_dir, "search_queries")


def search_hit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of the saved queries with the line that matches best."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return hit_lines.search_hit_lines(idx.tfidf, idx.lines, saved_queries(spark, tables_dir))


def search_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching files of the saved queries by collection and month of last change."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    words = saved_queries(spark, tables_dir).select("query_id", F.explode(query_words(F.col("query"))).alias("term"))
    return stats.search_facets(idx.versions, idx.lines.select("file_id", "line"), words)


def search_job_query_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword search, feedback search and older-index search for all saved queries."""
    index = CorpusIndex.from_tables(spark, tables_dir).tfidf
    return jobs.query_table_search(index, jobs.legacy_postings(spark, tables_dir), saved_queries(spark, tables_dir))


# --- relevance judgments -------------------------------------------------------------


def _judged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return CorpusIndex.from_tables(spark, tables_dir).tfidf, read_table(spark, tables_dir, "judgments")


def precision_at_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of relevant documents among each topic's top ten hits."""
    return evaluation.precision_at_k(*_judged(spark, tables_dir), 10)


def ndcg_at_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized discounted cumulative gain of each topic's top ten hits."""
    return evaluation.ndcg_at_k(*_judged(spark, tables_dir), 10)


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision per topic and its mean."""
    return evaluation.average_precision(*_judged(spark, tables_dir))


def judgment_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of repeated judgments per topic."""
    return evaluation.judgment_agreement(read_table(spark, tables_dir, "judgments"))


def unjudged_top_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty unjudged hits of each topic, to be judged next."""
    return evaluation.unjudged_top_hits(*_judged(spark, tables_dir), 20)


def rocchio_feedback_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic re-run with a query reweighted from its judged documents."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return evaluation.rocchio_search(idx.tfidf, read_table(spark, tables_dir, "judgments"), idx.documents)


def pseudo_relevance_feedback(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """The default query expanded with the top terms of its best hits."""
    return feedback.pseudo_relevance_feedback(CorpusIndex.from_tables(spark, tables_dir).tfidf, query)


def more_like_this(spark: SparkSession, tables_dir: str, doc_id: str | None = None) -> DataFrame:
    """Documents most similar to one document, found by searching with its keywords.

    Without ``doc_id``, the document is the one with the fewest distinct terms (ties:
    the smallest id): a short document's keywords include common words, so it has
    neighbours, while a long one's top terms are mostly words only it uses.
    """
    index = CorpusIndex.from_tables(spark, tables_dir).tfidf
    if doc_id is None:
        sizes = index.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_terms"))
        seed = sizes.orderBy("n_terms", "doc_id").limit(1).collect()
        if not seed:
            return feedback.more_like_this(index.limit(0), "")
        doc_id = seed[0]["doc_id"]
    return feedback.more_like_this(index, doc_id)


# --- document similarity -------------------------------------------------------------


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the shared documents table with exactly the same term counts."""
    docs = _documents(spark, tables_dir)
    return similarity.exact_duplicates(doc_word_count(tokenize_documents(docs)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of shared documents whose term sets have Jaccard similarity of at least 0.9."""
    docs = _documents(spark, tables_dir)
    return similarity.jaccard_pairs(doc_word_count(tokenize_documents(docs)), threshold)


def similar_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of corpus documents whose TF-IDF vectors have cosine similarity of at least 0.8."""
    return similarity.cosine_pairs(CorpusIndex.from_tables(spark, tables_dir).tfidf, threshold)


# --- learned views -------------------------------------------------------------------


def kmeans_document_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Documents clustered by their normalised TF-IDF vectors."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return learning.kmeans_clusters(idx.tfidf, k)


def latent_topics(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """A few latent topics of the term-by-document matrix, with their top terms."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    return learning.latent_topics(idx.tfidf, k)


def relevance_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A relevance classifier learned from the judgments, scored on held-out pairs too."""
    idx = CorpusIndex.from_tables(spark, tables_dir)
    lengths = stats.document_lengths(idx.documents, idx.lines.select("doc_id"), idx.saved_counts)
    features = learning.relevance_features(idx.tfidf, read_table(spark, tables_dir, "judgments"), lengths)
    return learning.relevance_classifier(features)


# --- jobs run end to end ---------------------------------------------------------------
# Each writes to a fresh folder under the session's checkpoint folder and returns the
# result as read back from what it wrote.


def run_doc_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts exported as text postings and read back."""
    out = fresh_work_path(spark, "counts")
    jobs.doc_word_count_job(spark, tables_dir, out)
    back = read_postings(spark, out)
    return back.select("term", "doc_id", F.col("weight").cast("long").alias("term_count"))


def run_term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequencies exported as text postings and read back."""
    out = fresh_work_path(spark, "tf")
    jobs.term_frequency_job(spark, tables_dir, out)
    return read_postings(spark, out).select("term", "doc_id", F.col("weight").alias("tf"))


def run_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights exported as text postings (via an intermediate TF table) and read back."""
    work = fresh_work_path(spark, "tfidf")
    jobs.tfidf_job(spark, tables_dir, f"{work}/intermediate", f"{work}/out")
    return read_postings(spark, f"{work}/out").select("term", "doc_id", F.col("weight").alias("tfidf"))


def run_index_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index, as read back from its committed version."""
    return jobs.index_build_job(spark, tables_dir, fresh_work_path(spark, "index")).postings


def run_search_job(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """The default query run against a freshly stored index, hits read back from the export."""
    work = fresh_work_path(spark, "search")
    jobs.index_build_job(spark, tables_dir, f"{work}/index")
    jobs.search_job(spark, f"{work}/index", f"{work}/hits", query)
    return read_hits(spark, f"{work}/hits")


def run_batch_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged query scored against a freshly stored index in one run."""
    work = fresh_work_path(spark, "batch")
    jobs.index_build_job(spark, tables_dir, f"{work}/index")
    return jobs.batch_search_job(spark, f"{work}/index", tables_dir, f"{work}/hits")


def run_corpus_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table as written by the ingest job (with its line quarantine)."""
    return jobs.corpus_ingest_job(spark, tables_dir, fresh_work_path(spark, "ingest"))


def run_query_log_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged query log rows as written to the quarantine table."""
    return jobs.query_log_validation_job(spark, tables_dir, fresh_work_path(spark, "log-quarantine"))


def run_merged_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged current and legacy index as written, ordered by term."""
    return jobs.merged_index_job(spark, tables_dir, fresh_work_path(spark, "merged"))


def run_phrase_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold the words of a logged query as a phrase, as written by the job."""
    return jobs.phrase_search_job(spark, tables_dir, fresh_work_path(spark, "phrases"))
