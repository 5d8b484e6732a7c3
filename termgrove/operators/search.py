"""Keyword search over a posting table.

A query is a bag of words: case-folded, split at ASCII white space, empty words
dropped, punctuation kept on words. A document's score is the sum, over the query's
words with repeats counted, of the word's weight in that document. Documents that
match no word are absent; there are no zero rows.

Single query
    The words of one query are a handful of literals. They become an ``IN`` filter
    that reaches the Parquet scan of a stored, term-sorted index (row groups of other
    terms are skipped) and a broadcast of the tiny word table.

Many queries
    A query table is scored in one job. Queries with the same normalized text have the
    same hits, so each distinct text is scored once and the hits are joined back to the
    query ids. Both joins are shuffle joins on their keys unless AQE measures one side
    small; popular texts and frequent terms are skewed keys that AQE's skew-join
    handling splits.

Best hits of many queries
    There can be as many scores as queries times documents, so none is sent on before the
    ranking: postings are dealt out by document, the query words are broadcast in parts of
    bounded size, and a task sums scores in memory, slice by slice, and sends only its
    ``k`` best documents of each query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termgrove.functions.text import normalized_query, query_words
from termgrove.operators.block_scores import best_of_block, postings_by_term
from termgrove.session import cut_lineage

WORDS_PER_PASS = 2_000_000


def parse_query(spark: SparkSession, query: str) -> list[tuple[str, int]]:
    """Words of one query with their repeat counts, parsed by Spark's own expressions.

    The list is bounded by the length of the query string the caller passed in.
    """
    rows = (
        spark.range(1)
        .select(F.explode(query_words(F.lit(query))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("query_count"))
        .collect()
    )
    return sorted((r["word"], int(r["query_count"])) for r in rows)


def _word_table(spark: SparkSession, words: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(words, "term string, query_count long")


def match_terms(index: DataFrame, query: str, weight_col: str = "tfidf", id_col: str = "doc_id") -> DataFrame:
    """Postings whose term is a word of the query: ``(term, id_col, weight_col, query_count)``."""
    spark = index.sparkSession
    words = parse_query(spark, query)
    if not words:
        return index.select("term", id_col, weight_col).limit(0).withColumn(
            "query_count", F.lit(0).cast("long")
        )
    wanted = index.filter(F.col("term").isin([w for w, _ in words])).select("term", id_col, weight_col)
    return wanted.join(F.broadcast(_word_table(spark, words)), "term")


def search(index: DataFrame, query: str, weight_col: str = "tfidf", id_col: str = "doc_id") -> DataFrame:
    """Score every document against one query: ``(id_col, score)``."""
    matched = match_terms(index, query, weight_col, id_col)
    return matched.groupBy(id_col).agg(
        F.sum(F.col(weight_col).cast("double") * F.col("query_count")).alias("score")
    )


def query_word_table(queries: DataFrame, query_col: str = "query") -> DataFrame:
    """Distinct normalized query texts exploded to ``(norm_query, term, query_count)``."""
    texts = queries.select(normalized_query(F.col(query_col)).alias("norm_query")).dropna().distinct()
    return (
        texts.select("norm_query", F.explode(F.split("norm_query", " ")).alias("term"))
        .groupBy("norm_query", "term")
        .agg(F.count(F.lit(1)).alias("query_count"))
    )


def score_texts(index: DataFrame, words: DataFrame, weight_col: str = "tfidf", id_col: str = "doc_id") -> DataFrame:
    """Hits of each distinct query text: ``(norm_query, id_col, score)``."""
    return (
        words.join(index.select("term", id_col, weight_col), "term")
        .groupBy("norm_query", id_col)
        .agg(F.sum(F.col(weight_col).cast("double") * F.col("query_count")).alias("score"))
    )


def batch_search(
    index: DataFrame,
    queries: DataFrame,
    query_id_col: str = "query_id",
    query_col: str = "query",
    weight_col: str = "tfidf",
    id_col: str = "doc_id",
) -> DataFrame:
    """Score a whole table of queries in one job: ``(query_id_col, id_col, score)``.

    A query id that appears more than once is scored once; null and word-less
    queries give no rows.
    """
    keyed = (
        queries.select(query_id_col, normalized_query(F.col(query_col)).alias("norm_query"))
        .dropna(subset=["norm_query"])
        .dropDuplicates([query_id_col])
    )
    hits = score_texts(index, query_word_table(keyed, "norm_query"), weight_col, id_col)
    return keyed.join(hits, "norm_query").select(query_id_col, id_col, "score")


def ranking_score(score: Column) -> Column:
    """Score used for ordering: rounded to 6 decimals so that float noise does not reorder ties."""
    return F.round(score, 6)


def top_k(
    scored: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in the given order, numbered from 1.

    ``row_number`` with a ``<= k`` filter lets Spark insert a partial per-partition
    group limit before the shuffle, so a group with millions of rows sends at most
    ``k`` rows per map partition to its final task.
    """
    if not group_cols:
        # One global ranking: a take-ordered (per-partition top k, then merge) bounds
        # the rows that reach one task to k per partition; numbering k rows is trivial.
        best = scored.orderBy(*order_cols).limit(k)
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return scored.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def rank_hits(hits: DataFrame, group_cols: list[str], k: int, id_col: str = "doc_id") -> DataFrame:
    """Rank hits by rounded score descending, then id ascending; keep ranks 1..k."""
    return top_k(hits, group_cols, [ranking_score(F.col("score")).desc(), F.col(id_col).asc()], k)


def best_hits(
    index: DataFrame,
    words: DataFrame,
    k: int,
    query_col: str = "norm_query",
    count_col: str = "query_count",
    weight_col: str = "tfidf",
    id_col: str = "doc_id",
    words_per_pass: int = WORDS_PER_PASS,
) -> DataFrame:
    """The ``k`` best documents of every query: ``(query_col, id_col, score, rank)``.

    ``words``: ``(query_col, term, count_col)``, each term once a query. About
    ``words_per_pass`` of them are held in memory at a time; more take further passes over
    the postings, each for other queries.
    """
    words = words.select(query_col, "term", F.col(count_col).cast("double").alias("_count")).transform(cut_lineage)
    postings = index.select("term", F.col(id_col), F.col(weight_col).cast("double").alias("weight"))
    passes = -(-words.count() // words_per_pass)
    # A number of its own, as the work grows with the scores and not with the rows read.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = index.schema[id_col].dataType.simpleString()

    def ranked(part: DataFrame) -> DataFrame:
        # Numbers stand for the queries where scores are summed; saved, they stay the same in both uses.
        texts = cut_lineage(part.select(query_col).distinct().withColumn("query", F.monotonically_increasing_id()))
        asked = part.join(texts, query_col).groupBy("term").agg(F.collect_list(F.struct("query", "_count")).alias("_asked"))
        asked = asked.select("term", F.col("_asked.query").alias("queries"), F.col("_asked._count").alias("counts"))
        # Dealt out by document, the postings give whole scores without another shuffle.
        lists = postings.repartition(tasks, id_col).withColumnRenamed(id_col, "id").mapInArrow(postings_by_term, f"term string, ids array<{id_type}>, weights array<double>")
        known = lists.join(F.broadcast(asked), "term").select("ids", "weights", "queries", "counts")
        best = known.mapInArrow(lambda batches: best_of_block(batches, k), f"query long, id {id_type}, score double")
        named = best.join(F.broadcast(texts), "query").select(query_col, F.col("id").alias(id_col), "score")
        return rank_hits(named, [query_col], k, id_col)

    if passes <= 1:
        return ranked(words)
    postings = cut_lineage(postings)
    part_of = F.pmod(F.xxhash64(query_col), F.lit(passes))
    return reduce(DataFrame.unionByName, [cut_lineage(ranked(words.where(part_of == n))) for n in range(passes)])


def ranked_batch_search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    query_id_col: str = "query_id",
    query_col: str = "query",
    weight_col: str = "tfidf",
    id_col: str = "doc_id",
) -> DataFrame:
    """The ``k`` best hits of every query: ``(query_id_col, rank, id_col, score)``.

    Ranking happens once per distinct normalized text (a popular text is ranked once,
    however many times it was asked); the ranked lists are then joined to the ids.
    """
    keyed = (
        queries.select(query_id_col, normalized_query(F.col(query_col)).alias("norm_query"))
        .dropna(subset=["norm_query"])
        .dropDuplicates([query_id_col])
    )
    best = best_hits(index, query_word_table(keyed, "norm_query"), k, weight_col=weight_col, id_col=id_col)
    return keyed.join(best, "norm_query").select(query_id_col, F.col("rank").cast("int"), id_col, "score")
