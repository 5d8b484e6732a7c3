"""Analytics over the search engine's query log.

The log ``(query_id, issued_at, logged_at, user_id, query)`` has repeated rows (a
query id logged twice is one query), null and blank queries, anonymous users (null
``user_id``), a few very popular query texts and one very active crawler account.

A query's *normalized text* is its words (case-folded, split at ASCII white space,
empties dropped) joined by one space; word-less queries have none. Every count
below is a distinct count combined map-side (``(key, query_id)`` pairs first), so a
popular text or a hot user is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.text import normalized_query, query_words
from termgrove.operators.search import query_word_table, score_texts, top_k
from termgrove.session import cut_lineage


def unique_queries(log: DataFrame) -> DataFrame:
    """One row per query id (copies of a logged row count once), with ``norm_query``."""
    return log.dropDuplicates(["query_id"]).withColumn("norm_query", normalized_query(F.col("query")))


def flagged_rows(log: DataFrame) -> DataFrame:
    """Log rows batch search skips or counts once, with the first reason that applies.

    ``duplicate``: a further copy of an identical row (one copy of each set stays
    unflagged as duplicate); ``null_query``: the query is null; ``no_words``: the
    query has no words. Columns: ``query_id, logged_at, reason``.
    """
    grouped = log.groupBy("query_id").agg(
        F.first("logged_at").alias("logged_at"),
        F.first("query").alias("query"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    first_copy = grouped.select(
        "query_id",
        "logged_at",
        F.when(F.col("query").isNull(), F.lit("null_query"))
        .when(F.size(query_words(F.col("query"))) == 0, F.lit("no_words"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())
    copies = grouped.filter(F.col("n_copies") > 1).select(
        "query_id",
        "logged_at",
        F.explode(F.sequence(F.lit(2), F.col("n_copies"))).alias("copy"),
    ).select("query_id", "logged_at", F.lit("duplicate").alias("reason"))
    return first_copy.unionByName(copies)


def query_text_stats(log: DataFrame) -> DataFrame:
    """Per normalized query: distinct query ids and distinct non-null users.

    Columns: ``query, n_queries, n_users``.
    """
    uq = unique_queries(log).filter(F.col("norm_query").isNotNull())
    return uq.groupBy(F.col("norm_query").alias("query")).agg(
        F.count(F.lit(1)).alias("n_queries"), F.count_distinct("user_id").alias("n_users")
    )


def distinct_users_per_query(log: DataFrame) -> DataFrame:
    """Distinct non-null users of every normalized query (0 when only anonymous).

    Counted exactly from ``(query, user)`` pairs; the pairs are combined map-side, so
    the cost is one shuffle of distinct pairs. Columns: ``query, users_est``.
    """
    return query_text_stats(log).select("query", F.col("n_users").alias("users_est"))


def query_term_coverage(log: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per distinct normalized query: words (with repeats) and how many the index knows.

    ``vocabulary``: distinct ``term`` of the index. Columns: ``query, n_words, n_known``.
    """
    texts = unique_queries(log).select(F.col("norm_query").alias("query")).dropna().distinct()
    words = texts.select("query", F.explode(F.split("query", " ")).alias("term"))
    known = vocabulary.select("term").distinct().withColumn("known", F.lit(1))
    return (
        words.join(known, "term", "left")
        .groupBy("query")
        .agg(F.count(F.lit(1)).alias("n_words"), F.count("known").alias("n_known"))
    )


def zero_hit_queries(log: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Normalized queries none of whose words is an index term, with how often asked.

    Columns: ``query, n_queries, n_users``.
    """
    coverage = query_term_coverage(log, vocabulary).filter(F.col("n_known") == 0).select("query")
    return query_text_stats(log).join(coverage, "query", "left_semi")


def popular_queries(log: DataFrame, index: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most asked normalized queries and how many documents each hits.

    Ranked by distinct query ids descending, then text. Only the ``k`` winning texts
    are searched. Columns: ``rank, query, n_queries, n_users, n_hits``.
    """
    best = top_k(query_text_stats(log), [], [F.col("n_queries").desc(), F.col("query").asc()], k)
    words = query_word_table(best.select(F.col("query").alias("q")), "q")
    hits = score_texts(index, words).groupBy(F.col("norm_query").alias("query")).agg(
        F.count(F.lit(1)).alias("n_hits")
    )
    return best.join(hits, "query", "left").select(
        F.col("rank").cast("int"),
        "query",
        "n_queries",
        "n_users",
        F.coalesce(F.col("n_hits"), F.lit(0)).cast("long").alias("n_hits"),
    )


def query_volume_windows(log: DataFrame, minutes: int = 10) -> DataFrame:
    """Distinct queries and users per tumbling window of issue time (UTC, hour-aligned).

    All rows count, null and blank queries included. Columns: ``window_start,
    n_queries, n_users``.
    """
    return (
        log.groupBy(F.window("issued_at", f"{minutes} minutes").start.alias("window_start"))
        .agg(F.count_distinct("query_id").alias("n_queries"), F.count_distinct("user_id").alias("n_users"))
    )


def merge_activity(stretches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions from stretches of activity, which may overlap and come from any number of runs."""
    start, gap = F.unix_micros("session_start"), gap_minutes * 60_000_000
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    earlier = F.max(F.unix_micros("session_end")).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = stretches.withColumn("opens", F.when(start - earlier <= gap, 0).otherwise(1))
    numbered = opened.withColumn("session", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_queries").alias("n_queries")
    ).drop("session")


def related_queries(log: DataFrame, k: int = 5, min_users: int = 2) -> DataFrame:
    """For each query, the ``k`` others whose users overlap most with its own.

    ``share`` is the number of users who sent both, ``n_users``, over those who sent either.
    Anonymous rows are left out. Columns: ``query, rank, related, n_users, share``.

    Pairs of queries come about per user, as the square of the queries that a user sent. The
    most active account would make most of them, for nothing: a pair needs a second user,
    who brings it up as well. So that account's pairs are not listed; whether it sent both
    queries is looked up for the pairs of all others.
    """
    sent = log.where("user_id IS NOT NULL").select("user_id", normalized_query(F.col("query")).alias("query")).dropna().distinct().transform(cut_lineage)
    busiest = sent.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").select("user_id").first()
    top = F.col("user_id") == F.lit(busiest["user_id"] if busiest else None)
    users = sent.groupBy("query").agg(F.count("*").alias("n_senders"), F.max(F.coalesce(top, F.lit(False)).cast("int")).alias("by_top")).transform(cut_lineage)
    others = sent.where(~top)
    pairs = others.join(others.withColumnRenamed("query", "related"), "user_id").where("query < related")
    shared = pairs.groupBy("query", "related").agg(F.count("*").alias("n_shared"))
    related_users = users.toDF("related", "related_senders", "related_by_top")
    n_users = F.col("n_shared") + F.col("by_top") * F.col("related_by_top")
    counted = shared.join(users, "query").join(related_users, "related").withColumn("n_users", n_users).where(F.col("n_users") >= min_users)
    counted = counted.withColumn("share", F.col("n_users") / (F.col("n_senders") + F.col("related_senders") - F.col("n_users")))
    ends = F.array(F.struct("query", "related"), F.struct(F.col("related").alias("query"), F.col("query").alias("related")))
    both_ways = counted.select(F.inline(ends), "n_users", "share")
    best = top_k(both_ways, ["query"], [F.desc("share"), F.desc("n_users"), F.asc("related")], k)
    return best.select("query", F.col("rank").cast("int"), "related", "n_users", "share")
