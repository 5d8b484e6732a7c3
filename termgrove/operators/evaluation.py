"""Search quality against graded relevance judgments.

Each judged topic's text is run as a keyword query over the TF-IDF index; hits are
ranked by score rounded to 6 decimals descending, then document id. Repeated
judgments of one (topic, document) pair resolve to the latest one (ties: the
higher grade). Relevant means grade >= 1; unjudged documents are not relevant.

Topics are few, but a topic's hit list can be as long as the corpus, so nothing
here sorts a whole topic in one task: top-10 lists use a group limit that Spark
applies before the shuffle, and full ranks come from :func:`global_rank`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.text import query_words
from termgrove.operators.ranking import global_rank
from termgrove.operators.search import batch_search, best_hits, ranking_score, rank_hits, top_k


def topics(judgments: DataFrame) -> DataFrame:
    """Distinct ``(topic_id, topic)`` of the judgments."""
    return judgments.select("topic_id", "topic").dropDuplicates(["topic_id"])


def resolved_grades(judgments: DataFrame) -> DataFrame:
    """One grade per ``(topic_id, doc_id)``: the latest judgment, ties to the higher grade."""
    return judgments.groupBy("topic_id", F.col("doc_name").alias("doc_id")).agg(
        F.max(F.struct("judged_at", "grade")).grade.alias("grade")
    )


def topic_hits(index: DataFrame, judgments: DataFrame) -> DataFrame:
    """Hits of every topic's text: ``(topic_id, doc_id, score)``."""
    return batch_search(index, topics(judgments), query_id_col="topic_id", query_col="topic")


def _gain(grade):
    return F.pow(F.lit(2.0), grade) - F.lit(1.0)


def _discount(rank):
    return F.log2(rank.cast("double") + F.lit(1.0))


def precision_at_k(index: DataFrame, judgments: DataFrame, k: int = 10) -> DataFrame:
    """Share of relevant documents among each topic's top ``k`` hits (divided by ``k`` always).

    Columns: ``topic_id, n_relevant_top, precision``.
    """
    best = rank_hits(topic_hits(index, judgments), ["topic_id"], k)
    rel = best.join(resolved_grades(judgments), ["topic_id", "doc_id"], "left").groupBy("topic_id").agg(
        F.count(F.when(F.col("grade") >= 1, F.lit(1))).alias("n_relevant_top")
    )
    return topics(judgments).select("topic_id").join(rel, "topic_id", "left").select(
        "topic_id",
        F.coalesce(F.col("n_relevant_top"), F.lit(0)).cast("long").alias("n_relevant_top"),
        (F.coalesce(F.col("n_relevant_top"), F.lit(0)) / F.lit(float(k))).alias("precision"),
    )


def ndcg_at_k(index: DataFrame, judgments: DataFrame, k: int = 10) -> DataFrame:
    """Normalized discounted cumulative gain over each topic's top ``k`` hits.

    Gain ``2^grade - 1``, discount ``log2(rank + 1)``; the ideal list is the topic's
    judged grades sorted descending (documents absent from the corpus included).
    Columns: ``topic_id, dcg, ideal_dcg, ndcg``.
    """
    grades = resolved_grades(judgments)
    best = rank_hits(topic_hits(index, judgments), ["topic_id"], k)
    dcg = (
        best.join(grades, ["topic_id", "doc_id"], "left")
        .groupBy("topic_id")
        .agg(F.sum(_gain(F.coalesce(F.col("grade"), F.lit(0))) / _discount(F.col("rank"))).alias("dcg"))
    )
    ideal_list = top_k(grades, ["topic_id"], [F.col("grade").desc(), F.col("doc_id").asc()], k)
    ideal = ideal_list.groupBy("topic_id").agg(
        F.sum(_gain(F.col("grade")) / _discount(F.col("rank"))).alias("ideal_dcg")
    )
    dcg_col = F.coalesce(F.col("dcg"), F.lit(0.0))
    ideal_col = F.coalesce(F.col("ideal_dcg"), F.lit(0.0))
    return (
        topics(judgments)
        .select("topic_id")
        .join(dcg, "topic_id", "left")
        .join(ideal, "topic_id", "left")
        .select(
            "topic_id",
            dcg_col.alias("dcg"),
            ideal_col.alias("ideal_dcg"),
            F.when(ideal_col > 0, dcg_col / ideal_col).otherwise(F.lit(0.0)).alias("ndcg"),
        )
    )


def average_precision(index: DataFrame, judgments: DataFrame) -> DataFrame:
    """Average precision per topic over the full ranked hit list, plus the mean (MAP).

    ``R`` counts the topic's relevant judged documents, including ones absent from
    the corpus. The MAP row has a null ``topic_id`` and the total ``n_relevant``.
    Columns: ``topic_id, n_relevant, ap``.
    """
    grades = resolved_grades(judgments)
    relevant = grades.filter(F.col("grade") >= 1)
    n_rel = relevant.groupBy("topic_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    hits = topic_hits(index, judgments)
    ranked = global_rank(hits, ["topic_id"], [ranking_score(F.col("score")).desc(), F.col("doc_id").asc()])
    rel_hits = ranked.join(relevant.select("topic_id", "doc_id"), ["topic_id", "doc_id"])
    # Only relevant hits (bounded by the judgments) are numbered per topic here.
    nth = F.row_number().over(Window.partitionBy("topic_id").orderBy("rank"))
    ap_sum = rel_hits.select("topic_id", (nth / F.col("rank")).alias("p")).groupBy("topic_id").agg(
        F.sum("p").alias("p_sum")
    )
    per_topic = (
        topics(judgments)
        .select("topic_id")
        .join(n_rel, "topic_id", "left")
        .join(ap_sum, "topic_id", "left")
        .select(
            "topic_id",
            F.coalesce(F.col("n_relevant"), F.lit(0)).cast("long").alias("n_relevant"),
            F.when(F.col("n_relevant") > 0, F.coalesce(F.col("p_sum"), F.lit(0.0)) / F.col("n_relevant"))
            .otherwise(F.lit(0.0))
            .alias("ap"),
        )
    )
    mean = per_topic.agg(
        F.lit(None).cast("long").alias("topic_id"),
        F.sum("n_relevant").cast("long").alias("n_relevant"),
        F.avg("ap").alias("ap"),
    )
    return per_topic.unionByName(mean)


def unjudged_top_hits(index: DataFrame, judgments: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` hits of each topic that have no judgment for that topic.

    ``search_rank`` is the hit's rank among all hits: its place among the unjudged
    ones plus the judged hits ranked above it (judged hits are bounded by the
    judgments, so that count is a small join). Columns: ``topic_id, pool_rank,
    doc_id, search_rank, score``.
    """
    judged = judgments.select("topic_id", F.col("doc_name").alias("doc_id")).distinct()
    hits = topic_hits(index, judgments).withColumn("rs", ranking_score(F.col("score")))
    order = [F.col("rs").desc(), F.col("doc_id").asc()]
    pool = top_k(hits.join(judged, ["topic_id", "doc_id"], "left_anti"), ["topic_id"], order, k)
    judged_hits = hits.join(judged, ["topic_id", "doc_id"], "left_semi").select(
        "topic_id", F.col("doc_id").alias("j_doc"), F.col("rs").alias("j_rs")
    )
    above = (
        pool.select("topic_id", "doc_id", "rs")
        .join(judged_hits, "topic_id")
        .filter((F.col("j_rs") > F.col("rs")) | ((F.col("j_rs") == F.col("rs")) & (F.col("j_doc") < F.col("doc_id"))))
        .groupBy("topic_id", "doc_id")
        .agg(F.count(F.lit(1)).alias("n_above"))
    )
    return pool.join(above, ["topic_id", "doc_id"], "left").select(
        "topic_id",
        F.col("rank").cast("int").alias("pool_rank"),
        "doc_id",
        (F.col("rank") + F.coalesce(F.col("n_above"), F.lit(0))).cast("int").alias("search_rank"),
        "score",
    )


def rocchio_search(
    index: DataFrame,
    judgments: DataFrame,
    documents: DataFrame,
    alpha: float = 1.0,
    beta: float = 0.75,
    gamma: float = 0.15,
    k: int = 10,
) -> DataFrame:
    """Re-run each topic with a Rocchio-reweighted query and keep its top ``k`` hits.

    ``q' = alpha*q + beta*mean(relevant vectors) - gamma*mean(non-relevant vectors)``
    over TF-IDF document vectors of judged documents present in the corpus; negative
    components become 0. Documents scoring 0 are not hits. Columns: ``topic_id,
    rank, doc_id, score``.
    """
    grades = resolved_grades(judgments).join(documents.select("doc_id"), "doc_id", "left_semi")
    sized = grades.withColumn("is_rel", F.col("grade") >= 1)
    n_sets = sized.groupBy("topic_id", "is_rel").agg(F.count(F.lit(1)).alias("n_set"))
    coef = F.when(F.col("is_rel"), F.lit(beta)).otherwise(F.lit(-gamma)) / F.col("n_set")
    feedback = (
        sized.join(n_sets, ["topic_id", "is_rel"])
        .join(index.select("term", "doc_id", "tfidf"), "doc_id")
        .groupBy("topic_id", "term")
        .agg(F.sum(coef * F.col("tfidf")).alias("w"))
    )
    original = (
        topics(judgments)
        .select("topic_id", F.explode(query_words(F.col("topic"))).alias("term"))
        .groupBy("topic_id", "term")
        .agg((F.count(F.lit(1)) * F.lit(alpha)).alias("w"))
    )
    query_vec = (
        original.unionByName(feedback)
        .groupBy("topic_id", "term")
        .agg(F.sum("w").alias("w"))
        .filter(F.col("w") > 0)
    )
    weights = index.select("term", "doc_id", "tfidf").filter("tfidf > 0")
    best = best_hits(weights, query_vec, k, query_col="topic_id", count_col="w")
    return best.select("topic_id", F.col("rank").cast("int"), "doc_id", "score")


def judgment_agreement(judgments: DataFrame) -> DataFrame:
    """Per topic: doubly judged documents, and how many agree exactly and on relevance.

    Columns: ``topic_id, n_pairs, n_agree, n_agree_binary``.
    """
    pairs = (
        judgments.groupBy("topic_id", "doc_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("grade").alias("lo"),
            F.max("grade").alias("hi"),
        )
        .filter(F.col("n") > 1)
    )
    return pairs.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("lo") == F.col("hi"), F.lit(1))).alias("n_agree"),
        F.count(F.when((F.col("lo") >= 1) == (F.col("hi") >= 1), F.lit(1))).alias("n_agree_binary"),
    )
