"""Spelling suggestions for query words that the index doesn't know.

A known term is suggested if it is one edit away: one character inserted, removed or
replaced. Near words are not searched for but meet in an equi-join, through the texts that
remain when one character is left out:

* the query word without a character is the term (``dataa``, ``data``);
* the term without a character is the query word (``dta``, ``data``);
* both without the character at the same place are equal (``dato``, ``data``).

All terms under one such key are equally near to every query word that has the key, so each
key keeps only its best term before the join: no key pairs many words with many terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.functions.text import query_words
from termgrove.operators.joins import checked_side
from termgrove.session import cut_lineage

#: Terms that can be suggested: words, not punctuation.
SUGGESTED_TERM = r"\A[\p{L}\p{Nd}_\p{Mn}]+\z"

_REMOVED, _INSERTED = 0, -1  # kinds of keys; a replaced character's key has its place, from 1 on


def _key(kind: Column | int, text: Column) -> Column:
    # Hashed, as the remaining texts of a very long word would take the square of its length.
    return F.struct((kind if isinstance(kind, Column) else F.lit(kind)).cast("int").alias("kind"), F.unhex(F.md5(text.cast("binary"))).alias("rest"))


def _without_one(word: Column, key_of) -> Column:
    """Keys of a word with each of its characters left out in turn."""
    rest = lambda place: F.concat(F.substring(word, F.lit(1), place - 1), F.substring(word, place + 1, F.length(word)))
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda place: key_of(place, rest(place)))


def _edit_keys(word: Column, shorter: int, same: int) -> Column:
    replaced = _without_one(word, _key)
    return F.concat(replaced, _without_one(word, lambda _, rest: _key(shorter, rest)), F.array(_key(same, word)))


def unknown_words(log: DataFrame, terms: DataFrame) -> DataFrame:
    """Words of logged queries that equal no term, with the number of queries that have them: ``(word, n_queries)``."""
    queries = log.select("query_id", "query").dropDuplicates(["query_id"])
    words = queries.select(F.explode(F.array_distinct(query_words(F.col("query")))).alias("word"))
    asked = words.groupBy("word").agg(F.count("*").alias("n_queries"))
    return asked.join(terms.select(F.col("term").alias("word")), "word", "left_anti")


def suggest_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """The best term one edit away from each word, for words that have one: ``(word, suggestion, doc_freq)``.

    ``terms``: ``(term, doc_freq)`` without the words themselves. The term found in most
    documents wins, then the byte-wise smallest.
    """
    lengths = words.select(F.explode(F.expr("sequence(length(word) - 1, length(word) + 1)")).alias("size")).distinct()
    near = terms.where(F.col("term").rlike(SUGGESTED_TERM)).withColumn("size", F.length("term")).join(checked_side(lengths), "size", "left_semi")
    best = F.min(F.struct((-F.col("doc_freq")).alias("rank"), "term")).alias("best")
    index = near.select("term", "doc_freq", F.explode(_edit_keys(F.col("term"), _INSERTED, _REMOVED)).alias("key")).groupBy("key").agg(best)
    asked = words.select("word", F.explode(_edit_keys(F.col("word"), _REMOVED, _INSERTED)).alias("key"))
    found = asked.join(index, "key").groupBy("word").agg(F.min("best").alias("best"))
    return found.select("word", F.col("best.term").alias("suggestion"), (-F.col("best.rank")).alias("doc_freq"))


def spelling_suggestions(log: DataFrame, doc_freq: DataFrame) -> DataFrame:
    """Every unknown word of the query log with the term that was probably meant.

    ``doc_freq``: ``(term, doc_freq)`` of the index. Columns: ``word, n_queries, suggestion,
    doc_freq``, the last two null for words without a near term.
    """
    terms = doc_freq.select("term", "doc_freq").transform(cut_lineage)
    words = unknown_words(log, terms).transform(cut_lineage)
    return words.join(suggest_terms(words, terms), "word", "left").select("word", "n_queries", "suggestion", "doc_freq")
