"""From the file feed to postings: the shared front half of every index job.

``CorpusIndex`` bundles the DataFrames derived from one feed (optionally as of a
feed time). Each attribute is a lazy DataFrame, but for ``saved_counts`` and the
``postings`` made from them, which save the counts when first asked for. The plans it
produces:

* ``versions``: the current visible file versions (aggregate over the feed, one row
  per path);
* ``lines``: the lines of those versions, each ``(file_id, byte_offset)`` once;
  ``stretches``: the same lines, those of a stretch of a file together;
* ``tokens``: one row per term occurrence;
* ``counts``: ``(term, doc_id, term_count)``, combined map-side and dealt out by term;
* ``n_docs``: one row, the corpus size over *all* current documents, empty ones
  included, computed from the versions and not from the tokens;
* ``postings``: the full weighted index.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from termgrove.operators.tokenize import tokenize_lines
from termgrove.operators.weights import corpus_size, counts_by_term, stretch_counts, weights_of, with_document_frequency
from termgrove.session import saved_table
from termgrove.sources.feed import STRETCH, corpus_documents, current_versions, used_lines
from termgrove.sources.tables import corpus_feed


@dataclass
class CorpusIndex:
    """DataFrames of the corpus a feed describes, as of ``as_of`` (all rows when None)."""

    files: DataFrame
    raw_lines: DataFrame
    as_of: Column | str | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, as_of: Column | str | None = None) -> "CorpusIndex":
        files, lines = corpus_feed(spark, tables_dir)
        return cls(files, lines, as_of)

    @cached_property
    def versions(self) -> DataFrame:
        return current_versions(self.files, self.as_of)

    @cached_property
    def documents(self) -> DataFrame:
        return corpus_documents(self.versions)

    @cached_property
    def lines(self) -> DataFrame:
        return used_lines(self.versions, self.raw_lines)

    @cached_property
    def stretches(self) -> DataFrame:
        return used_lines(self.versions, self.raw_lines, STRETCH, with_stretch=True)

    @cached_property
    def tokens(self) -> DataFrame:
        return tokenize_lines(self.stretches.select("doc_id", "line"))

    @cached_property
    def counts(self) -> DataFrame:
        return counts_by_term(stretch_counts(self.stretches, ["doc_id"]))

    @cached_property
    def n_docs(self) -> DataFrame:
        return corpus_size(self.versions)

    @cached_property
    def saved_counts(self) -> DataFrame:
        # Searches need the weights more than once: saved with their document frequencies,
        # the counts give them row by row, and the corpus is tokenized and shuffled once.
        return saved_table(with_document_frequency(self.counts))

    @cached_property
    def postings(self) -> DataFrame:
        return weights_of(self.saved_counts, self.n_docs)

    @cached_property
    def tfidf(self) -> DataFrame:
        return self.postings.select("term", "doc_id", "tfidf")
