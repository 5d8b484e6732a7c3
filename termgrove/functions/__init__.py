"""Spark column expressions shared by all operators."""

from termgrove.functions.text import (
    TOKEN_PATTERN,
    base_name,
    collection_of,
    fold_case,
    is_visible_corpus_path,
    normalized_query,
    query_words,
)
from termgrove.functions.weights import idf, log_tf

__all__ = [
    "TOKEN_PATTERN",
    "base_name",
    "collection_of",
    "fold_case",
    "idf",
    "is_visible_corpus_path",
    "log_tf",
    "normalized_query",
    "query_words",
]
