"""Column expressions for text: case folding, line cutting, tokens and query words.

Everything here returns a pyspark ``Column`` built from Spark's own functions, so it
runs inside whole-stage codegen and needs no Python worker.

Word-boundary rules of the tokenizer
------------------------------------
* A *word* is a maximal run of letters, decimal digits and ``_``; combining marks
  (``\\p{Mn}``) continue a word but never start one. Every word is a term.
* Every stretch of non-word characters before, between or after words is also a
  term, once ASCII blanks (space, TAB, VT, FF) are trimmed from the ends that touch a
  word. Empty stretches are dropped.
* A line piece without any word is one term, unchanged, if it is not empty.
* Tokens never cross a line break.

These rules are expressed as a single extraction pattern, :data:`TOKEN_PATTERN`, so
that tokenizing is one linear ``regexp_extract_all`` per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes of the tokenizer (Java and RE2 regex syntax alike).
WORD_START = r"[\p{L}\p{Nd}_]"
WORD_CONTINUE = r"[\p{L}\p{Nd}_\p{Mn}]"
NON_WORD = r"[^\p{L}\p{Nd}_]"
NON_WORD_NON_BLANK = r"[^\p{L}\p{Nd}_ \t\x0B\f]"

# Alternatives, tried in order at each position:
#   a word; a whole piece without words; the stretch opening a piece (outer blanks
#   kept, blanks touching the word trimmed); the stretch closing a piece; a stretch
#   between two words (trimmed on both sides).
TOKEN_PATTERN = (
    f"{WORD_START}{WORD_CONTINUE}*"
    f"|\\A{NON_WORD}+\\z"
    f"|\\A{NON_WORD}*{NON_WORD_NON_BLANK}"
    f"|{NON_WORD_NON_BLANK}{NON_WORD}*\\z"
    f"|{NON_WORD_NON_BLANK}(?:{NON_WORD}*{NON_WORD_NON_BLANK})?"
)

# Line breaks of a whole text: CRLF, lone CR, LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"

# ASCII white space that separates query words: space, TAB, LF, VT, FF, CR.
QUERY_SPLIT_PATTERN = r"[ \t\n\x0B\f\r]+"

BYTE_ORDER_MARK = "\ufeff"


def fold_case(text: Column) -> Column:
    """Lower-case character by character with Unicode's simple mapping.

    Spark's ``lower`` follows Java's full mapping, which turns a word-final capital
    sigma into the final form and dotted capital I into two characters. Mapping
    those two letters first makes the result the simple, context-free mapping.
    """
    # Capital sigma to small sigma, dotted capital I to i; then Spark's lower.
    without_context = F.replace(F.replace(text, F.lit("\u03a3"), F.lit("\u03c3")), F.lit("\u0130"), F.lit("i"))
    return F.lower(without_context)


def drop_leading_bom(line: Column) -> Column:
    """Remove one byte-order mark at the start of a line."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 1 << 30)).otherwise(line)


def line_pieces(line: Column) -> Column:
    """Array of the pieces of a raw line cut at every CR (a lone CR is a line break)."""
    return F.split(F.coalesce(line, F.lit("")), "\r")


def text_lines(text: Column) -> Column:
    """Array of the lines of a whole text, cut at LF, CRLF or CR; null text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), LINE_BREAK_PATTERN)


def piece_terms(piece: Column) -> Column:
    """Array of the terms of one line piece (no line breaks inside)."""
    return F.regexp_extract_all(fold_case(piece), F.lit(TOKEN_PATTERN), 0)


def query_words(query: Column) -> Column:
    """Array of a query's words: case-folded, split at ASCII white space, empties dropped.

    Punctuation stays part of a word, so ``data,`` is one word that only matches the
    term ``data,``. A null query has no words.
    """
    parts = F.split(fold_case(F.coalesce(query, F.lit(""))), QUERY_SPLIT_PATTERN)
    return F.filter(parts, lambda w: w != F.lit(""))


def normalized_query(query: Column) -> Column:
    """Query words joined by one space; null when the query has no words."""
    words = query_words(query)
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path, unchanged."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def collection_of(path: Column) -> Column:
    """Collection folder of a corpus path ``/corpus/<collection>/...``."""
    return F.regexp_extract(path, r"^/corpus/([^/]+)/", 1)


def is_visible_corpus_path(path: Column) -> Column:
    """True for ``/corpus/<collection>/<name>`` where name does not start with ``_`` or ``.``."""
    return path.rlike(r"^/corpus/[^/]+/[^/_.][^/]*$")
