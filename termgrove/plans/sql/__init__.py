"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file here is named for what it computes and runs over the input
tables registered as views under their own names. Markers in ``@NAME@`` form are
filled in by :func:`load_sql`: ``@CORPUS@`` with the common table expressions that
resolve the feed into the corpus and its tokens (``cur``, ``ulines``, ``tokens``,
``counts``, ``ndocs``, ``postings``), ``@QUERY_WORDS@`` with ``query_words(term,
query_count)`` of the ``@QUERY@`` literal, ``@TOKEN@`` with the tokenizer pattern,
and other parameters such as ``@WEIGHT@``. Tests compare the Spark queries with these.
"""

from __future__ import annotations

from pathlib import Path

from termgrove.functions.text import TOKEN_PATTERN

_HERE = Path(__file__).parent

# Shared fragments and the markers they replace.
_FRAGMENTS = {
    "@CORPUS@": "corpus_prelude",
    "@QUERY_WORDS@": "query_prelude",
    "@LOG@": "log_prelude",
    "@SAVED@": "saved_prelude",
    "@TOPICS@": "topic_prelude",
    "@LEGACY@": "legacy_prelude",
    "@DOCUMENTS@": "documents_prelude",
}


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def sql_literal(value: str) -> str:
    """A single-quoted SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def load_sql(name: str, **params: str) -> str:
    """The SQL of one file with the corpus prelude, tokenizer pattern and parameters filled in."""
    text = _raw(name)
    for marker, fragment in _FRAGMENTS.items():
        while marker in text:
            before, after = text.split(marker, 1)
            body = _raw(fragment).strip().rstrip(",")
            # A fragment followed by another common table expression needs a comma.
            rest = after.lstrip()
            if rest and not rest.startswith(",") and not rest.upper().startswith("SELECT"):
                body += ","
            text = before + body + after
    params = {"FEED_FILTER": "", **params}
    text = text.replace("@TOKEN@", TOKEN_PATTERN.replace("'", "''"))
    for key, value in params.items():
        text = text.replace(f"@{key}@", value)
    return text


def available() -> list[str]:
    """Names of the reference SQL files (without the shared fragments)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _FRAGMENTS.values())
