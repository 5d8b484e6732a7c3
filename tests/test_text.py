"""Tokenizer, case folding and query parsing rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from termgrove.functions.text import fold_case, normalized_query, query_words
from termgrove.operators.search import parse_query
from termgrove.operators.tokenize import tokenize_documents, tokenize_lines

TOKEN_CASES = [
    ("Hello, World!", ["hello", ",", "world", "!"]),
    ("don't stop", ["don", "'", "t", "stop"]),
    ("snake_case 3.14", ["snake_case", "3", ".", "14"]),
    ("a - - b", ["a", "- -", "b"]),
    ("  indented  ", ["indented"]),
    ("  (x)  ", ["  (", "x", ")  "]),
    ("   ", ["   "]),
    ("*** ***", ["*** ***"]),
    ("end.\n(next", ["end", ".", "(", "next"]),
    ("a\r\nb\rc", ["a", "b", "c"]),
    ("#include <x>", ["#", "include", "<", "x", ">"]),
    ("a ##### b", ["a", "#####", "b"]),
    ("Café ÜBER straße", ["café", "über", "straße"]),
    ("中文 x²", ["中文", "x", "²"]),
    ("a b", ["a", " ", "b"]),
    ("éa", ["éa"]),
    ("\ta\tb\t", ["a", "b"]),
    ("\ufeffhi there", ["hi", "there"]),
    ("ΟΔΟΣ ΣΟΦΟΣ", ["οδοσ", "σοφοσ"]),
    ("İstanbul", ["istanbul"]),
    ("", []),
    (None, []),
]


def _terms_by_doc(df):
    out: dict[int, list[str]] = {}
    for row in df.collect():
        out.setdefault(row["doc_id"], []).append(row["term"])
    return out


def test_document_tokens_follow_the_rules(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "doc_id long, text string")
    got = _terms_by_doc(tokenize_documents(docs).coalesce(1))
    for i, (text, expected) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == expected, repr(text)


def test_line_tokens_cut_lone_carriage_returns_and_drop_leading_bom(spark):
    lines = spark.createDataFrame(
        [("d", "\ufeffOne\rTwo\r"), ("d", None), ("d", "  - x")], "doc_id string, line string"
    )
    terms = [r["term"] for r in tokenize_lines(lines).coalesce(1).collect()]
    assert terms == ["one", "two", "  -", "x"]


def test_case_folding_is_simple_mapping(spark):
    row = spark.range(1).select(fold_case(F.lit("ΑΣ ΣΑ İI")).alias("v")).first()
    assert row["v"] == "ασ σα ii"


@pytest.mark.parametrize(
    "query, words",
    [
        ("Data  Science", [("data", 1), ("science", 1)]),
        ("\tspark spark \n", [("spark", 2)]),
        ("data,", [("data,", 1)]),
        ("", []),
        ("   ", []),
    ],
)
def test_query_parsing(spark, query, words):
    assert parse_query(spark, query) == sorted(words)


def test_normalized_query_and_null(spark):
    df = spark.createDataFrame([(" A  b\tC ",), ("   ",), (None,)], "q string")
    got = [r["n"] for r in df.select(normalized_query(F.col("q")).alias("n")).collect()]
    assert got == ["a b c", None, None]
    sizes = [r["n"] for r in df.select(F.size(query_words(F.col("q"))).alias("n")).collect()]
    assert sizes == [3, 0, 0]


def test_extraction_matches_word_boundary_split(spark):
    """The extraction pattern gives the tokens of Java's word-boundary split, on random text."""
    rng = random.Random(11)
    alphabet = list("ab_Z9 \t.-#'") + ["\u00e9", "\u00a0", "\u0301", "\u00df", "\u0416", "\u4e2d"]
    texts = []
    for i in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14)))
        # A combining mark right after "_" is the one case where the two differ.
        while "_\u0301" in text:
            text = text.replace("_\u0301", "_")
        texts.append((i, text))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    ours = tokenize_documents(docs).groupBy("doc_id").agg(F.collect_list("term").alias("t"))
    split = docs.select(
        "doc_id",
        F.filter(F.split(F.lower(F.col("text")), r"\s*\b\s*"), lambda x: x != "").alias("t"),
    ).filter(F.size("t") > 0)
    # Token order within a document is checked by the fixture cases; compare multisets.
    a = {r["doc_id"]: sorted(r["t"]) for r in ours.collect()}
    b = {r["doc_id"]: sorted(r["t"]) for r in split.collect()}
    assert a == b
