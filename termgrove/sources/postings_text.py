"""The text postings format: ``term#####doc_id<TAB>weight``, one posting per line.

This format is for import and export only; the engine's own index is Parquet.

Reading follows one rule everywhere: the weight is the text after the line's
**last** TAB (one trailing CR removed) and must be a finite decimal number; the key
before it must contain ``#####``; the term is the text before the key's **last**
``#####`` and the document id the text after it, both non-empty, the id without TAB.
Parsing from the right is what makes terms that hold ``#``, blanks, TABs or
``#####`` itself read back unchanged.

Writing sorts lines byte-wise by ``term#####doc_id`` with a range-partitioned global
sort, so part files are in order and each is sorted.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.sources.tables import read_if_written

KEY_SEPARATOR = "#####"

# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Folder, inside an export, of the table that says which terms each file holds.
_TERM_RANGES = "_term_ranges"

# Split a hits line at its last TAB (greedy prefix).
_LINE_PATTERN = r"(?s)^(.*)\t([^\t]*)$"


def posting_key(term: Column, doc_id: Column) -> Column:
    """The sort key and left part of a posting line."""
    return F.concat(term, F.lit(KEY_SEPARATOR), doc_id.cast("string"))


def unreadable_doc_id(doc_id: Column) -> Column:
    """True for ids that could not be read back: empty, leading ``#``, ``#####``, TAB or a line break."""
    text = doc_id.cast("string")
    return (
        text.isNull()
        | (text == "")
        | text.startswith("#")
        | text.contains(KEY_SEPARATOR)
        | text.rlike("[\t\r\n]")
    )


def check_exportable(postings: DataFrame, id_col: str = "doc_id") -> None:
    """Raise ``ValueError`` if any document id cannot be read back from the text format."""
    bad = postings.select(id_col).filter(unreadable_doc_id(F.col(id_col))).distinct().limit(5).collect()
    if bad:
        raise ValueError(f"document ids cannot be exported as text postings: {[r[0] for r in bad]!r}")


def format_weight(weight: Column) -> Column:
    """Text of a weight: integers as digits, doubles in Java's round-trip notation."""
    return weight.cast("string")


def posting_lines(postings: DataFrame, weight_col: str, id_col: str = "doc_id") -> DataFrame:
    """Lines of a posting table, globally sorted byte-wise by key: one ``value`` column."""
    keyed = postings.select(
        posting_key(F.col("term"), F.col(id_col)).alias("key"), format_weight(F.col(weight_col)).alias("w")
    )
    return keyed.orderBy("key").select(F.concat(F.col("key"), F.lit("\t"), F.col("w")).alias("value"))


def write_postings(postings: DataFrame, path: str, weight_col: str, id_col: str = "doc_id") -> None:
    """Export a posting table as text postings; fails if ``path`` exists or an id is unreadable."""
    check_exportable(postings, id_col)
    posting_lines(postings, weight_col, id_col).write.mode("errorifexists").text(path)


def write_hits(hits: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Export search hits as ``doc_id<TAB>score`` lines sorted by document id; fails if ``path`` exists."""
    hits.orderBy(id_col).select(
        F.concat(F.col(id_col).cast("string"), F.lit("\t"), F.col("score").cast("string")).alias("value")
    ).write.mode("errorifexists").text(path)


def parse_posting_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse raw posting lines; adds ``term, doc_id, weight, valid`` and ``reason``.

    Invalid lines keep their row with null ``term, doc_id, weight``, ``valid`` false
    and the first failing check in ``reason`` (null for valid lines). The line is cut
    at its last TAB and the key at its last separator with plain string functions
    (``substring_index`` and lengths), so parsing is linear and fully code-generated.
    """
    line = F.col(line_col)
    has_tab = F.instr(line, "\t") > 0
    tail = F.substring_index(line, "\t", -1)
    key = F.substring(line, F.lit(1), F.length(line) - F.length(tail) - F.lit(1))
    raw_weight = F.when(tail.endswith("\r"), F.substring(tail, F.lit(1), F.length(tail) - F.lit(1))).otherwise(tail)
    parts = lines.select(
        "*",
        has_tab.alias("_has_tab"),
        key.alias("_key"),
        raw_weight.alias("_raw_weight"),
    ).select(
        "*",
        F.substring_index("_key", KEY_SEPARATOR, -1).alias("_doc"),
        F.when(F.col("_raw_weight").rlike(DECIMAL_PATTERN), F.col("_raw_weight").try_cast("double")).alias("_num"),
    ).select(
        "*",
        F.substring(
            F.col("_key"), F.lit(1), F.length("_key") - F.length("_doc") - F.lit(len(KEY_SEPARATOR))
        ).alias("_term"),
    )
    num = F.col("_num")
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    reason = (
        F.when(F.col(line_col).isNull() | ~F.col("_has_tab"), F.lit("no_tab"))
        .when(~finite, F.lit("bad_weight"))
        .when(~F.col("_key").contains(KEY_SEPARATOR), F.lit("no_separator"))
        .when(F.col("_term") == "", F.lit("empty_term"))
        .when(F.col("_doc") == "", F.lit("empty_doc_id"))
        .when(F.col("_doc").contains("\t"), F.lit("tab_in_doc_id"))
    )
    checked = parts.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return checked.select(
        *lines.columns,
        F.when(valid, F.col("_term")).alias("term"),
        F.when(valid, F.col("_doc")).alias("doc_id"),
        F.when(valid, num).alias("weight"),
        valid.alias("valid"),
        "reason",
    )


def read_postings(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text posting files written by :func:`write_postings`: ``(term, doc_id, weight)``.

    A written export must be fully readable, so a malformed line fails the query that
    reads it (``raise_error``), in the same single pass over the files.
    """
    raw = spark.read.text(paths if isinstance(paths, list) else [paths]).withColumnRenamed("value", "line")
    parsed = parse_posting_lines(raw)
    guard = F.when(
        ~F.col("valid"), F.raise_error(F.concat(F.lit("malformed posting line: "), F.col("line")))
    )
    return parsed.select("term", "doc_id", F.coalesce(guard.cast("double"), F.col("weight")).alias("weight"))


def write_term_ranges(spark: SparkSession, path: str) -> None:
    """Note the first and last term of each file of an export, in a small table inside its folder.

    The export is sorted, so a search can tell from the table which files may hold a word.
    Readers of the text files don't see the table, as its name starts with ``_``.
    """
    raw = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))
    terms = parse_posting_lines(raw).filter("valid").groupBy("file")
    terms.agg(F.min("term").alias("first"), F.max("term").alias("last")).coalesce(1).write.parquet(f"{path}/{_TERM_RANGES}")


def files_with_terms(spark: SparkSession, path: str, terms: DataFrame, max_terms: int = 10_000) -> list[str]:
    """The files of an export that may hold one of the terms; all of them if it has no table of ranges.

    Only the ranges, one short row per file, and up to ``max_terms`` distinct terms are
    compared on the driver. More terms than that are taken to need every file.
    """
    ranges = read_if_written(spark, f"{path}/{_TERM_RANGES}", "file string, first string, last string")
    wanted = sorted(r["term"].encode() for r in terms.select("term").distinct().limit(max_terms + 1).collect())
    if ranges is None or len(wanted) > max_terms:
        return [path]
    found = []
    for row in ranges.orderBy("file").collect():
        at = bisect_left(wanted, row["first"].encode())
        if at < len(wanted) and wanted[at] <= row["last"].encode():
            found.append(f"{path}/{row['file']}")
    return found


def read_hits(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``doc_id<TAB>score`` lines back: ``(doc_id, score)``."""
    raw = spark.read.text(paths if isinstance(paths, list) else [paths])
    return raw.select(
        F.regexp_extract("value", _LINE_PATTERN, 1).alias("doc_id"),
        F.regexp_extract("value", _LINE_PATTERN, 2).cast("double").alias("score"),
    )
