"""Dropping lines that many documents repeat, keeping each in one document.

Lines are compared by key: blanks stripped at both ends, A-Z in lower case. A key's
documents are put in order from the largest id down; the first keeps its lines.
Three documents of a key tell all there is to know (is it repeated often enough, and
which document is first), so Spark cuts every key to its first three before it
shuffles, and a line that a third of all documents hold costs no more than another.

What comes back per document is a bitmap of the lines to drop, in words of 64 lines,
of which only those with a dropped line are stored. Texts are cut only at the end.
Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termgrove.session import cut_lineage
from termgrove.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_BLANKS = "\t\n\x0b\x0c\r "
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _UPPER.lower())


def text_key() -> Column:
    """Tells apart the texts of rows that share a ``doc_id``."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(doc_id, text_key, dropped)`` for texts that lose lines; ``text_key`` is :func:`text_key` of the text.

    ``dropped`` maps a word number to 64 bits; bit ``i`` of word ``w`` stands for line
    ``64 * w + i``. A line is dropped when its key has ``min_chars`` code points or more,
    at least ``min_documents`` documents hold the key, and a larger ``doc_id`` does too.
    Rows without a ``doc_id`` neither lose lines nor count as holders; rows with the
    same ``doc_id`` count as one document, but each text loses its own lines.
    """
    lines = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", text_key().alias("text_key"), F.posexplode(F.transform(text_lines(F.col("text")), line_key)).alias("line", "key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_key", "line", F.xxhash64("key").alias("key"), F.xxhash64(F.lit(1), F.reverse("key")).alias("check"))
    )
    holders = lines.groupBy("key", "check", "doc_id").agg(F.count("*").alias("n"))
    by_key = Window.partitionBy("key", "check").orderBy(F.desc("doc_id"))
    first = holders.withColumn("place", F.row_number().over(by_key)).where(F.col("place") <= min_documents)
    repeated = cut_lineage(  # saved, so that the join can be broadcast or split by its measured size
        first.groupBy("key", "check")
        .agg(F.max("doc_id").alias("keeper"), F.max("place").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    words = (
        lines.join(repeated, ["key", "check"])
        .where("doc_id < keeper")
        .groupBy("doc_id", "text_key", F.floor(F.col("line") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
    )
    return words.groupBy("doc_id", "text_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with ``lines`` (all lines of the text) and ``kept`` (those that stay)."""
    keyed = docs.withColumn("text_key", text_key())
    marked = keyed.join(bitmaps, ["doc_id", "text_key"], "left").withColumn("lines", text_lines(F.col("text")))
    words = F.expr(
        "transform(sequence(0, (size(lines) - 1) DIV 64), w -> coalesce(try_element_at(dropped, CAST(w AS INT)), 0L))"
    )
    kept = F.expr("filter(lines, (line, i) -> getbit(words[i DIV 64], i % 64) = 0)")
    return (
        marked.withColumn("words", F.when(F.col("dropped").isNotNull(), words))
        .withColumn("kept", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept))
        .drop("words", "dropped", "text_key")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, drop_emptied: bool = False) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``; ``n_chars``, if there, is counted anew.

    All columns stay, and all rows unless ``drop_emptied`` is set: then documents go of which
    no more than blanks is left. A null text comes back empty.
    """
    plain = docs.select("doc_id", "text")
    bitmaps = repeated_line_bitmaps(plain, min_chars, min_documents)
    numbered = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    cut = keep_lines(numbered, bitmaps).withColumn("text", F.array_join("kept", "\n"))
    if drop_emptied:
        cut = cut.where((F.size("kept") == F.size("lines")) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns])


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept_sha256)``, one row per row of ``docs``.

    The digest is of the lines that stay, joined by line feeds, in UTF-8.
    """
    plain = docs.select("doc_id", "text")
    return keep_lines(plain, repeated_line_bitmaps(plain)).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )


def documents_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines the documents of a tables folder lose as repeats."""
    return line_dedup_report(read_table(spark, tables_dir, "documents"))
