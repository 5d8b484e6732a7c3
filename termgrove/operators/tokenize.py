"""Tokenizing a corpus into one row per term occurrence.

Two corpus shapes are supported:

* a **line table** ``(doc_id, line)``, as the file feed delivers it: each line is cut
  again at every CR (old files hold lone CR breaks), a byte-order mark at the start
  of a line is dropped, and each piece is tokenized;
* a **document table** ``(id, text)``: each text is first cut into lines at LF, CRLF
  or CR.

Tokenizing is two ``explode`` generators over ``regexp_extract_all`` with the
pattern in :mod:`termgrove.functions.text`; it runs in the JVM and is linear in the
line length (a 40,000-blank line is one match).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.functions.text import drop_leading_bom, line_pieces, piece_terms, text_lines

TASK_BYTES = 8 << 20


def tokenize_lines(lines: DataFrame, id_col: str | list[str] = "doc_id", line_col: str = "line") -> DataFrame:
    """Token table ``(*id_cols, term)`` of a line table; a null line has no terms."""
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    pieces = lines.select(*ids, F.explode(line_pieces(drop_leading_bom(F.col(line_col)))).alias("piece"))
    return pieces.select(*ids, F.explode(piece_terms(F.col("piece"))).alias("term"))


def dealt_by_document(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", task_bytes: int = TASK_BYTES) -> DataFrame:
    """Deal whole texts out by document, to tasks of about ``task_bytes`` of text each.

    A task holds the counts of all of its words in memory, many times the size of their text, so
    the number of tasks grows with the texts; there are at least as many as shuffle partitions.
    """
    size = documents.agg(F.sum(F.octet_length(text_col)).alias("size")).first()["size"] or 0
    tasks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // task_bytes))
    return documents.repartition(tasks, id_col)


def document_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Line table ``(id_col, line)`` of a document table; null text is one empty line."""
    return documents.select(F.col(id_col), F.explode(text_lines(F.col(text_col))).alias("line"))


def tokenize_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token table ``(id_col, term)`` of a document table.

    Lines of a whole text are already cut at every kind of line break, so each line
    is tokenized as one piece.
    """
    lines = document_lines(documents, id_col, text_col)
    return lines.select(F.col(id_col), F.explode(piece_terms(drop_leading_bom(F.col("line")))).alias("term"))
