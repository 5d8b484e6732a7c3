"""Reading a corpus of plain text files: one document per file, named by base name.

Spark's text source reads the files line by line (LF, CRLF and lone CR all end a
line), decompresses by extension, skips hidden files (``_x``, ``.x``) and takes
comma-free lists of paths and globs. Text is UTF-8; each malformed or cut-off sequence
reads as one U+FFFD. A file that is empty yields no line, so the document list comes from
the scan's file listing instead, which keeps empty files in the corpus size. Files sharing
a base name form one document. Large files are split among tasks, packed ones are not.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path_list(paths: str | list[str]) -> list[str]:
    if isinstance(paths, str):
        # Split on commas outside {a,b} glob alternatives.
        out, depth, cur = [], 0, ""
        for ch in paths:
            depth += ch == "{"
            depth -= ch == "}"
            if ch == "," and depth == 0:
                out.append(cur)
                cur = ""
            else:
                cur += ch
        out.append(cur)
        return [p for p in out if p]
    return list(paths)


def _file_name(path_col):
    """Base name of a file path column; Spark reports names percent-encoded."""
    name = F.regexp_extract(path_col, r"([^/]*)$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_corpus(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Lines and documents of a set of text files.

    Returns ``(lines, documents)``: ``lines`` is ``(doc_id, line)``, one row per line;
    ``documents`` is every ``doc_id``, empty files included.
    """
    raw = spark.read.option("recursiveFileLookup", "false").text(_path_list(paths))
    lines = raw.select(_file_name(F.col("_metadata.file_path")).alias("doc_id"), F.make_valid_utf8("value").alias("line"))
    lines = lines.where(~F.col("doc_id").startswith("_"))  # Spark itself lets _name=value through
    names = sorted({name for f in raw.inputFiles() if not (name := unquote(f.rsplit("/", 1)[-1])).startswith("_")})
    documents = spark.createDataFrame([(n,) for n in names], "doc_id string").distinct()
    return lines, documents
