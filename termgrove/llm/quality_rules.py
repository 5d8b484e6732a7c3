"""Quality rules for documents, with line frequencies across the documents of a host.

Rules on the text alone come first: too few words, or too many words in repeated
three-word runs. Then lines are compared across documents: one that more than
``MAX_DOCUMENTS`` documents of a host share is boilerplate and is taken out, and a
document that keeps too small a share of its words is rejected as depleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm.text_arrays import LOWER_ASCII, RunningHash, byte_hash, line_spans, mix64, rolling_hashes, sized_slices, text_bytes, word_spans
from termgrove.session import cut_lineage
from termgrove.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DOCUMENTS = 10
MIN_KEPT_PERCENT = 30

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = f"doc_id long, host string, {', '.join(f'{c} long' for c in _COUNTS)}, lines array<struct<line: long, words: long>>"


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """The counts of each text, and its distinct lines with the words that each takes up."""
    data, offsets = text_bytes(texts)
    words, lines = word_spans(data, offsets), line_spans(data, offsets)
    hashes = byte_hash(data)
    n_words = np.diff(words.text_first)
    text_of_word = np.repeat(np.arange(len(texts)), n_words)

    inside = np.zeros(len(data) + 1, dtype=np.int64)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    first_bytes = (data & 0xC0) != 0x80
    word_chars = _sums((np.cumsum(inside)[:-1] > 0) & first_bytes, offsets)

    runs = rolling_hashes(hashes(words.starts, words.ends), 3)
    whole = text_of_word[: len(runs)] == text_of_word[2:] if len(runs) else np.zeros(0, dtype=bool)
    runs = runs ^ mix64(text_of_word[: len(runs)].astype(np.uint64))
    repeated = np.zeros(len(words.starts) + 2, dtype=bool)
    hits = np.flatnonzero(whole)[_repeated(runs[whole])]
    for step in range(3):
        repeated[hits + step] = True

    first_word, last_word = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    full = np.flatnonzero(last_word > first_word)
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(lines.text_first))[full]
    exact = hashes(lines.starts[full], lines.ends[full]) ^ mix64(text_of_line.astype(np.uint64))
    is_copy = np.ones(len(full), dtype=bool)
    is_copy[np.unique(exact, return_index=True)[1]] = False

    normal = RunningHash(byte_hash(LOWER_ASCII[data])(words.starts, words.ends))(first_word[full], last_word[full])
    _, first, which = np.unique(normal ^ mix64(text_of_line.astype(np.uint64)), return_index=True, return_inverse=True)
    taken = np.bincount(which, weights=(last_word - first_word)[full], minlength=len(first)).astype(np.int64)
    order = np.argsort(first)
    ends = np.searchsorted(text_of_line[first[order]], np.arange(len(texts) + 1))
    pairs = pa.StructArray.from_arrays([pa.array(normal[first[order]].view(np.int64)), pa.array(taken[order])], names=["line", "words"])
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _sums(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(text_of_line[is_copy], minlength=len(texts)),
        "n_repeat_words": _sums(repeated[:-2], words.text_first),
        "lines": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
    }


def _sums(marks: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many marks lie between neighbouring limits."""
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[limits])


def _repeated(values: np.ndarray) -> np.ndarray:
    """Marks the values that occur twice or more."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sized_slices(batches, "text"):
        found = text_statistics(batch.column("text"))
        columns = [pa.array(found[c], pa.int64()) for c in _COUNTS]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *columns, found["lines"]], names=["doc_id", "host", *_COUNTS, "lines"])


def quality_report(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word runs that the text has twice or more;
    ``base_failed``, fewer than 50 words or more than half of them repeated;
    ``n_boilerplate_words``, words in lines that more than ``max_documents`` documents
    of the same ``host`` value hold (compared word by word, A-Z in lower case);
    ``kept``, false if ``base_failed`` or if under 30 % of the words are left without
    boilerplate. Null texts count as empty; documents with a null host are one host.
    Rows with the same ``doc_id`` count as one document, rows without one each for themselves.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    found = cut_lineage(texts.mapInArrow(_statistics, _SCHEMA).withColumn("row", F.monotonically_increasing_id()))
    document = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col("row")).alias("row"))
    lines = found.select("row", "host", document.alias("document"), F.inline("lines"))
    frequent = lines.groupBy("host", "line").agg(F.count_distinct("document").alias("documents")).where(F.col("documents") > max_documents)
    lost = lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("lost"))
    n_words, lost_words = F.col("n_words"), F.coalesce("lost", F.lit(0))
    base_failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words)
    depleted = 100 * (n_words - lost_words) < MIN_KEPT_PERCENT * n_words
    return found.drop("lines", "host").join(lost, "row", "left").select(
        "doc_id", *_COUNTS, base_failed.alias("base_failed"), (~base_failed & ~depleted).alias("kept"), lost_words.alias("n_boilerplate_words")
    )


def documents_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of a tables folder are fit for training, and the counts behind it."""
    return quality_report(read_table(spark, tables_dir, "documents"))
