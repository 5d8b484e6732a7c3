"""Quality scores from a factorisation machine over words, text structure and metadata.

A document is a sparse row of features: its words, hashed into a fixed number of buckets;
statistics of its structure, such as shares of signs and capitals or how much it repeats;
and numbers from its metadata. The machine gives each feature a weight and a short vector
of factors. A pair of features counts as much as the product of their vectors says, so
pairs that no training document had still get a value.

A score takes time in proportion to the features of a text, not to their pairs: the sum
over all pairs is half of (the square of the summed vectors minus the sum of the squares).
One task trains the machine on a bounded sample of labelled documents; scores are computed
for whole Arrow batches.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm.text_arrays import BLANKS, line_spans, mix64, rolling_hashes, byte_hash, sized_slices, text_bytes, word_hashes
from termgrove.session import cut_lineage
from termgrove.sources.tables import read_table

THRESHOLD = 0.3
TRAINING_ROWS = 8_000
BUCKETS = 1 << 12
FACTORS = 4
STEPS = 1_000
METADATA = ("n_chars",)

_SYMBOLS, _CAPITALS, _LETTERS, _DIGITS, _MARKS = (np.zeros(256, dtype=bool) for _ in range(5))
_SYMBOLS[list(b"#*$%&|<>")] = True
_CAPITALS[65:91] = True
_LETTERS[65:91] = _LETTERS[97:123] = True
_DIGITS[48:58] = True
_MARKS[33:127] = True
_MARKS &= ~(_LETTERS | _DIGITS)
STATISTICS = ("symbols", "capitals", "digits", "marks", "blanks", "word_length", "length", "repeated_words", "repeated_runs", "repeated_lines")


def _sums(marks: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[limits])


def _repeated_share(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Share of each text's items that equal an earlier one of the same text."""
    total = np.bincount(rows, minlength=n_rows)
    _, first = np.unique(hashes ^ mix64(rows.astype(np.uint64)), return_index=True)
    return 1 - np.bincount(rows[first], minlength=n_rows) / np.maximum(total, 1)


def text_features(texts: pa.Array, metadata: Sequence[pa.Array] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each text as (text, feature, value), in order of texts; a null text is empty.

    First come the word buckets: the root of each bucket's word count, scaled so that a
    text's values have length 1. Then the statistics, all between 0 and 1, and two features
    for each metadata column: the logarithm of its value, and whether it is null.
    """
    n_texts = len(texts)
    data, offsets = text_bytes(texts)
    words, spans = word_hashes(data, offsets)
    n_words = np.diff(spans.text_first)
    row_of_word = np.repeat(np.arange(n_texts), n_words)
    cells, counts = np.unique(row_of_word * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    rows, buckets = cells // BUCKETS, cells % BUCKETS
    values = np.sqrt(counts / np.maximum(n_words, 1)[rows])

    size, letters = np.maximum(np.diff(offsets), 1), np.maximum(_sums(_LETTERS[data], offsets), 1)
    runs = rolling_hashes(words, 3)
    whole = row_of_word[: len(runs)] == row_of_word[2:] if len(runs) else np.zeros(0, dtype=bool)
    lines = line_spans(data, offsets)
    full = lines.ends > lines.starts
    row_of_line = np.repeat(np.arange(n_texts), np.diff(lines.text_first))[full]
    dense = [
        _sums(_SYMBOLS[data], offsets) / size,
        _sums(_CAPITALS[data], offsets) / letters,
        _sums(_DIGITS[data], offsets) / size,
        _sums(_MARKS[data], offsets) / size,
        _sums(BLANKS[data], offsets) / size,
        np.minimum(size / np.maximum(n_words, 1) / 30, 1),
        np.minimum(np.log1p(n_words) / 12, 1),
        _repeated_share(words, row_of_word, n_texts),
        _repeated_share(runs[whole], row_of_word[: len(runs)][whole], n_texts),
        _repeated_share(byte_hash(data)(lines.starts[full], lines.ends[full]), row_of_line, n_texts),
    ]
    for column in metadata:
        known = np.asarray(column.is_valid())
        numbers = column.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
        dense += [np.minimum(np.log1p(np.nan_to_num(numbers).clip(min=0)) / 20, 1), ~known]

    rows = np.concatenate([rows, np.tile(np.arange(n_texts), len(dense))])
    order = np.argsort(rows, kind="stable")
    features = np.concatenate([buckets, BUCKETS + np.repeat(np.arange(len(dense)), n_texts)])
    return rows[order], features[order], np.concatenate([values, *dense])[order]


@dataclass
class FactorisationMachine:
    """Weights and factors of each feature; without training, every score is ``share``."""

    share: float
    bias: float = 0.0
    weights: np.ndarray | None = None
    factors: np.ndarray | None = None

    def scores(self, texts: pa.Array, metadata: Sequence[pa.Array] = ()) -> np.ndarray:
        """Probability that each text is good."""
        if self.weights is None or not len(texts):
            return np.full(len(texts), self.share)
        rows, features, values = text_features(texts, metadata)
        return self.predict(features, values, np.searchsorted(rows, np.arange(len(texts))))[0]

    def predict(self, features: np.ndarray, values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each row, and the sum of its features' vectors; no row is empty."""
        vectors = self.factors[features] * values[:, None]
        summed = np.add.reduceat(vectors, firsts)
        alone = np.add.reduceat(self.weights[features] * values - (vectors**2).sum(axis=1) / 2, firsts)
        return 1 / (1 + np.exp(-(self.bias + alone + (summed**2).sum(axis=1) / 2))), summed


def fit_machine(labels: np.ndarray, ends: np.ndarray, features: np.ndarray, values: np.ndarray, n_features: int, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Logistic loss, minimised by Adam over ``STEPS`` small batches, in the order given and over again.

    Row ``i`` has the features and values from ``ends[i]`` to ``ends[i + 1]``.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = np.random.default_rng(1).normal(0, 0.05, (n_features, FACTORS))
    model = FactorisationMachine(share, float(np.log(share / (1 - share))), np.zeros(n_features), start)
    table = np.column_stack([model.weights, model.factors])  # weights and factors change together
    speed, size, last = np.zeros_like(table), np.zeros_like(table), 0
    for step in range(1, STEPS + 1):
        first = last if last < len(labels) else 0
        last = min(first + batch, len(labels))
        at, x = features[ends[first] : ends[last]], values[ends[first] : ends[last]]
        found, summed = model.predict(at, x, ends[first:last] - ends[first])
        error = (found - labels[first:last]) / (last - first)
        count = np.diff(ends[first : last + 1])
        slope = np.repeat(error, count) * x
        inner = np.repeat(summed, count, axis=0) - model.factors[at] * x[:, None]
        columns = [slope, *(slope * inner[:, f] for f in range(FACTORS))]
        gradient = np.column_stack([np.bincount(at, weights=c, minlength=n_features) for c in columns])
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        table -= rate * (speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-6) + decay * table)
        model.bias -= rate * float(error.sum())
        model.weights, model.factors = table[:, 0], table[:, 1:]
    return model


def in_training(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; a fifth of all are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(False))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = METADATA, max_rows: int = TRAINING_ROWS
) -> FactorisationMachine:
    """Learn from at most ``max_rows`` labelled documents, picked evenly by a hash of their ids.

    Labels other than 0 and 1 are left out. If only one of the two occurs, every score is
    its smoothed share; without any labels it is one half.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    picked = known.where(in_training(F.col("doc_id"))).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *metadata).join(F.broadcast(picked), "doc_id")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text"):
            rows, features, values = text_features(batch.column("text"), [batch.column(c) for c in metadata])
            ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(column)) for column in (features.astype(np.int32), values)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *lists], names=["doc_id", "label", "at", "values"])

    found = cut_lineage(sample.mapInArrow(extract, "doc_id long, label double, at array<int>, values array<double>"))
    totals = found.agg(F.count("*").alias("rows"), F.sum("label").alias("good")).first()
    n_rows, good = totals["rows"], totals["good"] or 0.0
    if not 0 < good < n_rows:
        return FactorisationMachine((good + 1) / (n_rows + 2))
    n_features = BUCKETS + len(STATISTICS) + 2 * len(metadata)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        if rows.num_rows:
            at, values = (rows[c].combine_chunks() for c in ("at", "values"))
            ends = np.concatenate(([0], np.cumsum(at.value_lengths().to_numpy())))
            model = fit_machine(rows["label"].to_numpy(), ends, at.flatten().to_numpy(), values.flatten().to_numpy(), n_features)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    in_order = found.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")  # max_rows at most
    return pickle.loads(in_order.mapInArrow(fit, "model binary").first()["model"])


@functools.lru_cache(maxsize=1)
def _loaded(content: bytes) -> FactorisationMachine:
    return pickle.loads(content)


def quality_scores(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = METADATA) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per row of ``docs``.

    ``held_out`` tells that the document's label was kept from training, ``predicted`` is 1
    (good) from a score of 0.3 on. Null texts count as empty ones, which are scored too.
    """
    content = pickle.dumps(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded(content)
        for batch in sized_slices(batches, "text"):
            found = own.scores(batch.column("text"), [batch.column(c) for c in metadata])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *metadata).mapInArrow(score, "doc_id long, score double")
    return rows.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents of a tables folder, learned from its labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return quality_scores(docs, train_quality_model(docs, labels))
