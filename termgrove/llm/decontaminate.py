"""Finding benchmark items inside training documents of any length.

An item is contained in a document when enough of the item's word shingles are among
the document's. MinHash for containment needs no signature of the document: an item is
represented by the shingles with the lowest hash under several hash functions, and each
of them is in the document with a probability equal to the containment, whatever the
document's length. Items are partitioned by size: short ones are represented by all
their shingles, longer ones by ``REPRESENTATIVES`` of them, at which an item of which a
document holds 80 % is missed with a probability below 1e-8.

Documents that hold a representative are candidates; each is verified by exact
containment of the item's shingles. Items go through in blocks of bounded size.

Items too short for a shingle are sought as whole word sequences and reported apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm.text_arrays import mix64, rolling_hashes, shingle_sets, sized_slices, text_bytes, word_hashes
from termgrove.sources.tables import read_table

WIDTH = 5
PERCENT = 80
REPRESENTATIVES = 12
BLOCK_SHINGLES = 1 << 20

_FACTORS = mix64(np.arange(1, REPRESENTATIVES + 1, dtype=np.uint64)) | np.uint64(1)
_FOUND = "doc_id long, item_id long, n_shared long, n_item long"
_N_WORDS = r"size(regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0))"


class ItemIndex:
    """One block of benchmark items: their representatives and all their shingles."""

    def __init__(self, item_ids: list[int | None], sets: list[np.ndarray], percent: int):
        self.item_ids, self.percent = pa.array(item_ids, pa.int64()), percent
        self.sizes = np.array([len(own) for own in sets], dtype=np.int64)
        picked = [self._representatives(own) for own in sets]
        self.probes, self.probe_items = self._sorted(picked)
        self.shingles, self.shingle_items = self._sorted(sets)

    @staticmethod
    def _representatives(own: np.ndarray) -> np.ndarray:
        if len(own) <= REPRESENTATIVES:
            return own
        return np.unique(own[[int(np.argmin(own * factor)) for factor in _FACTORS]])

    @staticmethod
    def _sorted(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        items = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        return values[order], items[order]

    @staticmethod
    def _items_of(values: np.ndarray, table: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The items of every table entry that is among ``values``."""
        first = np.searchsorted(table, values)
        count = np.searchsorted(table, values, side="right") - first
        hit = count > 0
        first, count = first[hit], count[hit]
        return items[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]

    def probable(self, shingles: np.ndarray) -> np.ndarray:
        """Marks the shingles that represent an item."""
        place = np.searchsorted(self.probes, shingles)
        return self.probes[np.minimum(place, len(self.probes) - 1)] == shingles

    def contained(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that a shingle set contains, and how many shingles of each it has."""
        candidates = np.unique(self._items_of(own, self.probes, self.probe_items))
        shared = np.bincount(self._items_of(own, self.shingles, self.shingle_items), minlength=len(self.sizes))[candidates]
        verified = 100 * shared >= self.percent * self.sizes[candidates]
        return candidates[verified], shared[verified]


def contained_items(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_item)`` for every item that a document contains.

    ``n_shared`` of the item's ``n_item`` distinct ``width``-word shingles (A-Z in lower
    case) are in the document, at least ``percent`` in a hundred. An item of fewer words
    can't be told from chance and is left to :func:`contained_short_items`. Null and empty
    ones are left out. Repeated rows on either side give repeated results; an item without an id is reported with a null.
    The benchmark passes through the driver in blocks, each of which costs a scan of the documents: it is
    meant for up to some ten million words. Columns other than ``doc_id`` and ``text``, and
    ``item_id`` and ``text``, are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.sparkSession.createDataFrame([], _FOUND)
    for index in _item_blocks(benchmark, percent, width):
        found = found.unionByName(_search(texts, index, width))
    return found


def _item_blocks(benchmark: DataFrame, percent: int, width: int) -> Iterator[ItemIndex]:
    """Stream the query set through in blocks of about ``BLOCK_SHINGLES`` shingles."""
    ids: list[int | None] = []
    sets: list[np.ndarray] = []
    held = 0
    for item_id, text in benchmark.where(F.expr(_N_WORDS) >= width).select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(item_id)
        sets += shingle_sets(pa.array([text], pa.string()), width)
        held += len(sets[-1])
        if held >= BLOCK_SHINGLES:
            yield ItemIndex(ids, sets, percent)
            ids, sets, held = [], [], 0
    if sets:
        yield ItemIndex(ids, sets, percent)


def _search(texts: DataFrame, index: ItemIndex, width: int) -> DataFrame:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            ends = np.cumsum([len(own) for own in sets])
            hits = np.flatnonzero(index.probable(np.concatenate(sets)))
            rows, items, shared = [], [], []
            for row in np.unique(np.searchsorted(ends, hits, side="right")).tolist():
                own_items, own_shared = index.contained(sets[row])
                rows += [row] * len(own_items)
                items.append(own_items)
                shared.append(own_shared)
            if rows:
                item = np.concatenate(items)
                columns = [batch.column("doc_id").take(pa.array(rows)), index.item_ids.take(pa.array(item)), pa.array(np.concatenate(shared)), pa.array(index.sizes[item])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "n_shared", "n_item"])

    return texts.mapInArrow(search, _FOUND)


def contained_short_items(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_item)`` for items of fewer than ``width`` words.

    A document contains such an item if all its words (A-Z in lower case) follow each other
    there. Both counts are 0, as the item has no shingle: it may stand there by chance.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.sparkSession.createDataFrame([], _FOUND)
    ids: list[int | None] = []
    keys: list[np.ndarray] = []
    for item_id, text in benchmark.where(F.expr(_N_WORDS).between(1, width - 1)).select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(item_id)
        keys += shingle_sets(pa.array([text], pa.string()), width)
        if len(ids) >= BLOCK_SHINGLES:
            found = found.unionByName(_search_sequences(texts, pa.array(ids, pa.int64()), np.concatenate(keys), width))
            ids, keys = [], []
    return found.unionByName(_search_sequences(texts, pa.array(ids, pa.int64()), np.concatenate(keys), width)) if ids else found


def _search_sequences(texts: DataFrame, item_ids: pa.Array, keys: np.ndarray, width: int) -> DataFrame:
    order = np.argsort(keys, kind="stable")
    item_ids, keys = item_ids.take(pa.array(order)), keys[order]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text"):
            words, spans = word_hashes(*text_bytes(batch.column("text")))
            row_of = np.repeat(np.arange(batch.num_rows), np.diff(spans.text_first))
            hits = []
            for n in range(1, width):
                own = rolling_hashes(words, n) ^ np.uint64(n)  # as shingle_sets has it for a short text
                first = np.searchsorted(keys, own)
                hit = (keys[np.minimum(first, len(keys) - 1)] == own) & (row_of[: len(own)] == row_of[n - 1 :])
                hits.append(np.stack([row_of[: len(own)][hit], first[hit]]))
            rows, first = np.unique(np.concatenate(hits, axis=1), axis=1)
            count = np.searchsorted(keys, keys[first], side="right") - first
            items = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            none = pa.array(np.zeros(len(items), dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(np.repeat(rows, count))), item_ids.take(pa.array(items)), none, none], names=["doc_id", "item_id", "n_shared", "n_item"])

    return texts.mapInArrow(search, _FOUND)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all columns. Rows without a ``doc_id`` stay.

    Items too short for a shingle don't count, as any document may hold them by chance.
    """
    return docs.join(contained_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of a tables folder contain which benchmark items."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return contained_items(docs, benchmark).unionByName(contained_short_items(docs, benchmark))
