"""Similarity join of documents on their word shingles, by dual traversal of signature trees.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join works top-down:

1. Texts with equal sets are one node from here on.
2. Documents are dealt to *groves*: those that share a MinHash bucket belong to one.
   With ``BUCKETS`` buckets of ``BUCKET_HASHES`` hashes each, a pair at similarity
   0.8 shares none with a probability below 1e-8, and a more similar pair less often.
3. Each grove is cut into blocks of bounded size by set size; only blocks whose
   size ranges allow the threshold are paired. One task gets one pair of blocks.
4. In the task a signature tree stands over the documents: a node holds the OR of
   its documents' token bitmaps and their size range. Starting at the root against
   itself, node pairs whose largest possible overlap is too small are cut off, and
   so are pairs that already hang together. Leaves compare bitmaps exactly.

Only links that join two trees of documents are returned, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm.components import connected_components
from termgrove.llm.text_arrays import mix64, shingle_sets, sized_slices
from termgrove.session import cut_lineage
from termgrove.sources.tables import read_table

WIDTH = 5
PERCENT = 80
BUCKETS = 48
BUCKET_HASHES = 5
BLOCK_SHINGLES = 1 << 19
LEAF = 32
FANOUT = 8

_SKETCH = "doc_id long, n_shingles long, set_key binary, buckets array<long>"
_FACTORS = mix64(np.arange(1, BUCKETS * BUCKET_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def similar_groups(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included.
    Two documents link when ``100 * shared >= percent * union`` over their distinct
    ``width``-word shingles (A-Z in lower case; ``percent`` is at least 80). A shorter
    text is one shingle; null, empty and blank texts have none and link with nothing.
    Rows without a ``doc_id`` keep their count and get the component of an equal text,
    if any. Repeated rows stay. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = cut_lineage(texts.mapInArrow(lambda batches: _sketch(batches, width), _SKETCH))
    nodes = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    firsts = sketches.join(nodes.where("node is not null"), "set_key").where("doc_id = node")
    groves = connected_components(_bucket_links(firsts))
    trees = _block_pairs(groves.join(firsts.select("node", "n_shingles").distinct(), "node"))
    sets = (
        texts.join(groves.select(F.col("node").alias("doc_id")), "doc_id")
        .mapInArrow(lambda batches: _sets(batches, width), "node long, shingles array<long>")
        .join(trees, "node")
        .repartition("tree")
        .sortWithinPartitions("tree")
    )
    links = sets.select("tree", "node", "shingles").mapInArrow(lambda batches: _links(batches, percent), "node long, low long")
    found = connected_components(links)
    classes = nodes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return sketches.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """The documents that have the smallest id of their group of linked ones, with all columns.

    Rows without a ``doc_id`` stay.
    """
    groups = similar_groups(docs, percent, width).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def _sketch(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, key of the exact set and MinHash bucket keys of each text."""
    for batch in sized_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), width)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        full = np.flatnonzero(sizes)
        keys = np.zeros((len(full), BUCKETS), dtype=np.uint64)
        if len(full):
            shingles = np.concatenate([sets[i] for i in full])
            firsts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            for k, factor in enumerate(_FACTORS):
                lowest = np.minimum.reduceat(shingles * factor, firsts)
                keys[:, k // BUCKET_HASHES] = mix64(keys[:, k // BUCKET_HASHES] + lowest + np.uint64(k))
        ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, BUCKETS, 0))))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "set_key", "buckets"],
        )


def _bucket_links(firsts: DataFrame) -> DataFrame:
    """Links each document to the smallest one of every bucket that it shares."""
    rows = firsts.select("node", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return rows.join(shared.select("bucket", "low"), "bucket").where("node <> low").select("node", "low").distinct()


def _block_pairs(members: DataFrame) -> DataFrame:
    """``(node, tree)``: the trees that each document belongs to.

    A small grove is one tree. A larger one is cut into blocks of documents of like set
    size (linked sets differ by one size class at most), and each pair of blocks is a tree.
    """
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    sized = members.join(totals, "component").withColumn(
        "size_class",
        F.when(F.col("total") <= BLOCK_SHINGLES, F.lit(0)).otherwise(F.floor(F.log("n_shingles") / math.log(1.25) + 1e-9)).cast("int"),
    )
    parts = sized.groupBy("component", "size_class").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    blocks = sized.join(parts, ["component", "size_class"]).select(
        "node", "component", F.struct("size_class", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")).alias("block")
    )
    one = parts.select("component", F.explode(F.expr("transform(sequence(0L, parts - 1), p -> struct(size_class, p AS part))")).alias("block"))
    other = one.withColumnRenamed("block", "other")
    pairs = one.join(other, "component").where("block <= other AND other.size_class - block.size_class <= 1")
    pairs = pairs.withColumn("tree", F.xxhash64("component", "block", "other"))
    sides = pairs.select("component", "tree", "block").unionByName(pairs.select("component", "tree", F.col("other").alias("block"))).distinct()
    return blocks.join(sides, ["component", "block"]).select("node", "tree")


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in sized_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), width)
        ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        values = np.concatenate(sets).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["node", "shingles"])


def _links(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of each tree; rows arrive sorted by tree."""
    for nodes, sets in _trees(batches):
        labels = SignatureTree(sets, percent).components()
        lowest = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(lowest, labels, nodes)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(lowest[labels])], names=["node", "low"])


def _trees(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    tree, nodes, sets = None, [], []
    for batch in batches:
        values = batch.column("shingles").flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(batch.column("shingles").value_lengths().to_numpy())
        for own, node, own_set in zip(batch.column("tree").to_pylist(), batch.column("node").to_pylist(), np.split(values, ends[:-1])):
            if own != tree and nodes:
                yield np.array(nodes), sets
                nodes, sets = [], []
            tree = own
            nodes.append(node)
            sets.append(own_set.copy())
    if nodes:
        yield np.array(nodes), sets


class SignatureTree:
    """A tree over shingle sets whose nodes hold the OR of their bitmaps and their size range."""

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT):
        self.percent = percent
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([s[0] if len(s) else 0 for s in sets], sizes))
        self.sizes = sizes[self.order]
        self.bitmaps = self._bitmaps([sets[i] for i in self.order])
        self.labels = np.arange(len(sets))
        self.levels = [self._parents(np.arange(0, len(sets), LEAF), self.bitmaps)]
        while len(self.levels[-1][0]) > 1:
            starts, maps = self.levels[-1]
            picks = np.arange(0, len(starts), FANOUT)
            self.levels.append((starts[picks], np.bitwise_or.reduceat(maps, picks, axis=0)))

    @staticmethod
    def _parents(starts: np.ndarray, bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return starts, np.bitwise_or.reduceat(bitmaps, starts, axis=0)

    @staticmethod
    def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
        """One bit per shingle that two sets or more hold; no other can be in an overlap."""
        shingles, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.cumsum(count > 1) - 1
        width = int(place[-1]) + 1 if len(shingles) else 0
        bitmaps = np.zeros((len(sets), width // 64 + 1), dtype=np.uint64)
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        shared = count[column] > 1
        bits = place[column[shared]]
        np.bitwise_or.at(bitmaps, (rows[shared], bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64))
        return bitmaps

    def components(self) -> np.ndarray:
        """A label for each set, in the order given; linked sets share it."""
        self._visit(len(self.levels) - 1, 0, 0)
        labels = np.empty_like(self.labels)
        labels[self.order] = self.labels
        return labels

    def _range(self, level: int, node: int) -> slice:
        starts = self.levels[level][0]
        return slice(int(starts[node]), int(starts[node + 1]) if node + 1 < len(starts) else len(self.sizes))

    def _enough(self, shared, one, other):
        """Whether an overlap reaches the threshold for sets of these sizes."""
        return (100 + self.percent) * shared >= self.percent * (one + other)

    def _visit(self, level: int, a: int, b: int) -> None:
        one, other = self._range(level, a), self._range(level, b)
        small, large = self.sizes[one], self.sizes[other]  # sets are in order of size, and a <= b
        if 100 * int(small[-1]) < self.percent * int(large[0]):
            return
        maps = self.levels[level][1]
        most = min(int(np.bitwise_count(maps[a] & maps[b]).sum()), int(small[-1]))
        if not self._enough(most, int(small[0]), int(large[0])):
            return
        label = self.labels[one.start]
        if (self.labels[one] == label).all() and (self.labels[other] == label).all():
            return
        if not level:
            self._compare(one, other)
            return
        below = len(self.levels[level - 1][0])
        for i in range(a * FANOUT, min(below, (a + 1) * FANOUT)):
            for j in range(max(i, b * FANOUT), min(below, (b + 1) * FANOUT)):
                self._visit(level - 1, i, j)

    def _compare(self, one: slice, other: slice) -> None:
        for i in range(one.start, one.stop):
            apart = other.start + np.flatnonzero(self.labels[other] != self.labels[i])
            if not len(apart):
                continue
            shared = np.bitwise_count(self.bitmaps[apart] & self.bitmaps[i]).sum(axis=1, dtype=np.int64)
            linked = apart[self._enough(shared, self.sizes[i], self.sizes[apart])]
            for label in np.unique(self.labels[linked]):
                self.labels[self.labels == label] = self.labels[i]


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all documents of a tables folder."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
