"""Removing passages of 100 bytes or more that an earlier place of the corpus has too.

A suffix array would put all passages that begin alike next to each other. Sorting every
suffix costs many times the corpus in disk, so, as induced sorting does, only a sample of
places is sorted and the rest follows from it. The sample is chosen by content: of the
``ANCHOR``-byte strings in a passage, the one with the lowest hash is its anchor. Equal
passages have equal anchors at the same distance, and neighbouring passages mostly share
theirs, so one sorted tuple stands for a *stretch* of about forty passages.

1. Spark sorts the anchors' tuples on disk by anchor, then by what surrounds it. In a
   stream over them, a stretch that equals an earlier one is repeated as a whole.
2. Where stretches with one anchor differ, a repeat begins or ends inside. Only these
   stretches are compared passage by passage, again in a stream in corpus order.
3. The repeated runs go back to their documents, which are cut by them.

No step holds more than one document, one Arrow batch or the distinct passages at one anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm.text_arrays import byte_hash, sized_slices, text_bytes
from termgrove.session import cut_lineage
from termgrove.sources.tables import read_table

LENGTH = 100
ANCHOR = 20

_REACH = LENGTH - ANCHOR + 1
_PLACES = np.uint64((1 << 31) - 1)
_STRETCHES = "anchor long, content long, doc_id long, place long"


def _texts(docs: DataFrame) -> DataFrame:
    """Documents under a key that also tells apart rows with one ``doc_id`` and different texts."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.pmod(F.xxhash64(text), F.lit(1 << 15)).alias("variant"), text.alias("text"))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tuple per stretch of passages with one anchor.

    ``place`` packs the first passage's start, the text variant and the number of
    passages, so that tuples of a document sort in order of their starts.
    """
    for batch in sized_slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        if len(data) < LENGTH:
            continue
        hashes = byte_hash(data)
        at = np.arange(len(data) - ANCHOR + 1)
        strings = hashes(at, at + ANCHOR)
        anchors = _lowest(strings & ~_PLACES | at.astype(np.uint64), _REACH) & _PLACES  # the first of equal ones
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
        whole = np.arange(LENGTH, LENGTH + len(anchors)) <= offsets[text + 1]
        begins = np.ones(len(anchors) + 1, dtype=bool)
        begins[1:-1] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        limits = np.flatnonzero(begins)
        starts, ends = limits[:-1], limits[1:]
        starts, ends = starts[whole[starts]], ends[whole[starts]]
        own = text[starts]
        variant = batch.column("variant").to_numpy()[own].astype(np.int64)
        place = (starts - offsets[own]) << 31 | variant << 16 | ends - starts
        columns = [strings[anchors[starts].astype(np.int64)].view(np.int64), hashes(starts, ends - 1 + LENGTH).view(np.int64), batch.column("doc_id").to_numpy()[own], place]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "content", "doc_id", "place"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeated stretches (``open`` false) from those to compare passage by passage.

    Tuples come sorted by anchor, content and corpus order. Of each content the first is
    no repeat as a whole; it stays open if its anchor has other contents. All that is
    carried from batch to batch is the first tuple of the current content.
    """
    names = ["anchor", "content", "doc_id", "place"]
    first, waiting = None, False  # waiting: the first tuple is so far the only content of its anchor
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in names], axis=1)
        if not len(rows):
            continue
        carried = first is not None
        table = np.concatenate([first[None], rows]) if carried else rows
        new_anchor = np.concatenate(([True], table[1:, 0] != table[:-1, 0]))
        new_content = new_anchor | np.concatenate(([True], table[1:, 1] != table[:-1, 1]))
        heads = np.flatnonzero(new_content)
        head_of = heads[np.cumsum(new_content) - 1]
        repeat = ~new_content & (table[:, 2:] != table[head_of, 2:]).any(axis=1)
        joins = ~new_anchor[heads]  # the content has another one of its anchor before it
        is_open = np.zeros(len(table), dtype=bool)
        is_open[heads[joins]] = True
        is_open[heads[:-1][joins[1:]]] = True
        if carried and not waiting:
            is_open[0] = False  # already passed on
        passed = repeat | is_open
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(table[passed, k]) for k in (0, 2, 3)), pa.array(is_open[passed])], names=["anchor", "doc_id", "place", "open"]
        )
        last = int(heads[-1])
        waiting = not is_open[last] and (last > 0 or not carried or waiting)
        first = table[last].copy()


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open stretch."""
    for batch in batches:
        batch = batch.filter(batch.column("stretches").is_valid())
        anchors, places, texts = [], [], []
        rows = []
        for row, (text, stretches) in enumerate(zip(batch.column("text").to_pylist(), batch.column("stretches").to_pylist())):
            raw = text.encode()
            for stretch in stretches:
                start, count = stretch["place"] >> 31, stretch["place"] & 0xFFFF
                rows.append(row)
                anchors.append(stretch["anchor"])
                places.append(stretch["place"])
                texts.append(raw[start : start + count - 1 + LENGTH])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()), pa.array(texts, pa.binary())],
            names=["anchor", "doc_id", "place", "bytes"],
        )


def _repeated_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages that an earlier stretch with the same anchor holds; rows come sorted by anchor, then in corpus order."""
    anchor, seen = None, set()
    for batch in batches:
        raw = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), dtype=np.uint8)
        places = batch.column("place").to_numpy()
        counts = places & 0xFFFF
        offsets = np.concatenate(([0], np.cumsum(counts + LENGTH - 1)))
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(offsets[:-1], counts) + step
        keys = byte_hash(raw)(starts, starts + LENGTH).tolist()
        docs, out, used = batch.column("doc_id").to_pylist(), [], 0
        previous = None
        for row, (own, count) in enumerate(zip(batch.column("anchor").to_pylist(), counts.tolist())):
            if own != anchor:
                anchor, seen = own, set()
            mine = keys[used : used + count]
            used += count
            if (own, docs[row], places[row]) == previous:
                continue  # the same row of the input again
            previous = (own, docs[row], places[row])
            run = None
            for k, key in enumerate(mine):
                if key in seen:
                    run = run if run is not None else k
                else:
                    seen.add(key)
                    if run is not None:
                        out.append((row, run, k - run))
                        run = None
            if run is not None:
                out.append((row, run, count - run))
        rows = np.array([r for r, _, _ in out], dtype=np.int64)
        first, size = (np.array([x[k] for x in out], dtype=np.int64) for k in (1, 2))
        moved = ((places[rows] >> 31) + first) << 31 | (places[rows] & 0x7FFF0000) | size
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(moved)], names=["doc_id", "place"])


def repeated_passages(texts: DataFrame) -> DataFrame:
    """``(doc_id, variant, places)``: the runs of repeated passages of each document that has any."""
    def variant():
        return F.expr("(place >> 16) & 32767").alias("variant")

    tuples = texts.where("doc_id IS NOT NULL").mapInArrow(_stretches, _STRETCHES)
    ordered = tuples.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "place")
    found = cut_lineage(ordered.mapInArrow(_compare, "anchor long, doc_id long, place long, open boolean"))
    undecided = found.where("open").groupBy("doc_id", variant()).agg(F.collect_list(F.struct("anchor", "place")).alias("stretches"))
    # A left join, like the one that cuts the texts, so that Spark shuffles the texts once for both.
    passages = texts.join(undecided, ["doc_id", "variant"], "left").mapInArrow(_passages, "anchor long, doc_id long, place long, bytes binary")
    inner = passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place").mapInArrow(_repeated_passages, "doc_id long, place long")
    runs = found.where("NOT open").select("doc_id", "place").unionByName(inner)
    return runs.groupBy("doc_id", variant()).agg(F.collect_list("place").alias("places"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places")):
            raw = np.frombuffer(text.encode(), dtype=np.uint8)
            change = np.zeros(len(raw) + 1, dtype=np.int64)
            if places.is_valid:
                runs = places.values.to_numpy()
                np.add.at(change, runs >> 31, 1)
                np.subtract.at(change, (runs >> 31) + (runs & 0xFFFF) - 1 + LENGTH, 1)
            gone = np.cumsum(change)[:-1] > 0
            kept.append(raw[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            names=["doc_id", "kept", "n_removed", "n_spans"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, n_removed, n_spans)``, one row per row of ``docs``.

    A byte goes when a 100-byte string that covers it also starts earlier: in a document
    with a smaller ``doc_id``, or before it in the same one. ``kept`` holds the other
    bytes of the text in UTF-8, ``n_spans`` counts the runs that went. Strings are judged
    on the input and never cross documents. Null texts count as empty. Rows without a
    ``doc_id`` stay whole and repeat nothing; rows equal in both are one document.
    """
    texts = _texts(docs)
    marked = texts.join(repeated_passages(texts), ["doc_id", "variant"], "left").select("doc_id", "text", "places")
    return marked.mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long")


def documents_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the documents of a tables folder lose as repeated passages, with a digest of what stays."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
