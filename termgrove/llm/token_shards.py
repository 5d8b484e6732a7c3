"""Token ids of a corpus as binary shards with keyed access.

The corpus lies in ascending ``doc_id`` order in *shards* of a few MB. A shard is one
row of a Parquet table, which any store that Spark can write to can hold and whose
write survives lost executors. Its ``payload`` is nothing but little-endian ids, 2
bytes each when the vocabulary fits, else 4. Its index is a minimal perfect hash over
the shard's document ids: it takes a key to its slot in constant time, where a stored
fingerprint turns most strangers away and the row number leads to the ids.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termgrove.llm.byte_bpe import added_tokens, slice_codes, tokenizer_file
from termgrove.llm.text_arrays import mix64, sized_slices
from termgrove.llm.word_codes import CodeMemo
from termgrove.session import fresh_work_path
from termgrove.sources.tables import read_table

END_ID = 2
SHARD_BYTES = 2 << 20
SLOTS_PER_KEY = 2

_SHARDS = (
    "part int, shard int, first_id long, last_id long, start_in_part long, n_tokens long, "
    "doc_ids array<long>, ends array<long>, id_bytes int, payload binary, "
    "hash_bits array<binary>, fingerprints binary, slot_rows binary"
)


class PerfectHash:
    """A minimal perfect hash over distinct integers.

    Each level gives every key left a random place; keys alone on theirs stay there,
    the others go one level down. A key's slot is the number of taken places before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.taken = [np.concatenate(([0], np.cumsum(level))) for level in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            places = cls._places(keys, len(levels), SLOTS_PER_KEY * len(keys))
            hits = np.bincount(places, minlength=SLOTS_PER_KEY * len(keys))
            levels.append(hits == 1)
            keys = keys[hits[places] > 1]
        return cls(levels)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        spread = mix64(keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        return (spread % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1. A key that isn't in the set may get a slot: check its fingerprint."""
        slots, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for number, (level, taken) in enumerate(zip(self.levels, self.taken)):
            places = self._places(keys[left], number, len(level))
            here = level[places]
            slots[left[here]] = before + taken[places[here]]
            left, before = left[~here], before + int(taken[-1])
        return slots

    def to_bytes(self) -> list[bytes]:
        return [len(level).to_bytes(8, "little") + np.packbits(level).tobytes() for level in self.levels]

    @classmethod
    def from_bytes(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x[8:], np.uint8), count=int.from_bytes(x[:8], "little")).astype(bool) for x in levels])


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """16 bits of each key that its place doesn't depend on."""
    return (mix64(~keys.astype(np.int64).view(np.uint64)) >> np.uint64(48)).astype("<u2")


class _Encoder:
    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.added = added_tokens(content)
        self.memo = CodeMemo(self._ids)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id, and how many each has."""
        codes, ends, whole = slice_codes(texts, self.memo, self.added)
        lists = np.split(codes, ends[1:-1])
        for i, ids in zip(whole.tolist(), self._ids([texts[i].as_py() for i in whole.tolist()])):
            lists[i] = np.array(ids, dtype=np.uint32)
        end = np.array([end_id], dtype=np.uint32)
        return np.concatenate([x for ids in lists for x in (ids, end)]), np.array([len(ids) + 1 for ids in lists])


@functools.lru_cache(maxsize=1)
def _encoder(content: bytes) -> _Encoder:
    return _Encoder(content)


def write_token_shards(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = END_ID) -> None:
    """Encode every text and write the shards to ``path``, in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a byte-level BPE file. Null and empty texts are the
    end id alone. Rows without a ``doc_id`` come first; rows with the same one are
    neighbours, in the order of their texts. An existing ``path`` is an error.
    """
    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for number, batch in enumerate(sized_slices(batches, "text", SHARD_BYTES)):
            ids, sizes = encoder.encode(batch.column("text"), end_id)
            yield _shard(part, number, before, batch.column("doc_id"), ids, sizes, encoder.id_bytes)
            before += len(ids)

    ordered.mapInArrow(shards, _SHARDS).write.option("compression", "zstd").parquet(path)


def _shard(part: int, number: int, before: int, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, id_bytes: int) -> pa.RecordBatch:
    known = np.flatnonzero(np.asarray(doc_ids.is_valid()))
    keys, first = np.unique(doc_ids.take(pa.array(known)).to_numpy(), return_index=True)
    index = PerfectHash.of(keys)
    slots = index.slots(keys)
    prints, rows = np.zeros(len(keys), "<u2"), np.zeros(len(keys), "<u4")
    prints[slots], rows[slots] = fingerprints(keys), known[first]
    row = {
        "part": part,
        "shard": number,
        "first_id": int(keys[0]) if len(keys) else None,
        "last_id": int(keys[-1]) if len(keys) else None,
        "start_in_part": before,
        "n_tokens": len(ids),
        "doc_ids": doc_ids.to_pylist(),
        "ends": np.cumsum(sizes).tolist(),
        "id_bytes": id_bytes,
        "payload": ids.astype(f"<u{id_bytes}").tobytes(),
        "hash_bits": index.to_bytes(),
        "fingerprints": prints.tobytes(),
        "slot_rows": rows.tobytes(),
    }
    kinds = {"part": pa.int32(), "shard": pa.int32(), "id_bytes": pa.int32(), "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()), "hash_bits": pa.list_(pa.binary())}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, pa.binary() if isinstance(v, bytes) else pa.int64())) for k, v in row.items()], names=list(row))


class Shard:
    """One shard row, opened for keyed reads."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")
        self.ends = np.concatenate(([0], row["ends"])).astype(np.int64)
        self.hash = PerfectHash.from_bytes(row["hash_bits"])
        self.prints = np.frombuffer(row["fingerprints"], "<u2")
        self.rows = np.frombuffer(row["slot_rows"], "<u4").astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """First row of each key, -1 for a key whose fingerprint isn't the stored one."""
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == fingerprints(keys[known])
        return np.where(known, self.rows[np.where(known, slots, 0)] if len(self.rows) else -1, -1)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``(doc_id, ids)`` of the named documents that the shards hold; only shards in their range are opened."""
    wanted = np.unique(np.array(doc_ids, dtype=np.int64))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            own = wanted[(wanted >= row["first_id"]) & (wanted <= row["last_id"])]
            shard = Shard(row)
            found = [(k, r) for k, r in zip(own.tolist(), shard.find(own).tolist()) if r >= 0 and row["doc_ids"][r] == k]
            ids = [shard.ids[shard.ends[r] : shard.ends[r + 1]].astype(np.int64) for _, r in found]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array(ids, pa.list_(pa.int64()))], names=["doc_id", "ids"])

    shards = spark.read.parquet(path)
    if len(wanted):
        shards = shards.where((F.col("first_id") <= int(wanted[-1])) & (F.col("last_id") >= int(wanted[0])))
    else:
        shards = shards.where("false")
    return shards.mapInArrow(read, "doc_id long, ids array<long>")


def shard_contents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, as the stored files have it.

    ``start`` counts the ids of all documents before it; the checksum is of the
    document's ids as little-endian 32-bit integers. Documents are found through the index.
    """
    shards = spark.read.parquet(path)
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select("part", F.coalesce(F.sum("tokens").over(by_part), F.lit(0)).alias("before"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard, keys = Shard(row), row["doc_ids"]
            first = shard.find(np.array([k or 0 for k in keys], dtype=np.int64)).tolist()
            places, last = [], (None, -1)
            for number, key in enumerate(keys):
                place = number if key is None else last[1] + 1 if key == last[0] else first[number]
                places.append(place)
                last = (key, place)
            starts, ends = shard.ends[places], shard.ends[np.array(places) + 1]
            ids = shard.ids.astype("<u4")
            sums = [zlib.crc32(ids[s:e]) for s, e in zip(starts.tolist(), ends.tolist())]
            part = pa.array(np.full(len(keys), row["part"], np.int32))
            columns = [part, pa.array(keys, pa.int64()), pa.array(starts + row["start_in_part"]), pa.array(ends - starts), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = shards.mapInArrow(digest, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def documents_token_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents of a tables folder as token shards and report what the files hold."""
    path = fresh_work_path(spark, "token-shards")
    write_token_shards(read_table(spark, tables_dir, "documents"), path, tokenizer_file(tokenizer_dir))
    return shard_contents(spark, path)
