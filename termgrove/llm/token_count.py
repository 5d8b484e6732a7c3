"""Counting the tokens of texts under byte-level BPE without producing them.

A piece of text starts as one symbol per byte. Its neighbouring symbols wait in a heap
by merge rank; the lowest is popped and merged in a linked list until no pair of the
list has a rank. Each merge takes one symbol away, so the count is the number of bytes
less the number of merges, and no token id is ever looked up. Every distinct piece is
merged once per worker.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from termgrove.llm.byte_bpe import added_tokens, slice_codes, tokenizer_file
from termgrove.llm.text_arrays import sized_slices, text_bytes
from termgrove.llm.word_codes import CodeMemo
from termgrove.sources.tables import read_table

TOKEN_LIMIT = 1024


class MergeCounter:
    """Token counts from the merge ranks of a byte-level BPE tokenizer file."""

    def __init__(self, content: bytes):
        self.added = added_tokens(content)
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in json.loads(content)["model"]["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.symbols = {byte: char for byte, char in self._byte_symbols()}
        self.memo = CodeMemo(lambda words: [(self.count_piece([self.symbols[b] for b in word.encode()]),) for word in words])
        self.splitter = ByteLevel(add_prefix_space=False, use_regex=True)

    @staticmethod
    def _byte_symbols() -> Iterator[tuple[int, str]]:
        """How the files write bytes: printable Latin-1 as itself, the rest from U+0100 on."""
        spare = 0x100
        for byte in range(256):
            if 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xFF and byte != 0xAD:
                yield byte, chr(byte)
            else:
                yield byte, chr(spare)
                spare += 1

    def count_piece(self, symbols: list[str]) -> int:
        """Symbols left of a piece when every possible merge is done, lowest rank first."""
        ranks, size = self.ranks, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        count = size
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= size or not symbols[i] or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has merged meanwhile
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = k = after[j]
            count -= 1
            if k < size:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h))
        return count

    def count_text(self, text: str) -> int:
        """Tokens of one text; an added token inside it counts as one."""
        total, rest = 0, text
        while rest:
            found = min(((at, -len(t)) for t in self.added if t and (at := rest.find(t)) >= 0), default=(len(rest), 0))
            for piece, _ in self.splitter.pre_tokenize_str(rest[: found[0]]) if found[0] else ():
                total += self.count_piece(list(piece))
            total += found[1] < 0
            rest = rest[found[0] - found[1] :]
        return total

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        codes, ends, whole = slice_codes(texts, self.memo, self.added)
        sums = np.concatenate(([0], np.cumsum(codes, dtype=np.int64)))
        counts = np.diff(sums[ends])
        for i in whole.tolist():
            counts[i] = self.count_text(texts[i].as_py())
        return counts


@functools.lru_cache(maxsize=1)
def _counter(content: bytes) -> MergeCounter:
    return MergeCounter(content)


def token_counts(docs: DataFrame, tokenizer: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``, one row per row of ``docs``.

    ``tokenizer`` is the content of a byte-level BPE file. No begin, end or other
    tokens are added. Null and empty texts have no bytes and no tokens; rows without a
    ``doc_id`` and repeated rows are counted like others.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in sized_slices(batches, "text"):
            counts = counter.counts(batch.column("text"))
            sizes = np.diff(text_bytes(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(counts), pa.array(counts > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents of a tables folder, to plan training budgets and context lengths."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir))
