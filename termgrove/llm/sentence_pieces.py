"""SentencePiece encoding that knows which original bytes every piece came from.

A model first normalises a text: at each place the longest entry of its compiled
character map is replaced, blanks are marked, and a leading blank is added. This
module does the same and keeps, for every normalised byte, the original byte it stands
for, so the bytes of a text are shared out among its pieces without gaps.

Ids come from the sentencepiece library. Where a BPE model can't merge across a blank
or a lone character, texts are cut there and each distinct piece is encoded once.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from termgrove.llm.text_arrays import sized_slices, text_bytes
from termgrove.llm.word_codes import CodeMemo, TextPieces
from termgrove.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"  # stands for a blank
_BPE, _NORMAL, _USER_DEFINED, _BYTE = 2, 1, 4, 6


def model_file(tokenizer_dir: str | None, name: str = MODEL_FILE) -> bytes:
    """Content of a model file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class CharacterMap:
    """The compiled character map of a model: a double-array trie and its replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.replacements = blob[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest entry that ``text`` has at ``start``, and what replaces it."""
        if not self.units:
            return None
        found, place = None, self._child(0, self.units[0])
        for end in range(start, len(text)):
            place ^= text[end]
            unit = self.units[place]
            if unit & 0x800000FF != text[end]:
                break
            place = self._child(place, unit)
            if unit >> 8 & 1:
                found = end + 1 - start, self.units[place] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _child(place: int, unit: int) -> int:
        return place ^ (unit >> 10 << ((unit & 0x200) >> 6))


class PieceModel:
    """A SentencePiece model with alignment of its pieces to original bytes."""

    def __init__(self, content: bytes):
        self.library = SentencePieceProcessor(model_proto=content)
        self.model = sentencepiece_model_pb2.ModelProto.FromString(content)
        self.rules = self.model.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.end_id = self.library.eos_id()
        pieces = self.model.pieces
        self.names = [str(i) for i in range(len(pieces))]
        marks = np.array([p.piece.count(MARK) for p in pieces])
        self.widths = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in pieces]) - 2 * marks
        joined = [p.piece for p in pieces if p.type in (_NORMAL, _USER_DEFINED) and len(p.piece) > 1]
        self.can_cut = (
            self.model.trainer_spec.model_type == _BPE
            and self.model.trainer_spec.byte_fallback
            and not self.map.units
            and self.rules.add_dummy_prefix
            and self.rules.escape_whitespaces
            and not self.rules.remove_extra_whitespaces
            and not self.model.trainer_spec.treat_whitespace_as_suffix
            and not any(p.type == _USER_DEFINED for p in pieces)
            and not any(MARK in p.lstrip(MARK) or "\n" in p for p in joined)
        )
        self.memo = CodeMemo(self._piece_ids, max_pieces=1 << 18)
        self.lead = len(self.library.encode("\n")) if self.can_cut else 0

    def _piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces without the blank that the library puts before every text."""
        return [ids[self.lead :] for ids in self.library.encode(["\n" + piece for piece in pieces], num_threads=1)]

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the original byte it stands for."""
        raw, out, origin, place = text.encode(), bytearray(), [], 0
        while place < len(raw):
            hit = self.map.longest(raw, place)
            if hit is None:
                width = 1 + (raw[place] >= 0xC0) + (raw[place] >= 0xE0) + (raw[place] >= 0xF0)
                hit = width, raw[place : place + width]
            for byte in hit[1]:
                blank = byte == 0x20
                if blank and self.rules.remove_extra_whitespaces and (not out or out[-1] == 0x20):
                    continue
                out.append(byte)
                origin.append(place)
            place += hit[0]
        end = len(raw)
        if self.rules.remove_extra_whitespaces and out.endswith(b" "):
            end = origin[-1]
            del out[-1], origin[-1]
        if self.rules.add_dummy_prefix and out:
            out[:0], origin[:0] = b" ", [origin[0]]
        if self.rules.escape_whitespaces:
            origin = [o for byte, o in zip(out, origin) for _ in range(3 if byte == 0x20 else 1)]
            out = out.replace(b" ", MARK.encode())
        return bytes(out), np.array([*origin, end])

    def encode_text(self, text: str) -> tuple[list[int], np.ndarray]:
        """Ids of one text and the original byte at which each piece ends."""
        ids, pieces = self.library.encode(text), self.library.encode(text, out_type=str)
        _, origin = self.normalise(text)
        is_byte = [self.library.is_byte(i) for i in ids]
        widths = [1 if b else len(p.encode()) for b, p in zip(is_byte, pieces)]
        return ids, origin[np.minimum(np.cumsum(widths, dtype=np.int64), len(origin) - 1)]

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids and end bytes of each text's pieces, without begin and end ids."""
        plain = [text or "" for text in texts.to_pylist()]
        if not self.can_cut:
            found = [self.encode_text(text) for text in plain]
            return [np.array(ids, dtype=np.int64) for ids, _ in found], [ends for _, ends in found]
        pieces = TextPieces(*text_bytes(pa.array([" " + text if text else "" for text in plain], pa.string())))
        blank = (pieces.chars == 32) | (pieces.chars == ord(MARK))
        feed = pieces.chars == 10
        is_start = feed.copy()
        is_start[1:] |= feed[:-1] | blank[1:] & ~blank[:-1]
        pieces.cut(is_start)
        codes, _, text_ends = self.memo.codes_of(pieces)
        ids = np.split(codes, text_ends[1:-1])
        ends = [np.cumsum(self.widths[own]) - 1 for own in ids]
        for i, text in enumerate(plain):
            if MARK in text:  # a mark of the text's own is three bytes, not one
                ends[i] = self.encode_text(text)[1]
        return ids, ends


@functools.lru_cache(maxsize=1)
def _piece_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _encode(batches: Iterable[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = _piece_model(model)
    for batch in sized_slices(batches, "text"):
        ids, ends = pieces.encode(batch.column("text"))
        sizes = np.diff(text_bytes(batch.column("text"))[1])
        limits = pa.array(np.concatenate(([0], np.cumsum([len(own) + 1 for own in ids]))), pa.int32())
        all_ids = np.concatenate([x for own in ids for x in (own, [pieces.end_id])]).astype(np.int32)
        all_ends = np.concatenate([x for own, size in zip(ends, sizes) for x in (own, [size])]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(limits, pa.array(values)) for values in (all_ids, all_ends)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "ids", "piece_ends"])


def _digest(batches: Iterable[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = _piece_model(model)
    for batch in batches:
        sizes, ids_sums, text_sums = [], [], []
        for own in batch.column("ids"):
            ids = own.values.to_numpy(zero_copy_only=False).tolist()
            sizes.append(len(ids))
            ids_sums.append(hashlib.sha256(" ".join(map(pieces.names.__getitem__, ids)).encode()).hexdigest())
            text_sums.append(hashlib.sha256(pieces.library.decode(ids).encode()).hexdigest())
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids_sums, pa.string()), pa.array(text_sums, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, piece_ends)``, one row per row of ``docs``.

    ``ids`` ends with the model's end id. Piece ``k`` came from the UTF-8 bytes
    ``piece_ends[k - 1]`` (0 for the first) to ``piece_ends[k]`` of the text; the end id
    has none. Null and empty texts are the end id alone. ``model`` is a model file's content.
    """
    return _rows(docs).mapInArrow(lambda batches: _encode(batches, model), "doc_id long, ids array<int>, piece_ends array<int>")


def encoded_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of documents encoded as above and decoded again.

    The first digest is of the decimal ids with one space between, the second of the
    text that the library decodes from them, in UTF-8. Ids never leave the worker.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _rows(docs).mapInArrow(lambda batches: _digest(_encode(batches, model), model), schema)


def documents_sentence_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents of a tables folder, decode them again and report both as digests."""
    return encoded_digests(read_table(spark, tables_dir, "documents"), model_file(tokenizer_dir))
