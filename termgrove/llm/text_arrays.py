"""Scanning whole batches of texts with numpy.

Texts of an Arrow column lie back to back in one byte buffer. These helpers find the
words, lines and word shingles of all of them at once and hash any stretch of bytes
in constant time from running sums, so no Python code runs per word.

Null texts count as empty. Blanks are space and the bytes 0x09-0x0D; UTF-8 keeps
those bytes out of longer characters, so words can be cut without decoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

SLICE_BYTES = 2 << 20

_WORD = (1 << 64) - 1
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sized_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice's texts hold about ``max_bytes``; a longer text is a slice of its own."""
    for batch in batches:
        ends = text_offsets(batch.column(column))[1:]
        first = 0
        while first < batch.num_rows:
            used = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, used + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of each text in a column's buffer, counted from its first text."""
    raw = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    return raw.astype(np.int64) - int(raw[0])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column, back to back, and each text's offsets into them."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = text_offsets(texts)
    if not offsets[-1]:
        return np.zeros(0, dtype=np.uint8), offsets
    first = int(np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset])
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first : first + int(offsets[-1])], offsets


def _grow_powers(size: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < size:
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = _BASE_INVERSE
        _inverse_powers = np.cumprod(steps, dtype=np.uint64)


class RunningHash:
    """Hashes of any stretches of one sequence; equal stretches hash alike wherever they lie."""

    def __init__(self, values: np.ndarray):
        _grow_powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers[: len(values)], dtype=np.uint64, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * _inverse_powers[starts]
        return mix64(raw + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_hash(data: np.ndarray) -> RunningHash:
    """Running hash over bytes."""
    return RunningHash(_BYTE_VALUES[data])


@dataclass
class Spans:
    """Stretches of a batch's bytes and, per text, where its stretches begin in the list."""

    starts: np.ndarray
    ends: np.ndarray
    text_first: np.ndarray


def word_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Maximal runs of non-blank bytes; a word never crosses from one text into the next."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~BLANKS[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def line_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Stretches between line feeds; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    count_before = np.searchsorted(breaks, offsets)
    text_first = count_before + np.arange(len(offsets))
    starts = np.empty(text_first[-1], dtype=np.int64)
    is_first = np.zeros(len(starts), dtype=bool)
    is_first[text_first[:-1]] = True
    starts[is_first] = offsets[:-1]
    starts[~is_first] = breaks + 1
    ends = np.empty_like(starts)
    is_last = np.zeros(len(starts), dtype=bool)
    is_last[text_first[1:] - 1] = True
    ends[is_last] = offsets[1:]
    ends[~is_last] = breaks
    return Spans(starts, ends, text_first)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Spans]:
    """One hash per word with A-Z lower-cased, and the words' spans."""
    spans = word_spans(data, offsets)
    return byte_hash(LOWER_ASCII[data])(spans.starts, spans.ends), spans


def rolling_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring items."""
    count = max(0, len(items) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * 0xF1357AEA2E62A9C5 & _WORD
        total += items[k : k + count] * np.uint64(factor)
    return mix64(total)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words, spans = word_hashes(*text_bytes(texts))
    shingles = rolling_hashes(words, width)
    sets = []
    for first, last in zip(spans.text_first[:-1].tolist(), spans.text_first[1:].tolist()):
        if last - first >= width:
            own = np.sort(shingles[first : last - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif last > first:
            sets.append(rolling_hashes(words[first:last], last - first) ^ np.uint64(last - first))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
