"""Tokenizing a large corpus by encoding each distinct piece of text once.

Tokenizers cut a text at fixed places and never merge across a cut, so equal pieces
always get equal codes. :class:`TextPieces` finds the cuts of a whole Arrow slice with
numpy; :class:`CodeMemo` keeps the codes of the pieces a worker has met and hands
only new ones to the encoder. The memo is emptied when it is full, which costs time
but changes no result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from termgrove.llm.text_arrays import RunningHash, mix64

MEMO_CODES = 1 << 23
MEMO_PIECES = 1 << 20

LETTER, NUMBER, SPACE, OTHER, UNSETTLED = range(5)


def _character_classes() -> np.ndarray:
    """Class of each character below U+10000.

    Characters that Unicode versions class differently, and rare blanks, are left
    unsettled: texts with them go to the tokenizer's own splitter.
    """
    kinds = {"L": LETTER, "N": NUMBER}
    old = unicodedata.ucd_3_2_0
    classes = np.full(1 << 16, UNSETTLED, dtype=np.uint8)
    for code in range(1 << 16):
        now, then = unicodedata.category(chr(code)), old.category(chr(code))
        if now[0] == then[0] and now[0] in "LNPSM":
            classes[code] = kinds.get(now[0], OTHER)
    classes[[9, 10, 13, 32]] = SPACE
    return classes


_classes: np.ndarray | None = None
_char_values: np.ndarray | None = None


class TextPieces:
    """The characters of a slice of texts and the pieces they are cut into."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.text = data.tobytes().decode("utf-8")
        self.chars = np.frombuffer(self.text.encode("utf-32-le"), dtype=np.uint32)
        if len(self.chars) == len(data):
            self.offsets = offsets
        else:
            before = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=before[1:])
            self.offsets = before[offsets]
        self.starts = np.zeros(0, dtype=np.int64)

    def cut(self, is_start: np.ndarray) -> None:
        """Set the pieces' first characters; each text's first character always is one."""
        is_start[self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]] = True
        self.starts = np.flatnonzero(is_start)

    @property
    def ends(self) -> np.ndarray:
        return np.append(self.starts[1:], len(self.chars)) if len(self.starts) else self.starts

    def hashes(self) -> np.ndarray:
        global _char_values
        if _char_values is None:
            _char_values = mix64(np.arange(1, 0x110001, dtype=np.uint64))
        return RunningHash(_char_values[self.chars])(self.starts, self.ends)

    def text_first(self) -> np.ndarray:
        """Where each text's pieces begin in the list of pieces."""
        return np.searchsorted(self.starts, self.offsets)


def byte_level_cuts(pieces: TextPieces) -> np.ndarray:
    """Cut texts as byte-level BPE does before merging; returns which texts are unsettled.

    Pieces are runs of letters, of digits or of other marks, each with one leading
    space; the endings 's 't 're 've 'm 'll 'd; and white space that no run takes.
    """
    global _classes
    if _classes is None:
        _classes = _character_classes()
    chars, size = pieces.chars, len(pieces.chars)
    kind = np.full(size + 4, SPACE, dtype=np.uint8)
    kind[:size] = np.where(chars < 1 << 16, _classes[np.minimum(chars, 0xFFFF)], UNSETTLED)
    edge = np.zeros(size + 4, dtype=bool)  # a text begins here
    edge[pieces.offsets] = True
    own, after = kind[:size], kind[1 : size + 1]
    is_start = np.ones(size + 4, dtype=bool)
    is_start[1:size] = own[1:] != own[:-1]
    is_start[: size + 1] |= edge[: size + 1]
    last_blank = (own == SPACE) & (after != SPACE) & ~edge[1 : size + 1]
    is_start[:size] |= last_blank
    taken = np.flatnonzero(last_blank & (chars == 32)) + 1
    is_start[taken] = False
    quotes = np.flatnonzero((chars == 39) & is_start[:size])
    if len(quotes):
        padded = np.append(chars, np.zeros(3, np.uint32))
        one, two = padded[quotes + 1], padded[quotes + 2]
        inside = ~edge[quotes + 1]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        pairs = np.isin(one.astype(np.int64) << 8 | np.minimum(two, 255), [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
        long = inside & ~edge[quotes + 2] & pairs & ~short
        is_start[quotes[short | long] + 1] = False
        is_start[quotes[short] + 2] = True
        is_start[quotes[long] + 2] = False
        is_start[quotes[long] + 3] = True
    pieces.cut(is_start[:size])
    rare = np.flatnonzero(own == UNSETTLED)
    unsettled = np.zeros(len(pieces.offsets) - 1, dtype=bool)
    unsettled[np.searchsorted(pieces.offsets, rare, side="right") - 1] = True
    return unsettled


class CodeMemo:
    """Codes of every distinct piece met so far, in one flat array."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], max_pieces: int = MEMO_PIECES):
        self.encode, self.max_pieces = encode, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.places: dict[int, int] = {}
        self.codes = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 12, dtype=np.int64)  # piece k has codes ends[k] to ends[k + 1]

    def _learn(self, words: list[str], hashes: list[int]) -> None:
        lists = self.encode(words)
        sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        known, total = len(self.places), int(sizes.sum())
        used = int(self.ends[known])
        while used + total > len(self.codes):
            self.codes = np.concatenate([self.codes, np.zeros_like(self.codes)])
        while known + len(words) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.codes[used : used + total] = np.fromiter((c for codes in lists for c in codes), dtype=np.uint32, count=total)
        self.ends[known + 1 : known + 1 + len(words)] = used + np.cumsum(sizes)
        self.places.update(zip(hashes, range(known, known + len(words))))

    def codes_of(self, pieces: TextPieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(codes, sizes, text_ends)``: all codes in order, how many each piece has, where texts end."""
        if len(self.places) > self.max_pieces or self.ends[len(self.places)] > MEMO_CODES:
            self._clear()
        distinct, first, which = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.places]
        if new:
            starts, ends = pieces.starts[first[new]].tolist(), pieces.ends[first[new]].tolist()
            self._learn([pieces.text[s:e] for s, e in zip(starts, ends)], [keys[k] for k in new])
        place = np.fromiter(map(self.places.__getitem__, keys), dtype=np.int64, count=len(keys))[which]
        begins = self.ends[place]
        sizes = self.ends[place + 1] - begins
        before = np.concatenate(([0], np.cumsum(sizes)))
        codes = self.codes[np.repeat(begins - before[:-1], sizes) + np.arange(before[-1])]
        return codes, sizes, before[pieces.text_first()]
