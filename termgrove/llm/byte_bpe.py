"""Byte-level BPE tokenizer files: which texts to cut here, and how bytes are written.

A tokenizer file is read once by the caller and travels to the workers as its content,
so workers need no access to the path.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from termgrove.llm.text_arrays import text_bytes
from termgrove.llm.word_codes import CodeMemo, TextPieces, byte_level_cuts

FILE_NAME = "byte_bpe_50k.json"


def tokenizer_file(tokenizer_dir: str | None, name: str = FILE_NAME) -> bytes:
    """Content of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def added_tokens(content: bytes) -> list[str]:
    """Strings that the tokenizer takes out of a text before anything else.

    Raises ``ValueError`` for a file that isn't plain byte-level BPE, since its texts
    are cut in other places.
    """
    settings = json.loads(content)
    splitter = settings["pre_tokenizer"] or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    if not plain or settings["normalizer"] or settings["model"]["type"] != "BPE" or settings["model"].get("ignore_merges"):
        raise ValueError("not a plain byte-level BPE tokenizer")
    return [token["content"] for token in settings["added_tokens"]]


def slice_codes(texts: pa.Array, memo: CodeMemo, added: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, text_ends, whole)`` of a slice of texts.

    ``whole`` lists the texts whose codes here are void: they hold added tokens or
    characters on which Unicode versions differ, and must be encoded as a whole.
    """
    pieces = TextPieces(*text_bytes(texts))
    whole = byte_level_cuts(pieces)
    if any(token in pieces.text for token in added):
        whole |= np.array([any(token in (text or "") for token in added) for text in texts.to_pylist()], dtype=bool)
    codes, _, text_ends = memo.codes_of(pieces)
    return codes, text_ends, np.flatnonzero(whole)
