"""Token counts and token shards against the tokenizer library on odd texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from termgrove.llm.byte_bpe import added_tokens, tokenizer_file
from termgrove.llm.token_count import TOKEN_LIMIT, document_token_counts, token_counts
from termgrove.llm.token_shards import PerfectHash, documents_token_shards, fingerprints, read_documents, shard_contents, write_token_shards

PARTS = [
    "the", "The", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "''s", "'re", "'ve", "'lls", "'LL", "don't", "é", "ñandú", "ß", "3", "42", "½", "²",
    ".", "...", "!?", "#", "中文", "жар", "😀", " ", " ", "\x85", "\x1c", "\0", "́", "<|endoftext|>", "<|endof", "_", "Ǆ", "ẞ", "ـ", "٣",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = ["".join(rng.choices(PARTS, k=rng.randrange(1, 12))) for _ in range(1500)]
    return [None, "", "<|endoftext|>", "a" * 5000, " " * 3000, *odd, *odd[:20], "long text " * 20000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_the_library(spark, texts, library):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: tuple(r)[1:] for r in token_counts(docs, tokenizer_file(None)).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > TOKEN_LIMIT), repr(text)[:200]


def test_shards_round_trip(spark, texts, library, tmp_path):
    rows = [(i * 7 - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string")
    write_token_shards(docs, str(tmp_path / "shards"), tokenizer_file(None))
    ids = {d: [*library.encode(t or "", add_special_tokens=False).ids, 2] for d, t in rows}
    start, expected = 0, set()
    for doc_id, own in sorted(ids.items()):
        expected.add((doc_id, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start += len(own)
    assert {tuple(r) for r in shard_contents(spark, str(tmp_path / "shards")).collect()} == expected
    some = [-50, -43, 6, 700, 10**9, -1]
    read = {r.doc_id: r.ids for r in read_documents(spark, str(tmp_path / "shards"), some).collect()}
    assert read == {d: ids[d] for d in some if d in ids}


def test_repeated_and_missing_ids_and_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(5, "b c d"), (5, "a"), (None, "x"), (None, None), (9, "b c d")], "doc_id long, text string")
    write_token_shards(docs, str(tmp_path / "some"), tokenizer_file(None))
    found = sorted(shard_contents(spark, str(tmp_path / "some")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.n_tokens) for r in found] == [(None, 1), (None, 2), (5, 2), (5, 4), (9, 4)]
    write_token_shards(docs.limit(0), str(tmp_path / "none"), tokenizer_file(None))
    assert shard_contents(spark, str(tmp_path / "none")).collect() == []
    assert token_counts(docs.limit(0), tokenizer_file(None)).collect() == []


def test_perfect_hash_is_minimal_and_fingerprints_reject_strangers():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 5000))
    index = PerfectHash.from_bytes(PerfectHash.of(keys).to_bytes())
    slots = index.slots(keys)
    assert sorted(slots) == list(range(len(keys)))
    stored = np.zeros(len(keys), "<u2")
    stored[slots] = fingerprints(keys)
    strangers = keys + 1
    found = index.slots(strangers)
    assert np.mean((found >= 0) & (stored[found] == fingerprints(strangers))) < 0.01


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        added_tokens(tokenizer_file(None, "word_bpe_49k.json"))


def test_documents_table(spark, small_tables, library):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()
    sizes = {d: len(library.encode(t or "", add_special_tokens=False).ids) for d, t in docs}
    assert {r.doc_id: r.n_tokens for r in document_token_counts(spark, small_tables).collect()} == sizes
    assert {r.doc_id: r.n_tokens - 1 for r in documents_token_shards(spark, small_tables).collect()} == sizes
