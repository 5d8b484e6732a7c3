"""SentencePiece ids, alignment and round trips against the library."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from termgrove.llm.sentence_pieces import PieceModel, documents_sentence_pieces, encode_documents, model_file

PARTS = [
    "the", "The", " ", "  ", "\n", "\n\n", "\t", "\r", ".", "don't", "é", "ñandú", "ß", "3", "½", "中文", "😀", "▁", "▁▁a", "\0",
    "</s>", "<0x0A>", "<unk>", "ing", "ﬁ", "Å", "Å", "　", "①", "ｶﾞ", "​",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    odd = ["".join(rng.choices(PARTS, k=rng.randrange(1, 12))) for _ in range(1500)]
    return [None, "", " ", "a" * 3000, " " * 300, *odd, *odd[:9], "long text.\n" * 9000]


def test_ids_and_alignment(spark, texts):
    content = model_file(None)
    library = SentencePieceProcessor(model_proto=content)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in encode_documents(docs, content).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        assert found[i].ids == [*library.encode(text), library.eos_id()], repr(text)[:200]
        pieces = library.encode(text, return_type="proto").pieces
        own = found[i].piece_ends
        assert own[-1] == len(text.encode()) and own == sorted(own)
        for piece, mine in zip(pieces, own):
            if not library.is_byte(piece.id):  # the library gives a character's bytes to its last byte piece
                assert piece.end == mine, (repr(text)[:200], piece)


def test_character_map_normalises_like_the_library(texts):
    content = model_file(None)
    model = PieceModel(content)
    for rule in ("nmt_nfkc", "nfkc_cf"):
        library = SentencePieceNormalizer(rule_name=rule)
        model.model.normalizer_spec.precompiled_charsmap = _charsmap(library)
        for extra in (False, True):
            model.model.normalizer_spec.remove_extra_whitespaces = extra
            model.model.normalizer_spec.add_dummy_prefix = False
            model.model.normalizer_spec.escape_whitespaces = False
            own = PieceModel(model.model.SerializeToString())
            assert own.map.units and not own.can_cut
            whole = SentencePieceProcessor(model_proto=model.model.SerializeToString())
            for text in filter(None, texts[:400]):
                normal, origin = own.normalise(text)
                assert normal.decode() == whole.normalize(text), (rule, extra, text)
                assert len(origin) == len(normal) + 1 and list(origin) == sorted(origin)


def _charsmap(normalizer):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto())
    return model.normalizer_spec.precompiled_charsmap


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_documents_table(spark, folder, request):
    tables = request.getfixturevalue(folder)
    library = SentencePieceProcessor(model_proto=model_file(None))
    expected = set()
    for doc_id, text in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect():
        ids = [*library.encode(text or ""), library.eos_id()]
        sums = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        expected.add((doc_id, len(ids), *sums))
    assert {tuple(r) for r in documents_sentence_pieces(spark, tables).collect()} == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs, model_file(None)).collect() == []
