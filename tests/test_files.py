"""A corpus of plain text files built in a fresh folder."""

from __future__ import annotations

import gzip

from termgrove.operators.tokenize import tokenize_lines
from termgrove.operators.weights import corpus_size, doc_word_count, weighted_postings
from termgrove.sources.files import read_corpus


def test_text_files_become_documents(spark, tmp_path):
    root = tmp_path / "corpus"
    root.mkdir()
    (root / "A b%+.txt").write_bytes(b"x\r\ny\rz")
    (root / "empty.txt").write_bytes(b"")
    (root / "_hid").write_bytes(b"hidden")
    (root / ".dot").write_bytes(b"hidden")
    with gzip.open(root / "z.gz", "wb") as fh:
        fh.write(b"packed words")
    (root / "sub").mkdir()
    (root / "sub" / "n.txt").write_bytes(b"nested file")
    (root / "bom.txt").write_bytes("\ufeffhi".encode("utf-8"))
    lines, documents = read_corpus(spark, str(root))
    assert sorted(r.doc_id for r in documents.collect()) == ["A b%+.txt", "bom.txt", "empty.txt", "z.gz"]
    terms = {}
    for r in tokenize_lines(lines).collect():
        terms.setdefault(r.doc_id, []).append(r.term)
    assert sorted(terms["A b%+.txt"]) == ["x", "y", "z"]
    assert terms["bom.txt"] == ["hi"]
    assert sorted(terms["z.gz"]) == ["packed", "words"]
    counts = doc_word_count(tokenize_lines(lines))
    assert corpus_size(documents).first().n_docs == 4
    idf = {r.term: round(r.idf, 6) for r in weighted_postings(counts, corpus_size(documents)).collect()}
    assert idf["hi"] == round(__import__("math").log10(1 + 4 / 1), 6)
