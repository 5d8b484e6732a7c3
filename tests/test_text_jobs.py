"""From a folder of text files to hits, by way of the stored index and its text export."""

from __future__ import annotations

import gzip
import math

import pytest

from termgrove.operators.search import batch_search
from termgrove.plans import text_jobs


@pytest.fixture
def folder(tmp_path):
    """Made-up texts, some of them odd on purpose."""
    root = tmp_path / "texts"
    (root / "old").mkdir(parents=True)
    files = {
        "a, b 100%+=é.txt": b"\xef\xbb\xbfData data\r\nmining\rx",
        "cut.txt": "grüße café".encode()[:-1],
        "latin.txt": "café data".encode("latin-1"),
        "empty.txt": b"",
        "packed.txt.gz": gzip.compress(b"packed data"),
        "_hidden": b"data",
        "_x=1": b"data",
        ".dot": b"data",
        "old/nested.txt": b"data",
    }
    for name, content in files.items():
        (root / name).write_bytes(content)
    return str(root)


def test_a_folder_becomes_hits(spark, folder, tmp_path):
    stored = text_jobs.text_files_index_job(spark, folder, str(tmp_path / "index"))
    assert stored.n_docs.first().n_docs == 5
    terms = {(r.doc_id, r.term) for r in stored.postings.collect()}
    assert {t for d, t in terms if d == "a, b 100%+=é.txt"} == {"data", "mining", "x"}
    assert {t for d, t in terms if d == "cut.txt"} == {"grüße", "caf", "�"}
    assert {t for d, t in terms if d == "latin.txt"} == {"caf", "�", "data"}

    text_jobs.export_index_job(spark, str(tmp_path / "index"), str(tmp_path / "export"))
    queries = spark.createDataFrame([(1, "DATA data\tpacked"), (2, "data, nothing"), (3, None), (4, " ")], "query_id long, query string")
    hits = text_jobs.exported_search_job(spark, str(tmp_path / "export"), queries, str(tmp_path / "hits"))
    idf = math.log10(1 + 5 / 3)
    expected = {"a, b 100%+=é.txt": 2 * (1 + math.log10(2)) * idf, "latin.txt": 2 * idf, "packed.txt.gz": 2 * idf + math.log10(1 + 5)}
    assert {(r.query_id, r.doc_id): r.score for r in hits.collect()} == pytest.approx({(1, d): s for d, s in expected.items()})

    for job in (
        lambda: text_jobs.text_files_index_job(spark, folder, str(tmp_path / "index")),
        lambda: text_jobs.exported_search_job(spark, str(tmp_path / "export"), queries, str(tmp_path / "hits")),
    ):
        with pytest.raises(FileExistsError):
            job()
