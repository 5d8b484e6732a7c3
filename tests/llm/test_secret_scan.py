"""Secret spans on built texts. All keys and passwords here are made up for the test."""

import hashlib
import random
import re
import uuid

import pytest

from termgrove.llm.secret_scan import KINDS, documents_secret_scan, known_spans, randomness, secret_spans


def plain_spans(text):
    found = []
    patterns = [
        r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "AKIA[A-Z0-9]+",
        "[0-9a-f]+",
    ]
    for kind, (pattern, least) in enumerate(zip(patterns, (8, 16, 32))):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[2] if kind == 0 else m[0]) >= least]
    return sorted(found)


def built_text(rng):
    parts = ["password", "Token", "api_key", "APIKEY", "ſecret", "toKen", "=", ": ", '"', "'", " ", "\n", "AKIA", "é", "abc", "a" * 9, "0" * 31, "f0" * 16, "Z" * 12, "."]
    return "".join(rng.choices(parts, k=rng.randrange(20)))


def test_known_forms_equal_the_plain_patterns():
    rng = random.Random(9)
    for _ in range(20000):
        text = built_text(rng)
        assert known_spans(text) == plain_spans(text), text


def test_random_strings_are_told_from_ordinary_ones():
    rng = random.Random(1)
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"]
    for alphabet in alphabets:
        values = [randomness("7" + "".join(rng.choices(alphabet, k=40))) for _ in range(2000)]
        assert sum(v < 0.01 for v in values) < 60
    for text in ("version_1_of_the_user_manual_index_page", "aaaaaaaaaaaaaaaa1111111111111111", "12345678901234567890123456789012"):
        assert randomness(text) < 0.01
    assert randomness("donaudampfschifffahrtsgesellschaft") is None


def test_spans_of_documents(spark):
    key = "q7Zp2LxV9dKf4RtB8mWcY3hN6sJ1"
    texts = [None, "", f"é {key} end", f"token={key}", "page_1_of_the_user_manual_of_the_page_index"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, known int")
    found = {r.doc_id: ([tuple(s) for s in r.known], [tuple(s) for s in r.spans]) for r in secret_spans(docs).collect()}
    assert found[0] == found[1] == ([], [])
    assert found[2] == ([], [(2, 3, 30)])
    assert found[3] == ([(0, 0, 34)], [(0, 0, 34)])
    assert secret_spans(docs.limit(0)).collect() == []


def test_keys_of_letters_and_keys_in_paths(spark, small_tables):
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["".join(rng.choices(letters, k=32)) for _ in range(50)]
    texts = [f"so {key} it is" for key in keys] + ["see com/services/my-app/q7Zp2LxV9dKf4RtB8mWcY3hN6sJ1 there"]
    built = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").union(built)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_spans(docs).where("doc_id < 0").collect()}
    assert sum(found[-1 - i] == [(3, 3, 35)] for i in range(50)) >= 47
    assert found[-51] == [(24, 3, 52)]


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_documents_table(spark, folder, request):
    tables = request.getfixturevalue(folder)
    texts = dict(map(tuple, spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()))
    for row in documents_secret_scan(spark, tables).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        joined = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))


def test_file_names_and_paths_are_ordinary_but_keys_and_uuids_are_not(spark, small_tables):
    rng = random.Random(11)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = "report final user draft index page photo summary letter invoice meeting notes budget image backup project team archive contract".split()
    names = ["_".join([*rng.choices(words, k=3), str(rng.randrange(2000, 2030))]) for _ in range(1000)]
    paths = ["/".join([*rng.choices(words, k=4), str(rng.randrange(10, 99))]) for _ in range(1000)]
    uuids = [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(100)]
    keys = ["".join(rng.choices(alphabet, k=rng.choice([24, 40]))) for _ in range(100)]
    in_paths = [f"team/archive/{key}/page" for key in keys]
    built = [s for s in names + paths + uuids + keys + in_paths]
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-1 - i, f"see {s} there") for i, s in enumerate(built)], "doc_id long, text string")
    )
    spans = {r.doc_id: [tuple(s)[::2] for s in r.spans] for r in secret_spans(docs).where("doc_id < 0").collect()}
    found = [spans[-1 - i] for i in range(len(built))]
    whole = [s == [(4, 4 + len(b))] for s, b in zip(found, built)]
    assert sum(map(bool, found[:1000])) < 20
    assert sum(map(bool, found[1000:2000])) < 20
    assert sum(whole[2000:2100]) > 95
    assert sum(whole[2100:2200]) > 95
    assert sum(map(bool, found[2200:])) > 95
