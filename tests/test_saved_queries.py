"""Queries, saved or logged, on small built rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from termgrove.operators.query_log import related_queries
from termgrove.operators.spelling import spelling_suggestions


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_suggestions_equal_a_search_through_all_terms(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abé日", k=rng.randint(1, n)))
    terms = {word(6): rng.randint(1, 4) for _ in range(150)} | {",": 99, "a,": 99, "x" * 3000: 1}
    queries = [(i % 90, " ".join([word(6).upper(), word(7) + rng.choice(["", ","]), word(3)])) for i in range(90)]
    queries += [queries[5], (900, None), (901, " "), (902, "x" * 2999), (903, "unlike-all unlike-all")]
    asked = {}
    for query_id, query in set(queries):
        for w in (query or "").lower().split():
            asked.setdefault(w, set()).add(query_id)
    expected = set()
    for w in asked.keys() - terms.keys():
        near = [(-n, t.encode(), t) for t, n in terms.items() if t.isalnum() and one_edit(w, t)]
        best = min(near, default=(None, None, None))
        expected.add((w, len(asked[w]), best[2], -best[0] if near else None))
    log = spark.createDataFrame(queries, "query_id long, query string")
    found = spelling_suggestions(log, spark.createDataFrame(list(terms.items()), "term string, doc_freq long")).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 50


def test_related_queries_equal_a_comparison_of_all(spark):
    rng = random.Random(8)
    rows = [(99, f"q{i}") for i in range(30)]  # one account that sends everything
    rows += [(rng.choice([None, *range(12)]), f" Q{min(int(rng.expovariate(0.2)), 29)} ") for _ in range(250)]
    senders = {}
    for user, query in rows:
        if user is not None:
            senders.setdefault(query.strip().lower(), set()).add(user)
    expected = set()
    for query, own in senders.items():
        shared = [(len(own & users) / len(own | users), len(own & users), q) for q, users in senders.items() if q != query and len(own & users) > 1]
        best = sorted(shared, key=lambda s: (-s[0], -s[1], s[2]))[:5]
        expected |= {(query, rank, q, n, round(share, 9)) for rank, (share, n, q) in enumerate(best, 1)}
    found = related_queries(spark.createDataFrame(rows, "user_id long, query string")).collect()
    assert {(r.query, r.rank, r.related, r.n_users, round(r.share, 9)) for r in found} == expected
