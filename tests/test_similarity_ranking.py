"""Ranking and similarity operators against brute force on small built rows."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from termgrove.operators.ranking import global_rank, running_sum


def test_global_rank_and_running_sum_match_windows(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0, 0, 0, 1, 2]), rng.randint(0, 20), i, rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, s long, d long, v double")
    order = [F.col("s").desc(), F.col("d").asc()]
    ours = {
        r.d: (r.rank, r.running_sum)
        for r in running_sum(df, ["g"], order, "v").collect()
    }
    ranks = {r.d: r.rank for r in global_rank(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    ref = df.select(
        "d", F.row_number().over(w).alias("rank"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cs")
    )
    for r in ref.collect():
        assert ours[r.d][0] == r.rank == ranks[r.d]
        assert math.isclose(ours[r.d][1], r.cs, rel_tol=1e-9)


def _random_docs(rng, n_docs):
    vocab = [f"t{i}" for i in range(40)]
    docs = []
    base = [rng.choice(vocab) for _ in range(12)]
    for d in range(n_docs):
        if d % 5 == 0:
            words = list(base)  # exact copies
        elif d % 5 == 1:
            words = base[:-1] + [rng.choice(vocab)]  # near copies
        else:
            words = [rng.choice(vocab) for _ in range(rng.randint(1, 15))]
        docs.append((d, words))
    return docs
