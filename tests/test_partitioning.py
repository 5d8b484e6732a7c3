"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

from termgrove.plans import catalog


def _rows(df):
    return sorted((r.term, r.doc_id, r.term_count, r.doc_freq, round(r.tfidf, 9)) for r in df.collect())


def test_index_is_independent_of_partitioning(spark, small_tables):
    base = _rows(catalog.full_index(spark, small_tables))
    conf = spark.conf
    saved = (conf.get("spark.sql.shuffle.partitions"), conf.get("spark.sql.adaptive.enabled"))
    try:
        for partitions, adaptive in [("1", "false"), ("37", "false"), ("3", "true")]:
            conf.set("spark.sql.shuffle.partitions", partitions)
            conf.set("spark.sql.adaptive.enabled", adaptive)
            assert _rows(catalog.full_index(spark, small_tables)) == base
    finally:
        conf.set("spark.sql.shuffle.partitions", saved[0])
        conf.set("spark.sql.adaptive.enabled", saved[1])


def test_top_k_is_independent_of_partitioning(spark, small_tables):
    base = sorted(tuple(r) for r in catalog.top_keywords_per_document(spark, small_tables).collect())
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        assert sorted(tuple(r) for r in catalog.top_keywords_per_document(spark, small_tables).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
