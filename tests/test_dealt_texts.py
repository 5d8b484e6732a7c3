"""Dealing whole texts out to tasks of bounded size."""

from __future__ import annotations

from termgrove.operators.tokenize import dealt_by_document


def test_more_text_is_dealt_to_more_tasks(spark):
    docs = spark.createDataFrame([(n, "word " * 20) for n in range(100)] + [(None, None)], "doc_id long, text string")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert dealt_by_document(docs).rdd.getNumPartitions() == least
    assert dealt_by_document(docs, task_bytes=500).rdd.getNumPartitions() == 20
    assert dealt_by_document(docs.limit(0)).count() == 0
    assert sorted(dealt_by_document(docs, task_bytes=500).collect(), key=str) == sorted(docs.collect(), key=str)
