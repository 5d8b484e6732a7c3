"""Resolving a small, made-up file change feed into the corpus."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termgrove.sources import feed

T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T + dt.timedelta(hours=hours)


# Made-up feed: paths, versions and times are invented for the test.
FILES = [
    (1, "/corpus/a/x.txt", "create", at(0), at(1)),
    (2, "/corpus/a/x.txt", "modify", at(5), at(6)),
    (3, "/corpus/a/x.txt", "modify", at(3), at(30)),  # late report of an older version
    (3, "/corpus/a/x.txt", "modify", at(3), at(30)),  # reported twice
    (4, "/corpus/b/x.txt", "create", at(1), at(2)),  # same base name, other collection
    (5, "/corpus/a/gone.txt", "create", at(1), at(2)),
    (6, "/corpus/a/gone.txt", "delete", at(7), at(8)),
    (7, "/corpus/a/_SUCCESS", "create", at(1), at(2)),
    (8, "/corpus/a/attic/old.txt", "create", at(1), at(2)),
    (9, "/corpus/c/empty.txt", "create", at(1), at(2)),
    (10, "/corpus/c/tie.txt", "create", at(4), at(5)),
    (11, "/corpus/c/tie.txt", "modify", at(4), at(5)),  # same times: larger file_id wins
]
LINES = [
    (1, "/corpus/a/x.txt", 0, "old text"),
    (2, "/corpus/a/x.txt", 0, "New text"),
    (2, "/corpus/a/x.txt", 9, None),
    (2, "/corpus/a/x.txt", 9, None),  # delivered twice
    (3, "/corpus/a/x.txt", 0, "middle"),
    (4, "/corpus/b/x.txt", 0, "other file"),
    (5, "/corpus/a/gone.txt", 0, "deleted later"),
    (7, "/corpus/a/_SUCCESS", 0, "marker"),
    (8, "/corpus/a/attic/old.txt", 0, "nested"),
    (11, "/corpus/c/tie.txt", 0, "winner"),
    (99, "/corpus/c/orphan.txt", 0, "no feed row"),
]


@pytest.fixture(scope="module")
def tables(spark):
    files = spark.createDataFrame(
        FILES, "file_id long, path string, change_type string, modified_at timestamp, arrived_at timestamp"
    )
    lines = spark.createDataFrame(LINES, "file_id long, path string, byte_offset long, line string")
    return files, lines


def test_current_versions(tables):
    files, lines = tables
    got = {
        r.path: (r.doc_id, r.file_id, r.n_lines)
        for r in feed.corpus_files_with_line_counts(feed.current_versions(files), lines).collect()
    }
    assert got == {
        "/corpus/a/x.txt": ("x.txt", 2, 2),
        "/corpus/b/x.txt": ("x.txt", 4, 1),
        "/corpus/c/empty.txt": ("empty.txt", 9, 0),
        "/corpus/c/tie.txt": ("tie.txt", 11, 1),
    }


def test_snapshot_as_of(tables):
    files, _ = tables
    early = {r.path: r.file_id for r in feed.current_versions(files, "2026-01-01T02:00:00Z").collect()}
    assert early == {"/corpus/a/x.txt": 1, "/corpus/b/x.txt": 4, "/corpus/c/empty.txt": 9, "/corpus/a/gone.txt": 5}
    assert feed.current_versions(files, "2025-12-31T00:00:00Z").count() == 0


def test_quarantine_reasons_cover_every_unused_row(tables):
    files, lines = tables
    q = sorted((r.file_id, r.byte_offset, r.reason) for r in feed.line_quarantine(files, lines).collect())
    assert q == [
        (1, 0, "superseded"),
        (2, 9, "duplicate"),
        (3, 0, "superseded"),
        (5, 0, "superseded"),
        (7, 0, "hidden"),
        (8, 0, "nested"),
        (99, 0, "orphan"),
    ]
    used = feed.used_lines(feed.current_versions(files), lines).count()
    assert used + len(q) == len(LINES)


def test_documents_table_joins_files_in_path_order(tables):
    files, lines = tables
    docs = {r.doc_id: (r.text, r.n_files, r.n_lines) for r in feed.documents_table(feed.current_versions(files), lines).collect()}
    assert docs["x.txt"] == ("New text\n\nother file", 2, 3)
    assert docs["empty.txt"] == ("", 1, 0)


def test_version_history(tables):
    files, _ = tables
    h = {r.path: r for r in feed.version_history(files).collect()}
    x = h["/corpus/a/x.txt"]
    assert (x.n_versions, x.n_deletes, x.max_lag_seconds, x.live) == (3, 0, 27 * 3600, True)
    assert h["/corpus/a/gone.txt"].live is False and h["/corpus/a/gone.txt"].n_deletes == 1
    assert h["/corpus/a/_SUCCESS"].live is True


def test_lines_of_a_file_are_dealt_in_stretches(spark):
    versions = spark.createDataFrame([(f, f"/corpus/a/{f}", f"{f}") for f in range(3)], "file_id long, path string, doc_id string")
    offsets = [0, 10, 10, 500, feed.STRETCH + 5, feed.STRETCH + 9]
    lines = spark.createDataFrame([(f, o, f"line {o}") for f in range(3) for o in offsets], "file_id long, byte_offset long, line string").repartition(7)
    near = feed.used_lines(versions, lines, feed.STRETCH)
    assert sorted(map(tuple, near.collect())) == sorted(map(tuple, feed.used_lines(versions, lines).collect()))
    assert near.count() == 15
    stretch = F.floor(F.col("byte_offset") / feed.STRETCH)
    tasks = near.withColumn("task", F.spark_partition_id()).groupBy("file_id", stretch).agg(F.count_distinct("task").alias("n"))
    assert {r.n for r in tasks.collect()} == {1}
