"""Alerts: saved queries that are met by new file versions while file changes stream in.

The saved queries are turned into an index of their own, from words to queries. Each
micro-batch of the feed looks up the lines of its new versions, cuts them into terms and
meets that index with them, so the work follows the new text and not the number of queries.

Every visible version that is created or modified counts once, also if it arrives late or
has been replaced since. Reports and lines that come twice alert once. Alerts are appended
batch by batch and count once their batch is committed (see :class:`BatchStore`), so a stop
at any point neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from termgrove.functions.text import is_visible_corpus_path, query_words
from termgrove.operators.tokenize import tokenize_lines
from termgrove.session import cut_lineage
from termgrove.streaming.batch_store import BatchStore
from termgrove.streaming.query_log import new_rows

SEEN_SCHEMA = StructType([StructField("file_id", LongType()), StructField("arrived_at", TimestampType())])
ALERTS_SCHEMA = StructType(
    [
        StructField("query_id", LongType()),
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("n_words", LongType()),
    ]
)


class AlertWriter:
    """``foreachBatch`` processor that alerts saved queries to new versions with one of their words.

    ``queries``: ``(query_id, query)``; null and word-less ones never alert. ``lines``:
    ``(file_id, byte_offset, line)``, where a version's lines are found when its report arrives.
    """

    def __init__(self, queries: DataFrame, lines: DataFrame, root: str):
        words = queries.select("query_id", F.explode(F.array_distinct(query_words(F.col("query")))).alias("term"))
        self.words = words.distinct()
        self.lines = lines.select("file_id", "line")
        self.store = BatchStore(queries.sparkSession, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the alerts of one micro-batch of feed rows."""
        seen = self.store.read("seen", SEEN_SCHEMA, before=batch_id)
        fresh = new_rows(batch, seen, "file_id", "arrived_at").transform(cut_lineage)
        versions = fresh.where((F.col("change_type") != "delete") & is_visible_corpus_path(F.col("path"))).select("file_id", "path", "arrived_at")
        # The range of ids reaches the scan, so that parts of the line table without new versions aren't read.
        ids = versions.agg(F.min("file_id").alias("first"), F.max("file_id").alias("last")).first()
        lines = self.lines.where(F.col("file_id").between(F.lit(ids["first"]), F.lit(ids["last"]))).join(versions.select("file_id"), "file_id")
        found = tokenize_lines(lines, "file_id").distinct().join(self.words, "term")
        counted = found.groupBy("query_id", "file_id").agg(F.count("*").alias("n_words"))
        alerts = counted.join(versions, "file_id").select(*[f.name for f in ALERTS_SCHEMA.fields])
        self.store.write("seen", fresh.select("file_id", "arrived_at"), batch_id)
        self.store.write("alerts", alerts, batch_id)
        self.store.commit(batch_id)

    def alerts(self) -> DataFrame:
        """Every committed alert: ``query_id, file_id, path, arrived_at, n_words``."""
        return self.store.read("alerts", ALERTS_SCHEMA).drop("batch_id")
