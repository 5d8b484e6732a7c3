"""Window counts and sessions of the query log, kept up to date by streaming state.

Spark's own state remembers which queries, and which users in which window, were seen; it
lies in the stream's checkpoint. Only what is new passes it, so a micro-batch adds a few
counts per window and a few stretches of activity per user, and a reader adds those up
instead of going through the log again.

Rows may come in any order and as late as they like: without ``keep_for`` nothing is ever
forgotten. For an endless log set it to the longest delay, such as ``49 hours``; a row that
repeats an earlier one after more time than that is taken for a new one.

State grows with the log, so use the state store on disk (the ``build_session`` setting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from termgrove.operators.query_log import merge_activity, session_activity
from termgrove.session import cut_lineage
from termgrove.streaming.batch_store import BatchStore

VOLUMES_SCHEMA = StructType(
    [StructField("window_start", TimestampType()), StructField("n_queries", LongType()), StructField("n_users", LongType())]
)
ACTIVITY_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
        StructField("n_queries", LongType()),
    ]
)


def first_seen(log: DataFrame, minutes: int = 10, keep_for: str | None = None) -> DataFrame:
    """The first row of each query, and of each user in each window of issue time.

    ``log`` is a stream of logged queries. ``kind`` is ``query`` or ``user``; both kinds
    keep ``user_id`` and ``issued_at``.
    """
    window = F.window("issued_at", f"{minutes} minutes").start
    seen = F.array(F.struct(F.lit("query").alias("kind"), F.col("query_id").alias("id")), F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")))
    keys = ["kind", "id", "window_start"]
    rows = log.withWatermark("logged_at", keep_for) if keep_for else log
    rows = rows.select("logged_at", "issued_at", "user_id", window.alias("window_start"), F.inline(seen)).where("id IS NOT NULL")
    return rows.dropDuplicatesWithinWatermark(keys) if keep_for else rows.dropDuplicates(keys)


class LogReports:
    """``foreachBatch`` processor for :func:`first_seen`: window counts and user sessions."""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30):
        self.store = BatchStore(spark, root)
        self.gap_minutes = gap_minutes

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = cut_lineage(batch)  # once, or each output would go through the state again
        volumes = new.groupBy("window_start").agg(F.count_if(F.col("kind") == "query").alias("n_queries"), F.count_if(F.col("kind") == "user").alias("n_users"))
        self.store.write("volumes", volumes, batch_id)
        self.store.write("activity", session_activity(new.where("kind = 'query'"), self.gap_minutes), batch_id)
        self.store.commit(batch_id)

    def volume_windows(self) -> DataFrame:
        """Distinct queries and users per window: ``window_start, n_queries, n_users``."""
        added = self.store.read("volumes", VOLUMES_SCHEMA).groupBy("window_start")
        return added.agg(F.sum("n_queries").alias("n_queries"), F.sum("n_users").alias("n_users"))

    def sessions(self) -> DataFrame:
        """Sessions of each user: ``user_id, session_start, session_end, n_queries``."""
        return merge_activity(self.store.read("activity", ACTIVITY_SCHEMA), self.gap_minutes)
