"""Query-log streams: scoring logged queries as they arrive, and log-derived reports.

Copies of a logged row are identical (same ``query_id`` and ``logged_at``). Each
micro-batch is compared with the stored rows of its own log times, so copies go and no
row is lost for being late.

* :class:`QueryScorer` scores each micro-batch against a fixed stored index and
  appends the hits of that batch (its own folder, committed last), so a restart
  neither loses nor repeats a query's hits.
* :class:`LogAccumulator` keeps the de-duplicated rows per batch; hourly trends and other
  reports are then computed over every committed row, so late rows (any delay) count.

Window counts and sessions have a state of their own, see :mod:`termgrove.streaming.log_state`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from termgrove.operators import query_log
from termgrove.operators.search import batch_search

LOG_SCHEMA = StructType(
    [
        StructField("query_id", LongType()),
        StructField("issued_at", TimestampType()),
        StructField("logged_at", TimestampType()),
        StructField("user_id", LongType()),
        StructField("query", StringType()),
    ]
)
SCORED_SCHEMA = StructType([StructField("query_id", LongType()), StructField("logged_at", TimestampType())])
HITS_SCHEMA = StructType(
    [StructField("query_id", LongType()), StructField("doc_id", StringType()), StructField("score", DoubleType())]
)


def log_stream(spark: SparkSession, log_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Logged query rows of Parquet files arriving in ``log_dir``, as a stream."""
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(log_dir)


def new_rows(batch: DataFrame, stored: DataFrame, key: str = "query_id", time: str = "logged_at") -> DataFrame:
    """Rows of a batch whose ``key`` isn't stored yet, each once, however late they are.

    Copies carry the same ``time``, so only stored rows within the batch's times are compared.
    """
    times = batch.agg(F.min(time).alias("low"), F.max(time).alias("high")).first()
    near = stored.where(F.col(time).between(F.lit(times["low"]), F.lit(times["high"])))
    return batch.dropDuplicates([key]).join(near.select(key), key, "left_anti")


def start(stream: DataFrame, processor, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with ``available_now`` it stops after the input present now."""
    writer = stream.writeStream.foreachBatch(processor.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
