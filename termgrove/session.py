"""Spark session settings and the shared work folder.

Jobs that cut lineage or stage intermediate tables write them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster). The
library reads that setting; only in local mode, where every task runs on one
machine, does it create a folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the engine relies on: UTC for all timestamps, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion by measured size),
# streaming state on disk instead of in memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "termgrove", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir`` (or set on the SparkContext).

    When none is set and Spark runs in local mode (one machine, so a local folder is
    shared by every task), a fresh folder is created and set. On a cluster an unset
    folder is an error: intermediate tables must live on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="termgrove-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder; returns it."""
    return checkpoint_root(spark)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` once with a reliable checkpoint and return the saved copy.

    Used where one result feeds several branches, or where row numbering must stay
    fixed across them; a lost executor re-reads the saved copy instead of recomputing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_table(df: DataFrame) -> DataFrame:
    """Save ``df`` once as a compressed table under the shared work folder and return the saved copy.

    Serves like :func:`cut_lineage`, which writes rows as wide as they lie in memory; postings
    take a fraction of that here.
    """
    path = fresh_work_path(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared work folder for one run's table."""
    return f"{checkpoint_root(spark)}/termgrove-{label}-{uuid.uuid4().hex}"
