"""Joining with a side that is usually small, without relying on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.session import cut_lineage

BROADCAST_ROWS = 500_000


def checked_side(side: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Save one side of a join and mark it for broadcast if it has at most ``max_rows`` short rows.

    A larger side is joined by shuffle. Being saved, it then shares no stage with the work
    that made it, so Spark can split the other side's large keys.
    """
    saved = cut_lineage(side)
    return F.broadcast(saved) if saved.count() <= max_rows else saved
