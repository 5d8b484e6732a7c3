"""Exact ranks within groups without sending a whole group to one task.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside a single task; a
query that hits every document would make that one task sort the whole corpus.
:func:`global_rank` instead sorts all rows with a range-partitioned global sort (a
big group is cut across many partitions), numbers rows inside each partition, and
adds to each row the number of rows its group holds in earlier partitions. Only a
small table of ``(group, partition) -> row count`` is aggregated per group.
The numbered rows are saved, so this needs ``spark.checkpoint.dir``.

For the first ``k`` rows of each group, use :func:`termgrove.operators.search.top_k`,
which lets Spark cut each group to ``k`` rows per map partition before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.session import saved_table


def global_rank(df: DataFrame, group_cols: list[str], order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its group in the given total order.

    The order must be total within a group (break ties with a unique column) for the
    ranks to be deterministic.
    """
    ordered = df.orderBy(*[F.col(c).asc() for c in group_cols], *order_cols)
    # Row numbers depend on how the sort cut the data, so the numbered table is saved
    # once (a table in the shared checkpoint folder) and both uses
    # below read the same rows, also after a lost executor.
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    ).transform(saved_table)
    per_part = tagged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *group_cols,
        "_part",
        "_first_row",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    joined = tagged.join(offsets, [*group_cols, "_part"])
    rank = F.col("_offset") + (F.col("_row") - F.col("_first_row")) + F.lit(1)
    return joined.select(*df.columns, rank.cast("long").alias(rank_col))


def running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    value_col: str,
    rank_col: str = "rank",
    sum_col: str = "running_sum",
) -> DataFrame:
    """Add each row's position and the inclusive running sum of ``value_col`` within its group.

    Same technique as :func:`global_rank`: a range-partitioned global sort cuts big
    groups across partitions; sums inside a partition are windowed per
    ``(group, partition)`` and shifted by the totals of earlier partitions.
    """
    ordered = df.orderBy(*[F.col(c).asc() for c in group_cols], *order_cols)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    ).transform(saved_table)
    per_part = tagged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value_col).alias("_s"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *group_cols,
        "_part",
        "_first_row",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s_before"),
    )
    inside = Window.partitionBy(*group_cols, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(offsets, [*group_cols, "_part"])
    return joined.select(
        *df.columns,
        (F.col("_n_before") + F.col("_row") - F.col("_first_row") + F.lit(1)).cast("long").alias(rank_col),
        (F.col("_s_before") + F.sum(value_col).over(inside)).alias(sum_col),
    )
