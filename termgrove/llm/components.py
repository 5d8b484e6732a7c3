"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of a link; a component's id is its smallest node.

    ``links`` has two long columns, the ends of each link; directions, repeats, loops
    and rows with a null end don't matter. Every step first hangs each node's larger
    neighbours, then its smaller ones, onto the smallest neighbour, so long chains
    shrink quickly and the table never outgrows the links. Minima are aggregated before
    they are joined back, so a node with very many links is spread over tasks.
    """
    left, right = links.columns
    tree = _distinct_links(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low")).where(F.col(left).isNotNull() & F.col(right).isNotNull()))
    state = _fingerprint(tree)
    while True:
        both = tree.unionByName(tree.select(F.col("low").alias("node"), F.col("node").alias("low")))
        root = both.groupBy("node").agg(F.min("low").alias("root")).withColumn("root", F.least("root", "node"))
        hung = both.join(root, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        hung = hung.distinct()
        lowest = hung.groupBy("node").agg(F.min("low").alias("root"))
        folded = hung.join(lowest, "node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        tree = _distinct_links(folded.unionByName(lowest.withColumnRenamed("root", "low")))
        before, state = state, _fingerprint(tree)
        if state == before:
            return tree.select("node", F.col("low").alias("component")).unionByName(
                tree.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )


def _distinct_links(links: DataFrame) -> DataFrame:
    return cut_lineage(links.where("node > low").distinct())


def _fingerprint(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first())
