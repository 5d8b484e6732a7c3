"""When terms first enter the corpus vocabulary.

Every visible, non-delete file version counts, current or not. A term's first day
is the UTC date of the earliest ``arrived_at`` among versions whose lines contain
it. The per-term minimum is an aggregate combined map-side; the per-day running
total runs over one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.text import is_visible_corpus_path
from termgrove.functions.times import utc_date
from termgrove.operators.tokenize import tokenize_lines


def vocabulary_growth(files: DataFrame, lines: DataFrame) -> DataFrame:
    """New and cumulative distinct terms per day of arrival: ``(day, new_terms, total_terms)``."""
    arrivals = (
        files.filter((F.col("change_type") != "delete") & is_visible_corpus_path(F.col("path")))
        .groupBy("file_id")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .select("file_id", utc_date(F.col("arrived_at")).alias("day"))
    )
    version_lines = (
        lines.select("file_id", "byte_offset", "line")
        .join(arrivals, "file_id")
        .dropDuplicates(["file_id", "byte_offset"])
    )
    first_day = (
        tokenize_lines(version_lines.select("day", "line"), "day")
        .groupBy("term")
        .agg(F.min("day").alias("day"))
    )
    per_day = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_terms"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "new_terms", F.sum("new_terms").over(running).alias("total_terms"))
