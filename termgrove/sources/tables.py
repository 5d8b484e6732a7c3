"""Reading the input tables of a collection folder.

A *tables folder* holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Readers return plain DataFrames; Catalyst prunes columns and pushes filters into
the Parquet scan, so selecting two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | str, file_format: str = "parquet") -> DataFrame | None:
    """Read a folder of Parquet or other files, or None if nothing was written there yet; any other error is raised."""
    try:
        return spark.read.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def require_new(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if something lies at an output location, whatever it is."""
    if read_if_written(spark, path, "value string", "text") is not None:
        raise FileExistsError(f"output location exists: {path}")


def corpus_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The file change feed and the raw lines: ``(corpus_files, corpus_lines)``."""
    return read_table(spark, tables_dir, "corpus_files"), read_table(spark, tables_dir, "corpus_lines")
