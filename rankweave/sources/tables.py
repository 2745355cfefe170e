"""Access to the input tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The adjacency export as raw lines: ``line_id, file_name, line_no,
    line``."""
    return read_table(spark, folder, "adj_lines")
