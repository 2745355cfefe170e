"""Adjacency export: raw text lines in, parsed ``adjacency`` frame out.

``adjacency`` has one row per input line::

    line_id bigint, id string, neighbors array<string>, is_dangling boolean

``line_id`` orders the lines as they appear in the export (by file name,
then position in the file); where an id has several lines, the one with the
greatest ``line_id`` is its last line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.functions.text import neighbour_list, split_first_tab, strip_trailing_cr

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def parse_adjacency(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse raw adjacency lines.

    One trailing carriage return is removed; the id is the text before the
    first tab; ``is_dangling`` is true exactly when nothing follows the first
    tab; neighbours are split at single spaces with trailing empty tokens
    dropped.  Blank lines give id ``''`` and are dangling.
    """
    text = strip_trailing_cr(F.col(line_col))
    node_id, rest = split_first_tab(text)
    return lines.select(
        *[F.col(c) for c in keep],
        node_id.alias("id"),
        neighbour_list(rest).alias("neighbors"),
        (rest == "").alias("is_dangling"),
    )


def read_adjacency_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every UTF-8 text file under ``path`` (a file, a folder searched
    recursively, or a glob) as adjacency lines.

    Returns ``line_id, file_name, line_no, line``, where ``line_id`` is the
    0-based position of the line in the whole export, files taken in name
    order.  Positions are derived without moving lines: every file split is
    counted once, the per-split counts are turned into offsets on a table
    with one row per split, and the offsets are broadcast back.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = (
        spark.read.option("recursiveFileLookup", "true").option("encoding", "UTF-8").text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    splits = raw.groupBy("file_name", "block_start").agg(
        F.min("_row").alias("first_row"), F.count(F.lit(1)).alias("rows")
    )
    # One row per file split: small, bounded by the split count.
    in_order = Window.orderBy("file_name", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name",
        "block_start",
        "first_row",
        F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("line_offset"),
        F.coalesce(F.sum("rows").over(in_file), F.lit(0)).alias("file_offset"),
    )
    joined = raw.join(F.broadcast(offsets), ["file_name", "block_start"])
    within = F.col("_row") - F.col("first_row")
    return joined.select(
        (F.col("line_offset") + within).alias("line_id"),
        F.col("file_name"),
        (F.col("file_offset") + within + 1).cast("int").alias("line_no"),
        F.col("line"),
    )
