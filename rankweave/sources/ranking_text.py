"""Ranking output as text, and adjacency text export.

The ranking is written as ``rank<TAB>id`` lines, highest rank first, ties by
id in byte order, with no header.  The sort is range-partitioned, so part
files read in name order give the lines in position order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.functions.formatting import double_text
from rankweave.operators.sequences import running_start
from rankweave.session import shuffle_partitions
from rankweave.sources.adjacency import read_adjacency_text

RESULTS_FOLDER = "ranking"


def order_by_rank(ranks: DataFrame, partitions: int | None = None) -> DataFrame:
    """``position, rank, id`` with positions 1..n in descending rank, equal
    ranks ordered by id.  The ordered rows are stored once, and each
    partition counts on from the ones before it."""
    placed = ranks.select("rank", "id", F.lit(1).alias("one"))
    order = [F.desc("rank"), F.asc("id")]
    return running_start(placed, order, "one", "before", partitions).select(
        (F.col("before") + 1).alias("position"), "rank", "id"
    )


def ranking_lines(ordered: DataFrame) -> DataFrame:
    """Add the output line ``rank text<TAB>id`` to ordered ranks."""
    return ordered.withColumn("line", F.concat(double_text(F.col("rank")), F.lit("\t"), F.col("id")))


def write_ranking(ranks: DataFrame, folder: str, partitions: int | None = None) -> None:
    """Write ``rank<TAB>id`` text lines into ``folder`` (which must not
    exist yet), highest rank first."""
    order = [F.desc("rank"), F.asc("id")]
    parts = partitions or shuffle_partitions(ranks.sparkSession)
    lines = (
        ranks.select("rank", "id")
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select(F.concat(double_text(F.col("rank")), F.lit("\t"), F.col("id")).alias("value"))
    )
    lines.write.mode("errorifexists").text(folder)


def read_ranking_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read a written ranking back: ``position, id, rank, line``; positions
    follow file name order and line order."""
    raw = read_adjacency_text(spark, folder)
    tab = F.instr("line", "\t")
    return raw.select(
        (F.col("line_id") + 1).alias("position"),
        F.col("line").substr(tab + 1, F.length("line")).alias("id"),
        F.substring_index("line", "\t", 1).cast("double").alias("rank"),
        "line",
    )


def adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """``id, line`` in the ranking job's input format: the id, a tab and the
    neighbours joined by single spaces (a node without links gives the id
    and a tab)."""
    return adjacency.select("id", F.concat(F.col("id"), F.lit("\t"), F.array_join("neighbors", " ")).alias("line"))


def write_adjacency_text(lines: DataFrame, folder: str, order_col: str | None = None) -> None:
    """Write ``line`` values as text files with no header into ``folder``
    (which must not exist yet); with ``order_col`` the files read in name
    order give the lines in that column's order."""
    out = lines
    if order_col is not None:
        parts = shuffle_partitions(lines.sparkSession)
        out = lines.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
    out.select(F.col("line").alias("value")).write.mode("errorifexists").text(folder)
