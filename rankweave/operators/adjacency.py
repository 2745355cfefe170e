"""Operators over a parsed adjacency frame (``line_id, id, neighbors,
is_dangling``): links, degrees, counts and the parts of the first compat
iteration.

``N`` is always the number of lines (blank and repeated lines included),
``S`` the fixed-point scale derived from it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankweave.functions.numeric import INT_MAX, scale_for_count, scale_for_count_col


def adjacency_links(adjacency: DataFrame) -> DataFrame:
    """One row per listed neighbour occurrence: ``line_id, position, src,
    dst, out_degree``.  Dangling lines and empty lists give no rows."""
    return adjacency.select(
        "line_id",
        F.col("id").alias("src"),
        F.size("neighbors").alias("out_degree"),
        F.posexplode("neighbors").alias("position", "dst"),
    ).select("line_id", "position", "src", "dst", "out_degree")


def out_degrees(adjacency: DataFrame) -> DataFrame:
    """``line_id, id, out_degree``: neighbours listed by each line, repeats
    and empty-string neighbours included."""
    return adjacency.select("line_id", "id", F.size("neighbors").alias("out_degree"))


def dangling_lines(adjacency: DataFrame) -> DataFrame:
    """Lines with nothing after the first tab (blank lines included)."""
    return adjacency.where("is_dangling").select("line_id", "id")


def node_count(adjacency: DataFrame) -> DataFrame:
    """One row: ``node_count`` (lines, not distinct ids) and ``scale``."""
    counted = adjacency.agg(F.count(F.lit(1)).alias("node_count"))
    return counted.select("node_count", scale_for_count_col(F.col("node_count")).alias("scale"))


def line_count(adjacency: DataFrame) -> int:
    return int(adjacency.count())


def initial_ranks(adjacency: DataFrame, n: int | None = None) -> DataFrame:
    """``line_id, id, rank`` with every line at ``1/N``."""
    n = line_count(adjacency) if n is None else n
    return adjacency.select("line_id", "id", F.lit(1.0 / n if n else None).cast("double").alias("rank"))


def rank_contributions(adjacency: DataFrame, n: int | None = None) -> DataFrame:
    """Share of rank each link occurrence carries in the first iteration:
    ``(1/N) / out_degree`` of its line."""
    n = line_count(adjacency) if n is None else n
    links = adjacency_links(adjacency)
    return links.select(
        "line_id", "position", "src", "dst", (F.lit(1.0 / n) / F.col("out_degree")).alias("contribution")
    )


def rank_inflow(adjacency: DataFrame, n: int | None = None) -> DataFrame:
    """``id, inflow``: per link target, the rank received in the first
    iteration.  Partially aggregated before the shuffle, so hub targets cost
    one row per map partition."""
    return rank_contributions(adjacency, n).groupBy(F.col("dst").alias("id")).agg(
        F.sum("contribution").alias("inflow")
    )


def first_dangling_mass(n: int, dangling: int) -> tuple[int, float]:
    """``(S, D)`` before the first iteration: ``D`` is ``q(1/N)`` summed
    over the dangling lines, divided by ``S``."""
    scale = scale_for_count(n)
    if n == 0:
        return 0, 0.0
    q0 = min(math.floor((1.0 / n) * scale), INT_MAX)
    return scale, float(dangling * q0) / float(scale)


def dangling_mass(adjacency: DataFrame) -> DataFrame:
    """One row: ``dangling_mass, node_count, scale`` before iteration one."""
    spark = adjacency.sparkSession
    row = adjacency.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("is_dangling"), 1).otherwise(0)), F.lit(0)).alias("dangling"),
    ).first()
    n, dangling = int(row["n"]), int(row["dangling"])
    scale, mass = first_dangling_mass(n, dangling)
    return spark.createDataFrame([(mass, n, scale)], "dangling_mass double, node_count bigint, scale bigint")


def attach_inflow(adjacency: DataFrame, n: int | None = None) -> DataFrame:
    """Every node (ids and link targets) with ``prev_rank`` (``1/N`` for ids
    with a line, 0 for targets without one), the ``inflow`` of iteration
    one and ``is_dangling`` from its last line (targets without a line are
    dangling).  One aggregation over lines and link rows, no join."""
    n = line_count(adjacency) if n is None else n
    r0 = 1.0 / n if n else 0.0
    last = F.struct(F.col("line_id").alias("line_id"), F.col("is_dangling").alias("is_dangling"))
    line_rows = adjacency.select("id", last.alias("last"), F.lit(1).alias("n_lines"), F.lit(0.0).alias("inflow"))
    link_rows = (
        adjacency.where(F.size("neighbors") > 0)
        .select(F.explode("neighbors").alias("id"), (F.lit(r0) / F.size("neighbors")).alias("inflow"))
        .select(
            "id",
            F.lit(None).cast(line_rows.schema["last"].dataType).alias("last"),
            F.lit(0).alias("n_lines"),
            "inflow",
        )
    )
    nodes = line_rows.unionByName(link_rows).groupBy("id").agg(
        F.max("last").alias("last"), F.sum("n_lines").alias("n_lines"), F.sum("inflow").alias("inflow")
    )
    return nodes.select(
        "id",
        F.when(F.col("n_lines") > 0, F.lit(r0)).otherwise(F.lit(0.0)).alias("prev_rank"),
        F.col("inflow"),
        F.coalesce(F.col("last.is_dangling"), F.lit(True)).alias("is_dangling"),
    )
