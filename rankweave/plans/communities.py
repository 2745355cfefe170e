"""Communities of pages that link among themselves far more than with the rest.

The measure is modularity: the share of links within communities, less the
share that chance would put there.  Starting from a given division, pages move
to the neighbouring community that raises it most, as long as it rises.  Then
whole communities join while that still pays.  So the result is never worse than
the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.functions.urls import host_of
from rankweave.operators.groups import join_groups
from rankweave.plans.crawl_jobs import latest_links
from rankweave.session import cut

#: The least rise of modularity for another round of moves.
RISE = 1e-3
#: Communities join if this raises modularity by more.  Such a pair has at least
#: this share of all links, so there are never more than 2,000 of them.
JOIN = 5e-4


def moved(edges: DataFrame, nodes: DataFrame, links: float) -> DataFrame:
    """``nodes(id, part, weight, rows)`` after moves between parts.

    ``edges(a, b, w, weight)`` has every link in both directions, and one row
    with ``w = 0`` from each node to itself, which stands for staying.  In each
    round a random half of the nodes may move, so that neighbours don't swap."""
    best, quality, turn = nodes, float("-inf"), 0
    while True:
        totals = cut(nodes.groupBy("part").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("pages")))
        placed = cut(join_groups(nodes, totals, "part", "pages"))
        around = cut(
            join_groups(edges, placed.select(F.col("id").alias("b"), "part", "total", "rows"), "b", "rows")
            .groupBy("a", "weight", "part", "total").agg(F.sum("w").alias("w"), F.bool_or(F.col("a") == F.col("b")).alias("own"))
        )
        inside = around.where("own").agg(F.sum("w")).first()[0]
        now = inside / (2 * links) - totals.agg(F.sum((F.col("total") / (2 * links)) ** 2)).first()[0]
        if now < quality + RISE:
            return nodes if now > quality else best
        best, quality, turn = nodes, now, turn + 1
        others = F.col("total") - F.when(F.col("own"), F.col("weight")).otherwise(0)
        gain = F.col("w") / links - F.col("weight") * others / (2 * links**2)
        aims = around.groupBy(F.col("a").alias("id")).agg(F.max(F.struct(gain.alias("gain"), "own", "part"))["part"].alias("aim"))
        moves = F.xxhash64("id", F.lit(turn)) % 2 == 0
        nodes = cut(placed.join(aims, "id").select("id", F.when(moves, F.col("aim")).otherwise(F.col("part")).alias("part"), "weight", "rows"))


def joined(edges: DataFrame, nodes: DataFrame, links: float) -> DataFrame:
    """``id, part`` after whole parts have joined, until no two of them gain
    more than :data:`JOIN`."""
    totals = cut(nodes.groupBy("part").agg(F.sum("weight").alias("total")))
    names = totals.select("part", F.col("part").alias("now"))
    sides = edges.where("a < b").select("a", "b", "w")
    for end in ("a", "b"):
        place = nodes.select(F.col("id").alias(end), F.col("part").alias(f"part_{end}"), "rows")
        sides = join_groups(sides, place, end, "rows").drop("rows")
    sides = sides.select(F.least("part_a", "part_b").alias("one"), F.greatest("part_a", "part_b").alias("other"), "w")
    while True:
        sides = cut(sides.where("one <> other").groupBy("one", "other").agg(F.sum("w").alias("w")))
        gain = F.col("w") / links - F.col("one_total") * F.col("other_total") / (2 * links**2)
        pairs = sides.join(totals.toDF("one", "one_total"), "one").join(totals.toDF("other", "other_total"), "other").select(
            gain.alias("gain"), "one", "other"
        ).where(F.col("gain") > JOIN).collect()
        taken: dict[str, str] = {}
        for _, one, other in sorted(pairs, reverse=True):
            if one not in taken and other not in taken:
                taken[one] = taken[other] = one
        if not taken:
            return nodes.join(names, "part").select("id", F.col("now").alias("part"))
        new = F.broadcast(edges.sparkSession.createDataFrame(list(taken.items()), "old string, new string"))

        def renamed(rows: DataFrame, column: str) -> DataFrame:
            known = rows.join(new, F.col(column) == F.col("old"), "left")
            return known.withColumn(column, F.coalesce("new", column)).drop("old", "new")

        totals = cut(renamed(totals, "part").groupBy("part").agg(F.sum("total").alias("total")))
        names = cut(renamed(names, "now"))
        ends = renamed(renamed(sides, "one"), "other")
        sides = ends.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"), "w")


def communities(links: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """``id, community`` for every node of ``links(src, dst)``; communities are
    named after their smallest member.

    Repeated links count, in both directions alike; links of a node to itself
    don't.  ``start(id, part)`` is a division to begin with; without it, every
    node begins alone.  Nodes without links to others stay alone."""
    pairs = links.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    pairs = cut(pairs)
    total = pairs.agg(F.sum("w")).first()[0]
    ids = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    if not total:
        return ids.select("id", F.col("id").alias("community"))
    both = pairs.union(pairs.select("b", "a", "w"))
    both = cut(both.union(both.select("a", F.col("a").alias("b"), F.lit(0.0)).distinct()))
    ends = cut(both.groupBy("a").agg(F.sum("w").alias("weight"), F.count(F.lit(1)).alias("rows")))
    edges = cut(join_groups(both, ends, "a", "rows").select("a", "b", "w", "weight"))
    nodes = ends.withColumnRenamed("a", "id")
    if start is None:
        nodes = nodes.withColumn("part", F.col("id"))
    else:
        nodes = nodes.join(start, "id", "left").withColumn("part", F.coalesce("part", "id"))
    parts = cut(joined(edges, moved(edges, cut(nodes.select("id", "part", "weight", "rows")), total), total))
    first = cut(parts.groupBy("part").agg(F.min("id").alias("community"), F.count(F.lit(1)).alias("pages")))
    named = join_groups(parts, first, "part", "pages").select("id", "community")
    return ids.join(named, "id", "left").select("id", F.coalesce("community", "id").alias("community"))


def page_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Communities of the latest crawl's pages, starting from its hosts."""
    links = latest_links(spark, tables).select("src", "dst")
    ids = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    return communities(links, ids.select("id", host_of(F.col("id")).alias("part")))
