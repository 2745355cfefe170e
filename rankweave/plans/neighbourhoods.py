"""How densely the pages around each page are linked.

Here two different pages are neighbours if at least one links to the other.
Direction, repeated links and links of a page to itself make no difference.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.operators.ranking import STANDARD
from rankweave.plans.crawl_jobs import latest_links
from rankweave.plans.ranker import PreparedGraph, RankOptions, prepare_links
from rankweave.session import cut


def neighbour_graph(links: DataFrame) -> PreparedGraph | None:
    """The neighbours of ``links(src, dst)``, stored in both directions with
    numbers for ids, so that ``out_degree`` is a node's number of neighbours.
    ``None`` without links."""
    both = links.select("src", "dst").union(links.select("dst", "src")).where("src <> dst").distinct()
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    return prepare_links(both.withColumn("weight", F.lit(1).cast("bigint")), nodes, RankOptions(mode=STANDARD, encode_ids=True))


def named(graph: PreparedGraph, rows: DataFrame) -> DataFrame:
    """``rows`` with text ids in place of their numbers."""
    return rows.withColumnRenamed("id", "vid").join(graph.dictionary, "vid").select("id", *[c for c in rows.columns if c != "id"])


def triangles(graph: PreparedGraph) -> DataFrame:
    """``id, triangles`` for every node in a triangle.

    Each link is kept once, at the end with fewer neighbours.  So no node keeps
    more than the square root of twice the number of links, hubs included.  The
    third corners of a link's triangles are what both of its ends keep."""
    degree = graph.state.select("id", F.struct("out_degree", "id").alias("place"))
    ends = graph.edges.select("src", "dst").join(degree.toDF("src", "src_place"), "src").join(degree.toDF("dst", "dst_place"), "dst")
    kept = cut(ends.where("src_place < dst_place").groupBy("src").agg(F.collect_set("dst").alias("kept")))
    sides = kept.select("src", "kept", F.explode("kept").alias("dst")).join(kept.toDF("dst", "others"), "dst")
    found = sides.select("src", "dst", F.array_intersect("kept", "others").alias("third")).where("size(third) > 0")

    def corner(node, count):
        return F.struct(node.alias("id"), count.cast("bigint").alias("n"))

    corners = F.concat(
        F.array(corner(F.col("src"), F.size("third")), corner(F.col("dst"), F.size("third"))),
        F.transform("third", lambda c: corner(c, F.lit(1))),
    )
    return found.select(F.explode(corners).alias("c")).groupBy("c.id").agg(F.sum("c.n").alias("triangles"))


def clustering(links: DataFrame) -> DataFrame:
    """``id, neighbours, triangles, clustering`` for every node: how many pairs
    of its neighbours are neighbours of each other, and their share of all such
    pairs (null with fewer than two neighbours)."""
    graph = neighbour_graph(links)
    if graph is None:
        return links.sparkSession.createDataFrame([], "id string, neighbours bigint, triangles bigint, clustering double")
    n, found = F.col("out_degree"), F.coalesce("triangles", F.lit(0))
    return named(graph, graph.state.join(triangles(graph), "id", "left").select(
        "id", n.alias("neighbours"), found.alias("triangles"), F.when(n > 1, found / (n * (n - 1) / 2)).alias("clustering")
    ))


def core_numbers(links: DataFrame) -> DataFrame:
    """``id, core`` for every node: the greatest ``k`` for which it belongs to
    a set of nodes that each have ``k`` neighbours within the set.

    Nodes start with their number of neighbours.  Then each takes the greatest
    ``k`` that at least ``k`` of its neighbours reach, until nothing changes.
    Equal numbers are counted before they are compared, so that a hub costs as
    many rows as there are different numbers around it."""
    graph = neighbour_graph(links)
    if graph is None:
        return links.sparkSession.createDataFrame([], "id string, core int")
    keys = ["src", "salt"] if graph.salted else ["src"]
    above = Window.partitionBy("id").orderBy(F.desc("core"))
    cores, changed = cut(graph.state.select("id", "fanout", F.col("out_degree").alias("core"))), True
    while changed:
        sent = cores.select(
            F.col("id").alias("src"), "core", *([F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("salt")] if graph.salted else [])
        )
        around = graph.edges.join(sent.hint("shuffle_hash"), keys).groupBy(F.col("dst").alias("id"), "core").agg(F.count(F.lit(1)).alias("n"))
        reached = around.select("id", F.least("core", F.sum("n").over(above)).alias("reached")).groupBy("id").agg(F.max("reached").alias("reached"))
        seen = Observation(f"cores_{uuid.uuid4().hex[:8]}")
        cores = cut(
            cores.join(reached, "id", "left").withColumn("reached", F.coalesce("reached", F.lit(0)))
            .observe(seen, F.count(F.when(F.col("reached") != F.col("core"), 1)).alias("changed"))
            .select("id", "fanout", F.col("reached").alias("core"))
        )
        changed = seen.get["changed"] > 0
    return named(graph, cores.select("id", F.col("core").cast("int")))


def page_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """Link triangles around every page of the latest crawl."""
    return clustering(latest_links(spark, tables))


def page_core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """How deep every page of the latest crawl sits in the densely linked part
    of the web."""
    return core_numbers(latest_links(spark, tables))
