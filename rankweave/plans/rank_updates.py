"""Ranks carried forward from one link set to the next.

Ranks are kept as *weights*: ``w = 1 + d * (sum of w(u) / out_degree(u) over
links from u)``.  The standard rank of a node is its share of all weights.
Unlike ranks, weights do not depend on the number of nodes or on the dead ends,
so a changed link only matters where it leads.

Each node also keeps a *residual*: by how much its weight misses that equation.
New links change the residuals of the pages that changed sources link to, or
linked to before.  A node whose residual is too large takes it into its weight
and passes its share on along its links, until all residuals are small.  Since
every weight is at least 1, residuals of up to ``t`` keep all weights within a
relative error of ``t``, whatever the size of the graph.

Weights, residuals and links are saved together, so no error builds up from one
update to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankweave.operators.changes import apply_link_changes
from rankweave.operators.ranking import STANDARD
from rankweave.plans.change_jobs import export_nodes, export_pairs
from rankweave.plans.grouped import StoredGraph
from rankweave.plans.link_steps import along
from rankweave.plans.ranker import RankOptions, decode_state, encode_ends, encode_state, fanout_of, node_dictionary, stored_links
from rankweave.session import States, cut, finished_writes, new_version, partitions_for, scratch_folder, shuffle_partitions
from rankweave.sources.adjacency import parse_adjacency
from rankweave.sources.tables import export_lines, read_table

#: Accuracy of every published rank.
RELATIVE_ERROR = 1e-3


def passed_on(links: DataFrame, weights: DataFrame, damping: float) -> DataFrame:
    """``id, amount``: what the sources of ``links(src, dst)`` send to each
    target with their present ``weights(id, weight)``."""
    senders = links.groupBy("src").agg(F.count(F.lit(1)).alias("degree")).join(weights, F.col("src") == F.col("id"))
    share = senders.select("src", (F.col("weight") * damping / F.col("degree")).alias("share"))
    return links.join(share, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("amount"))


def sharing_graph(pairs: DataFrame, ids: DataFrame, damping: float, opts: RankOptions) -> tuple[StoredGraph, DataFrame]:
    """``pairs(src, dst)`` stored with numbers for ids, and the numbers of all
    ``ids`` as ``id, vid``.  A link's ``weight`` is the part of its source's
    residual that goes along it."""
    dictionary = node_dictionary(ids)
    ends = cut(encode_ends(pairs, dictionary, []))
    degrees = ends.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    nodes = cut(degrees.withColumn("fanout", fanout_of(F.col("out_degree"), opts.fanout_chunk)))
    sizes = nodes.agg(F.sum("out_degree").alias("pairs"), F.count_if(F.col("fanout") > 1).alias("hot")).first()
    partitions = partitions_for(sizes["pairs"] or 0, opts.links_per_partition, shuffle_partitions(pairs.sparkSession))
    parts = nodes.select(F.col("id").alias("src"), (F.lit(damping) / F.col("out_degree")).alias("weight"))
    edges = stored_links(ends.join(parts, "src"), nodes, sizes["hot"], opts, partitions)
    return StoredGraph(nodes, edges, sizes["hot"] > 0), dictionary


def settled(graph: StoredGraph, moving: DataFrame, limit: float, opts: RankOptions) -> DataFrame:
    """``id, weight, residual`` to add for every node that ``moving`` (the same
    columns) reaches, once no residual exceeds ``limit``.

    Only nodes above the limit send.  The links stay in place; what is sent
    goes to them, by broadcast where few nodes send.  What arrives is added up
    together with what the nodes had, in one shuffle."""
    large = F.abs("residual") > limit
    states = States(moving.sparkSession, "moving")
    while True:
        seen = Observation(f"moving_{uuid.uuid4().hex[:8]}")
        moving = states.store(moving.observe(seen, F.count_if(large).alias("large")))
        senders = seen.get["large"]
        if not senders:
            return moving
        sent = moving.where(large).select("id", F.col("residual").alias("sent"))
        sent = F.broadcast(sent) if senders <= opts.broadcast_rows else sent.hint("shuffle_hash")
        received = along(graph, sent).select(F.col("dst").alias("id"), F.lit(0.0), F.col("sent") * F.col("weight"))
        taken = F.when(large, F.col("residual")).otherwise(0.0)
        kept = moving.select("id", (F.col("weight") + taken).alias("weight"), (F.col("residual") - taken).alias("residual"))
        moving = kept.union(received).groupBy("id").agg(F.sum("weight").alias("weight"), F.sum("residual").alias("residual"))


def update_ranking(
    folder: str, links: DataFrame, nodes: DataFrame, relative_error: float = RELATIVE_ERROR, damping: float = 0.85
) -> DataFrame:
    """Rank ``nodes(id)`` by ``links(src, dst)``, starting from the latest
    ranking saved in ``folder``, and save the new one there: ``id, rank``.

    ``links`` holds each pair once, and its ends are among the nodes.  Nodes may
    be added, but those of the saved ranking stay.  Without a saved ranking, all
    nodes start anew.  Links that are as before change no rank."""
    spark = links.sparkSession
    opts = RankOptions(mode=STANDARD, damping=damping)
    # what updates leave behind and what they add stay below a fifth each
    limit = relative_error / 5
    saved = finished_writes(spark, f"{folder}/weights/*")
    pairs = cut(links.select("src", "dst"))
    if saved:
        weights, before = spark.read.parquet(saved[-1]), spark.read.parquet(finished_writes(spark, f"{folder}/links/*")[-1])
    else:
        weights, before = spark.createDataFrame([], "id string, weight double, residual double"), pairs.where("false")
    ids = nodes.select("id").distinct()
    start = weights.union(ids.join(weights, "id", "left_anti").select("id", F.lit(0.0), F.lit(1.0)))
    if saved:
        changed = cut(
            before.withColumn("side", F.lit(-1)).union(pairs.withColumn("side", F.lit(1)))
            .groupBy("src", "dst").agg(F.sum("side").alias("side")).where("side <> 0").select("src").distinct()
        )
        if changed.isEmpty() and start.where("weight = 0").isEmpty():
            return ranks(weights)
        new, old = (passed_on(side.join(changed, "src", "left_semi"), weights.select("id", "weight"), damping) for side in (pairs, before))
        start = start.union(new.select("id", F.lit(0.0), "amount")).union(old.select("id", F.lit(0.0), -F.col("amount"))).groupBy(
            "id"
        ).agg(F.sum("weight").alias("weight"), F.sum("residual").alias("residual"))
    start = cut(start)
    graph, dictionary = sharing_graph(pairs, ids, damping, opts)
    large = F.abs("residual") > limit
    moved = settled(graph, encode_state(start.where(large).withColumn("weight", F.lit(0.0)), dictionary), limit, opts)
    start = start.withColumn("residual", F.when(large, 0.0).otherwise(F.col("residual"))).union(decode_state(moved, dictionary)).groupBy(
        "id"
    ).agg(F.sum("weight").alias("weight"), F.sum("residual").alias("residual"))
    version = new_version()
    pairs.write.parquet(f"{folder}/links/{version}")
    start.write.parquet(f"{folder}/weights/{version}")
    return ranks(spark.read.parquet(f"{folder}/weights/{version}"))


def ranks(weights: DataFrame) -> DataFrame:
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("id", (F.col("weight") / F.lit(total)).alias("rank"))


def updated_export_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """The ranking of the export, and the one after the feed of link changes,
    which starts from it: ``id, old_rank, new_rank``."""
    adjacency = parse_adjacency(export_lines(spark, tables))
    old = cut(export_pairs(adjacency))
    new = cut(apply_link_changes(old, read_table(spark, tables, "link_changes")).selectExpr("src_url AS src", "dst_url AS dst"))
    nodes = cut(export_nodes(adjacency).union(new.select("src")).union(new.select("dst")).distinct())
    folder = scratch_folder(spark, "published-ranks")
    before = update_ranking(folder, old, nodes).withColumnRenamed("rank", "old_rank")
    return before.join(update_ranking(folder, new, nodes).withColumnRenamed("rank", "new_rank"), "id")
