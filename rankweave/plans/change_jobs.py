"""Jobs that bring the exported link set up to date with the feed of link
changes (``link_changes``) and rank the current graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.operators.changes import apply_link_changes
from rankweave.operators.ranking import STANDARD
from rankweave.plans.ranker import RankOptions
from rankweave.plans.runs import cleaned_links, rank_links
from rankweave.session import scratch_folder
from rankweave.sources.adjacency import parse_adjacency
from rankweave.sources.tables import export_lines, read_table


def export_pairs(adjacency: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` pairs of the export, empty ids and empty-string
    neighbours dropped."""
    links, _ = cleaned_links(adjacency)
    return links.select("src", "dst").distinct()


def export_nodes(adjacency: DataFrame) -> DataFrame:
    """Non-empty ids and neighbours of the export: ``id``."""
    links, ids = cleaned_links(adjacency)
    return ids.unionByName(links.select(F.col("dst").alias("id")))


def current_links(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the whole feed into the export, write the new link table and
    return it: ``src_url, dst_url, last_change_id``."""
    adjacency = parse_adjacency(export_lines(spark, tables))
    folder = scratch_folder(spark, "current-links")
    apply_link_changes(export_pairs(adjacency), read_table(spark, tables, "link_changes")).write.parquet(folder)
    return spark.read.parquet(folder)


def rank_current_links(links: DataFrame, adjacency: DataFrame, options: RankOptions | None = None) -> DataFrame:
    """Standard ranks of present links (``src_url, dst_url``), with every
    node of the export kept as a node: ``id, rank``."""
    edges = links.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
    result = rank_links(edges, export_nodes(adjacency), options or RankOptions(mode=STANDARD))
    return result.ranks.select("id", "rank")


def ranks_after_changes(spark: SparkSession, tables: str) -> DataFrame:
    adjacency = parse_adjacency(export_lines(spark, tables))
    links = apply_link_changes(export_pairs(adjacency), read_table(spark, tables, "link_changes"))
    return rank_current_links(links, adjacency)
