"""Graphs derived from the order, event and page tables, and their ranks.

``nations``  customer nation -> its two most used supplier nations
``parts``    a part bought in small quantity -> the next part of its order
``trade``    customer -> supplier, one link per line item
``clicks``   event type -> the type of the same user's next event
``hrefs``    page -> every ``href`` target in its HTML
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.functions.urls import scheme_host_prefix
from rankweave.operators.sequences import following_value
from rankweave.operators.ranking import COMPAT, STANDARD
from rankweave.plans.ranker import RankOptions
from rankweave.plans.runs import rank_links
from rankweave.session import shuffle_partitions
from rankweave.sources.ranking_text import order_by_rank
from rankweave.sources.tables import read_table

SUPPLIER_NATIONS = 2  # links per customer nation
DANGLING_EVERY = 5  # nations whose key is a multiple of this have no links
SMALL_QUANTITY = 5  # a part line links only when bought in at most this quantity
HREF = r'href="([^"]*)"'


def nation_links(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(links, nodes)`` of the nations graph (ids are nation names)."""
    lineitem = read_table(spark, tables, "lineitem").select("l_orderkey", "l_suppkey")
    orders = read_table(spark, tables, "orders").select("o_orderkey", "o_custkey")
    customer = read_table(spark, tables, "customer").select("c_custkey", "c_nationkey")
    supplier = read_table(spark, tables, "supplier").select("s_suppkey", "s_nationkey")
    nation = read_table(spark, tables, "nation").select("n_nationkey", "n_name")
    trade = (
        lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .join(supplier, F.col("l_suppkey") == F.col("s_suppkey"))
        .where(F.pmod(F.col("c_nationkey"), F.lit(DANGLING_EVERY)) != 0)
    )
    counts = trade.groupBy("c_nationkey", "s_nationkey").agg(F.count(F.lit(1)).alias("n"))
    # one row per pair of nations: tiny after the aggregation
    best = Window.partitionBy("c_nationkey").orderBy(F.desc("n"), F.asc("s_nationkey"))
    top = counts.withColumn("rn", F.row_number().over(best)).where(F.col("rn") <= SUPPLIER_NATIONS)
    a = nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("src"))
    b = nation.select(F.col("n_nationkey").alias("s_nationkey"), F.col("n_name").alias("dst"))
    links = top.join(a, "c_nationkey").join(b, "s_nationkey").select("src", "dst")
    return links, nation.select(F.col("n_name").alias("id"))


def nation_ranks(spark: SparkSession, tables: str, options: RankOptions | None = None) -> DataFrame:
    """Compat ranks of the nations graph with the default stop rule:
    ``id, rank, position``."""
    links, nodes = nation_links(spark, tables)
    result = rank_links(links, nodes, options or RankOptions(mode=COMPAT), declared_only=True)
    ordered = order_by_rank(result.ranks)
    return ordered.select("id", "rank", "position")


def part_links(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(links, nodes)`` of the parts graph (ids are part keys as text)."""
    lineitem = read_table(spark, tables, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    part = read_table(spark, tables, "part").select(F.col("p_partkey").cast("string").alias("id"))
    rows = lineitem.where(
        F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull() & F.col("l_partkey").isNotNull()
    )
    nxt = following_value(
        rows, "l_orderkey", ["l_linenumber", "l_partkey", "l_quantity"], "l_partkey", shuffle_partitions(spark)
    ).withColumnRenamed("next_value", "nxt")
    links = nxt.where(F.col("nxt").isNotNull() & (F.col("l_quantity") <= SMALL_QUANTITY)).select(
        F.col("l_partkey").cast("string").alias("src"), F.col("nxt").cast("string").alias("dst")
    )
    links = links.join(part.withColumnRenamed("id", "src"), "src", "left_semi")
    return links, part


def part_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Compat ranks of the parts graph after exactly ten iterations."""
    links, nodes = part_links(spark, tables)
    result = rank_links(links, nodes, RankOptions(mode=COMPAT, tolerance=0.0, max_iter=10), declared_only=True)
    return result.ranks.select("id", "rank")


def trade_links(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(links, nodes)`` of the trade graph: ``c<custkey>`` -> ``s<suppkey>``.
    Line items are counted by their keys, and only the pairs get text ids."""
    lineitem = read_table(spark, tables, "lineitem").select("l_orderkey", "l_suppkey")
    orders = read_table(spark, tables, "orders").select("o_orderkey", "o_custkey")
    customer = read_table(spark, tables, "customer").select("c_custkey")
    supplier = read_table(spark, tables, "supplier").select("s_suppkey")

    def node(kind: str, key: str, name: str) -> Column:
        return F.concat(F.lit(kind), F.col(key).cast("string")).alias(name)

    links = (
        lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .where(F.col("o_custkey").isNotNull() & F.col("l_suppkey").isNotNull())
        .groupBy("o_custkey", "l_suppkey").agg(F.count(F.lit(1)).alias("weight"))
        .join(customer, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
        .select(node("c", "o_custkey", "src"), node("s", "l_suppkey", "dst"), "weight")
    )
    return links, customer.select(node("c", "c_custkey", "id")).union(supplier.select(node("s", "s_suppkey", "id")))


def trade_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Compat ranks of the trade graph after exactly ten iterations."""
    links, nodes = trade_links(spark, tables)
    result = rank_links(links, nodes, RankOptions(mode=COMPAT, tolerance=0.0, max_iter=10), declared_only=True)
    return result.ranks.select("id", "rank")


def click_links(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(links, nodes)`` of event-type transitions per user."""
    events = (
        read_table(spark, tables, "events")
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull())
        .dropDuplicates()
    )
    steps = following_value(
        events.select("user_id", "ts", "event_id", "event_type"), "user_id", ["ts", "event_id", "event_type"],
        "event_type", shuffle_partitions(spark),
    ).select(F.col("event_type").alias("src"), F.col("next_value").alias("dst"))
    links = steps.where(F.col("dst").isNotNull())
    nodes = events.select(F.col("event_type").alias("id")).distinct()
    return links, nodes


def click_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Compat ranks of event types with the default stop rule."""
    links, nodes = click_links(spark, tables)
    result = rank_links(links, nodes, RankOptions(mode=COMPAT), declared_only=True)
    return result.ranks.select("id", "rank")


def href_links(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(links, nodes)`` from raw HTML: every ``href="..."`` of a page,
    prefixed with the page's ``scheme://host``."""
    pages = read_table(spark, tables, "pages").where(F.col("url").isNotNull())
    links = (
        pages.where(F.col("html").isNotNull())
        .select("url", F.explode(F.regexp_extract_all("html", F.lit(HREF), 1)).alias("href"))
        .select(F.col("url").alias("src"), F.concat(scheme_host_prefix(F.col("url")), F.col("href")).alias("dst"))
    )
    return links, pages.select(F.col("url").alias("id"))


def href_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Standard ranks of the href graph: ``id, rank``."""
    links, nodes = href_links(spark, tables)
    return rank_links(links, nodes, RankOptions(mode=STANDARD)).ranks.select("id", "rank")
