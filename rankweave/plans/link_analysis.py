"""Jobs that describe pages and sites by the links between them: topic
ranks, hubs and authorities, clicks from the start pages, link history,
anchor phrases and the rank that sites pass on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.functions.urls import host_of
from rankweave.plans.crawl_jobs import STANDARD_DEFAULTS, latest_links, link_log
from rankweave.plans.grouped import StoredGraph, rank_by_seeds, stored_graph
from rankweave.plans.ranker import decode_state, numbered
from rankweave.plans.runs import rank_links
from rankweave.session import States, cut, scratch_folder
from rankweave.sources.links import distinct_records, latest_crawl_id
from rankweave.sources.tables import read_table


def start_pages(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Start pages of the latest crawl: those listed by topic (``topic, id``)
    and the page of the crawl calendar (``id``)."""
    latest = latest_crawl_id(link_log(spark, tables))
    of_crawl = [read_table(spark, tables, t).where(F.col("crawl_id") == latest) for t in ("crawl_seeds", "crawls")]
    return of_crawl[0].select("topic", F.col("seed_url").alias("id")), of_crawl[1].select(F.col("seed_url").alias("id"))


def topic_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Ranks of the latest crawl's pages as seen from each topic, whose start
    pages receive all random jumps: ``topic, id, rank``."""
    listed, home = start_pages(spark, tables)
    # the calendar names one start page per crawl, which every topic shares
    pages = [r["id"] for r in home.collect()]
    shared = listed.select("topic").distinct().select("topic", F.explode(F.array(*map(F.lit, pages)).cast("array<string>")).alias("id"))
    result = rank_by_seeds(latest_links(spark, tables), listed.unionByName(shared), "topic", STANDARD_DEFAULTS)
    return result.ranks.select("topic", "id", "rank")


def click_depths(spark: SparkSession, tables: str) -> DataFrame:
    """How many clicks each page lies from the nearest start page, null where
    no path leads: ``id, depth``.

    Each level is written once and holds the pages that no earlier level
    has, so a lost executor costs one level at most."""
    listed, home = start_pages(spark, tables)
    graph = stored_graph(latest_links(spark, tables), STANDARD_DEFAULTS)
    folder = scratch_folder(spark, "clicks")
    found = listed.select("id").union(home).distinct().join(graph.nodes.select("id"), "id", "left_semi")
    depth = 0
    while True:
        level = f"{folder}/depth={depth}"
        found.write.parquet(level)
        pages = spark.read.parquet(level)
        reached = spark.read.schema("id string, depth int").parquet(folder)
        if pages.isEmpty():
            return graph.nodes.select("id").join(reached, "id", "left").select("id", "depth")
        targets = graph.edges.join(pages.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"))
        found = targets.distinct().join(reached, "id", "left_anti")
        depth += 1


def received(scores: DataFrame, graph: StoredGraph, states: States) -> DataFrame:
    """The sum of ``scores`` (``id, score``) that reaches each node along its
    links, scaled to a total of 1.  Sums are stored among the ``states``."""
    sent, on = scores.withColumnRenamed("id", "src"), ["src"]
    if graph.salted:
        split = graph.nodes.where("fanout > 1").select(F.col("id").alias("src"), "fanout")
        salts = F.explode(F.sequence(F.lit(0), F.coalesce("fanout", F.lit(1)) - 1))
        sent, on = sent.join(split, "src", "left").select("src", "score", salts.alias("salt")), ["src", "salt"]
    sums = states.store(
        graph.edges.join(sent.hint("shuffle_hash"), on)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("score") * F.col("weight")).alias("score"))
    )
    total = sums.agg(F.sum("score")).first()[0]
    return sums.select("id", (F.col("score") / F.lit(total)).alias("score"))


def hubs_and_authorities(spark: SparkSession, tables: str, rounds: int = 20) -> DataFrame:
    """Scores of the latest crawl's pages after ``rounds`` rounds: ``id,
    authority`` (good hubs link to it) and ``hub`` (it links to good
    authorities)."""
    pairs, dictionary = numbered(latest_links(spark, tables).select("src", "dst"))
    links, states = cut(pairs), States(spark, "hubs")
    forward = stored_graph(links, STANDARD_DEFAULTS)
    backward = stored_graph(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), STANDARD_DEFAULTS)
    hub = forward.nodes.select("id", F.lit(1 / max(1, forward.nodes.count())).alias("score"))
    authority = hub
    for _ in range(rounds):
        authority = received(hub, forward, states)
        hub = received(authority, backward, states)
    scores = forward.nodes.select("id").join(authority.withColumnRenamed("score", "authority"), "id", "left")
    scores = scores.join(hub.withColumnRenamed("score", "hub"), "id", "left").fillna(0.0, ["authority", "hub"])
    return decode_state(scores, dictionary)


def link_lifetimes(spark: SparkSession, tables: str) -> DataFrame:
    """One row per link and unbroken run of crawls that saw it: ``src_url,
    dst_url, first_crawl, last_crawl, crawls, still_there``."""
    log = link_log(spark, tables)
    # the crawls of the log in order: one row per crawl
    order = log.select("crawl_id").distinct().withColumn("position", F.row_number().over(Window.orderBy("crawl_id")))
    seen = log.where("dst_url IS NOT NULL").select("crawl_id", "src_url", "dst_url").distinct().join(order, "crawl_id")
    # within a run, the crawl's position and the link's own count rise together
    own = F.row_number().over(Window.partitionBy("src_url", "dst_url").orderBy("position"))
    runs = seen.withColumn("run", F.col("position") - own).groupBy("src_url", "dst_url", "run").agg(
        F.min("crawl_id").cast("int").alias("first_crawl"),
        F.max("crawl_id").cast("int").alias("last_crawl"),
        F.count(F.lit(1)).alias("crawls"),
    )
    latest = log.agg(F.max("crawl_id")).first()[0]
    return runs.drop("run").withColumn("still_there", F.col("last_crawl") == F.lit(latest))


def phrase_of(text: str) -> Column:
    """A text in lower case with single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def anchor_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases with which other pages link to each page: ``id, phrase,
    links, sources``.  Case and spacing of the anchors don't matter."""
    log = link_log(spark, tables)
    rows = log.where(F.col("crawl_id") == latest_crawl_id(log)).where("src_url <> dst_url AND anchor IS NOT NULL")
    links = distinct_records(rows.select("link_id", "src_url", "dst_url", "anchor"))
    # count per linking page first, so that a popular page is no single group
    by_source = links.groupBy(F.col("dst_url").alias("id"), phrase_of("anchor").alias("phrase"), "src_url").count()
    return by_source.where("phrase <> ''").groupBy("id", "phrase").agg(
        F.sum("count").alias("links"), F.count(F.lit(1)).alias("sources")
    )


def host_rank_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Rank that each site's pages pass to each site: ``source_host,
    target_host, links, rank_flow``."""
    links = cut(latest_links(spark, tables).select("src", "dst"))
    ranks = rank_links(links, options=STANDARD_DEFAULTS).ranks.select(F.col("id").alias("src"), "rank")
    to_hosts = cut(links.groupBy("src", host_of(F.col("dst")).alias("target_host")).agg(F.count(F.lit(1)).alias("links")))
    shares = to_hosts.groupBy("src").agg(F.sum("links").alias("out_degree")).join(ranks, "src")
    return to_hosts.join(shares, "src").groupBy(host_of(F.col("src")).alias("source_host"), "target_host").agg(
        F.sum("links").alias("links"), F.sum(F.col("rank") * F.col("links") / F.col("out_degree")).alias("rank_flow")
    )
