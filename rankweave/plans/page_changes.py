"""Jobs that use the feed of pages added, edited, moved and removed
(``page_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.operators.changes import apply_link_changes
from rankweave.operators.sequences import latest_event
from rankweave.plans.change_jobs import export_pairs
from rankweave.session import cut
from rankweave.sources.adjacency import parse_adjacency
from rankweave.sources.links import distinct_records
from rankweave.sources.tables import export_lines, read_table


def titles_when_linked(spark: SparkSession, tables: str) -> DataFrame:
    """The last change of every link's target before the link was found:
    ``link_id, op, title, changed_at``.

    Changes count from when they happened, however late the feed delivered
    them.  Only their keys are put in order with the links; titles follow once
    the change is known."""
    log = read_table(spark, tables, "web_links").where("dst_url IS NOT NULL")
    links = distinct_records(log.select("link_id", F.col("dst_url").alias("url"), F.col("found_at").alias("changed_at")))
    changes = read_table(spark, tables, "page_changes").dropDuplicates(["change_id"])
    found = latest_event(links, changes.select("url", "changed_at", "change_id"), "url", "changed_at", "change_id")
    # links without a change would all go to one task if they had nothing else to join by
    spread = F.xxhash64(F.coalesce("change_id", "link_id")).alias("spread")
    return found.select("link_id", "change_id", spread).join(
        changes.select("change_id", "op", "title", "changed_at", F.xxhash64("change_id").alias("spread")), ["change_id", "spread"], "left"
    ).select("link_id", "op", "title", "changed_at")


def stands_for(changes: DataFrame) -> DataFrame:
    """``url, target`` for every url in ``changes`` that no longer stands for
    itself: where its moves end, or null if that page is gone or the moves go
    round in a circle.

    Each round doubles the number of moves that a url has followed.  Once no
    further url comes to an end, the rest are circles."""
    latest = changes.groupBy("url").agg(F.max(F.struct("changed_at", "change_id", "op", "new_url")).alias("c"))
    moved = cut(latest.where("c.op IN ('move', 'remove')").select(
        "url", F.when((F.col("c.op") == "move") & (F.col("c.new_url") != ""), F.col("c.new_url")).alias("target")
    ))
    ended, open_, before = moved.where("target IS NULL"), moved.where("target IS NOT NULL"), None
    while True:
        # a target that has not moved is an end; one that ended hands on its end
        steps = cut(open_.join(
            ended.select(F.col("url").alias("target"), F.col("target").alias("end"), F.lit(True).alias("ends"))
            .union(open_.select("url", "target", F.lit(False))), "target", "left",
        ).select("url", F.when(F.col("ends").isNull(), F.col("target")).otherwise(F.col("end")).alias("target"),
                 F.coalesce("ends", F.lit(True)).alias("ends")))
        ended, open_ = cut(ended.union(steps.where("ends").drop("ends"))), steps.where("NOT ends").drop("ends")
        left = open_.count()
        if left in (0, before):
            return ended.union(open_.select("url", F.lit(None)))
        before = left


def with_page_changes(links: DataFrame, urls: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, neighbors``: the pages that exist among ``urls(id)``, the ends of
    ``links(src, dst)`` and those named in ``changes``, with the targets of
    their links in order.

    Both ends of a link become what they stand for; links with a page that is
    gone are dropped, and equal ones count once."""
    gone = cut(stands_for(changes))

    def present(rows: DataFrame, end: str) -> DataFrame:
        others = [c for c in rows.columns if c != end]
        known = rows.join(gone.select(F.col("url").alias(end), "target", F.lit(True).alias("gone")), end, "left")
        return known.select(*others, F.when(F.col("gone"), F.col("target")).otherwise(F.col(end)).alias(end)).where(F.col(end) != "")

    named = urls.select("id").union(links.select("src")).union(links.select("dst")).union(
        changes.select("url")
    ).union(changes.select("new_url")).where("id <> ''").distinct()
    nodes = named.join(gone.select(F.col("url").alias("id")), "id", "left_anti")
    lists = present(present(links, "src"), "dst").groupBy(F.col("src").alias("id")).agg(
        F.array_sort(F.collect_set("dst")).alias("neighbors")
    )
    return nodes.join(lists, "id", "left").select("id", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors"))


def present_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The link graph after both feeds, with only the pages that exist."""
    adjacency = parse_adjacency(export_lines(spark, tables))
    links = cut(apply_link_changes(export_pairs(adjacency), read_table(spark, tables, "link_changes")))
    urls = adjacency.select(F.explode(F.concat(F.array("id"), "neighbors")).alias("id"))
    return with_page_changes(links.selectExpr("src_url AS src", "dst_url AS dst"), urls, read_table(spark, tables, "page_changes"))
