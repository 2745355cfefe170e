"""The group of pages that are most densely linked with one another, the mark
of a link farm.

The density of a group is its number of linked pairs divided by its number of
pages.  Finding the densest group is the other side of a balancing task: let
every pair give one unit to its two pages, in any division, so that the largest
sum at a page becomes as small as possible.  No group is denser than that sum,
whatever the division.  So the search knows how close it is, and ends once the
group found comes close enough to this limit.

Balancing takes many rounds, so it gets few pages.  Leaving out weakly linked
pages finds a dense group quickly.  Every page of the densest group has at least
as many links in it as this one is dense, which rules out most pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.operators.sequences import running_start
from rankweave.plans.crawl_jobs import latest_links
from rankweave.plans.neighbourhoods import named, neighbour_graph
from rankweave.session import cut

#: The group's density, as a share of the highest there can be.
SHARE = 0.9
#: Rounds of balancing between two looks at the result.
ROUNDS = 6
#: For a first dense group, pages with fewer links than this many times the
#: density are left out.
WEAK = 1.3


def links_inside(pairs: DataFrame) -> DataFrame:
    """``id, inside_links`` for the ends of ``pairs(a, b)``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("inside_links"))


def thinned(pairs: DataFrame, share: float, least: float = 0.0, to_the_end: bool = False) -> Iterator[tuple[DataFrame, float]]:
    """``pairs`` and their density, again and again without the pages that have
    fewer links than ``share`` of the density of all, or than ``least``.  If
    there are none, this ends, or ``to_the_end`` those with the fewest go."""
    while True:
        inside = cut(links_inside(pairs))
        pages, ends, fewest = inside.agg(F.count(F.lit(1)), F.sum("inside_links"), F.min("inside_links")).first()
        density = ends / 2 / pages if pages else 0.0
        yield pairs, density
        limit = max(share * density, least)
        if not pages or fewest >= limit and not to_the_end:
            return
        strong = inside.where(F.col("inside_links") >= max(limit, fewest + 1 if to_the_end else 0)).select("id")
        pairs = cut(pairs.join(strong.withColumnRenamed("id", "a"), "a", "left_semi").join(strong.withColumnRenamed("id", "b"), "b", "left_semi"))


def trimmed(pairs: DataFrame) -> DataFrame:
    """``pairs`` without the pages that have fewer links than the density of
    all.  Leaving them out makes the rest denser."""
    *_, (rest, _) = thinned(pairs, 1.0)
    return rest


def densest_start(pairs: DataFrame, loads: DataFrame) -> tuple[DataFrame, float]:
    """The densest of all groups that hold the pages with the largest
    ``loads(id, load)``, as pairs, and its density."""
    order = [F.desc("load"), "id"]
    places = cut(running_start(loads.withColumn("one", F.lit(1)), order, "one", "place").select("id", "place"))
    placed = cut(
        pairs.select("a", "b").join(places.toDF("a", "a_place"), "a").join(places.toDF("b", "b_place"), "b")
        .select("a", "b", F.greatest("a_place", "b_place").alias("place"))
    )
    closed = placed.groupBy("place").agg(F.count(F.lit(1)).alias("closed"))
    density = (F.col("before") + F.col("closed")) / (F.col("place") + 1)
    best = running_start(closed, ["place"], "closed", "before").agg(F.max(F.struct(density.alias("density"), "place"))).first()[0]
    return placed.where(F.col("place") <= best["place"]).select("a", "b"), best["density"]


def densest_group(links: DataFrame, share: float = SHARE) -> DataFrame:
    """``id, inside_links``: a group of nodes of ``links(src, dst)`` whose
    density is at least ``share`` of the highest, and each member's number of
    links with other members.  No rows if no two nodes are linked."""
    graph = neighbour_graph(links)
    pairs = graph and cut(graph.edges.where("src < dst").select(F.col("src").alias("a"), F.col("dst").alias("b")))
    if graph is None or pairs.isEmpty():
        return links.sparkSession.createDataFrame([], "id string, inside_links bigint")
    best, density = max(thinned(pairs, WEAK, to_the_end=True), key=lambda found: found[1])
    *_, (pairs, _) = thinned(pairs, 0.0, density)
    degree = links_inside(pairs)
    degrees = F.col("a_links") + F.col("b_links")
    # a_gets: what page a gets of the pair's unit; aim: that, with the momentum of earlier rounds
    first = F.when(F.col("a_links") < F.col("b_links"), 1.0).when(F.col("a_links") > F.col("b_links"), 0.0).otherwise(0.5)
    divided = cut(
        pairs.join(degree.toDF("a", "a_links"), "a").join(degree.toDF("b", "b_links"), "b")
        .select("a", "b", (1 / degrees).alias("step"), first.alias("a_gets"), first.alias("aim"))
    )
    pace, limit, rounds = 1.0, math.inf, 0
    while True:
        loads = cut(divided.select(F.explode(F.array(
            F.struct(F.col("a").alias("id"), F.col("aim").alias("load")),
            F.struct(F.col("b").alias("id"), (1 - F.col("aim")).alias("load")),
        )).alias("e")).groupBy("e.id").agg(F.sum("e.load").alias("load")))
        limit = min(limit, loads.agg(F.max("load")).first()[0])
        if density < share * limit and rounds % ROUNDS == 0:
            group, found = densest_start(divided, loads)
            if found > density:
                best, density = group, found
        if density >= share * limit:
            return named(graph, links_inside(trimmed(best)))
        rounds, next_pace = rounds + 1, (1 + math.sqrt(1 + 4 * pace**2)) / 2

        def within(value):
            return F.least(F.lit(1.0), F.greatest(F.lit(0.0), value))

        moved = within(F.col("aim") - F.col("step") * (F.col("a_load") - F.col("b_load")))
        divided = cut(
            divided.join(loads.toDF("a", "a_load"), "a").join(loads.toDF("b", "b_load"), "b").withColumn("moved", moved)
            .select("a", "b", "step", F.col("moved").alias("a_gets"),
                    within(F.col("moved") + (pace - 1) / next_pace * (F.col("moved") - F.col("a_gets"))).alias("aim"))
        )
        pace = next_pace


def densest_link_group(spark: SparkSession, tables: str) -> DataFrame:
    """The most densely linked group of pages of the latest crawl."""
    return densest_group(latest_links(spark, tables))
