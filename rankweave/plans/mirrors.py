"""Pages that largely the same pages link to, such as mirrors of each other.

Comparing all pages with a linker in common would take forever around a sitemap.
Instead, each round puts the linkers of every page in the same random order, in
two halves, and takes the first of each half.  Pages that agree on both are
candidates, so they share two linkers at least, and the more they share the
sooner they agree.  Only candidates are compared in full.

Pages with exactly the same linkers are found first and go through all this as
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.operators.groups import join_groups
from rankweave.plans.crawl_jobs import link_log
from rankweave.session import cut

#: Random orders.  A pair with two linkers in common out of six is found in one
#: of fifteen; nearly all others are found more often.
ROUNDS = 48
#: Linkers in common, in number and as a share of all linkers of both.
SHARED, SIMILARITY = 2, 0.3
#: Linkers of a page that one task can put in order.
MANY = 10_000


def candidates(linkers: DataFrame, rounds: int) -> DataFrame:
    """``one, other, n_one, n_other``: pages of ``linkers(page, n, src)`` that
    agree in at least one round.  ``n`` is a page's number of linkers."""
    place = F.xxhash64("src", "round")

    def firsts(rows: DataFrame) -> DataFrame:
        return rows.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(rounds)))).groupBy("page", "n", "round").agg(
            F.min(F.when(place % 2 == 0, place)).alias("first"), F.min(F.when(place % 2 != 0, place)).alias("second")
        )

    # linkers that are together before the rounds need not move once for each round
    together = linkers.where(F.col("n") <= MANY).repartition("page")
    drawn = firsts(together).union(firsts(linkers.where(F.col("n") > MANY)))
    # a missing half agrees with nothing
    drawn = cut(drawn.where("first IS NOT NULL AND second IS NOT NULL").select(F.xxhash64("round", "first", "second").alias("draw"), "page", "n"))
    sides = [drawn.select("draw", F.col("page").alias(p), F.col("n").alias(f"n_{p}")) for p in ("one", "other")]
    alike = F.least("n_one", "n_other") >= SIMILARITY * F.greatest("n_one", "n_other")
    return sides[0].join(sides[1], "draw").where((F.col("one") < F.col("other")) & alike).select(
        "one", "other", "n_one", "n_other"
    ).distinct()


def same_linkers(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``page_a, page_b, shared, similarity``: pairs of pages that share at
    least :data:`SHARED` linkers, which are at least :data:`SIMILARITY` of the
    distinct linkers of both.

    ``links(src, dst)`` may repeat; links of a page to itself do not count.  A
    pair may be missed by chance, but what is returned is exact."""
    pairs = cut(links.where("src <> dst").select("src", "dst").distinct())
    sets = cut(pairs.groupBy(F.col("dst").alias("page")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src")).alias("x"), F.bit_xor(F.xxhash64("src", F.lit(1))).alias("y")
    ).where(F.col("n") >= SHARED).select("page", "n", F.concat_ws(" ", "n", "x", "y").alias("linkers")))
    groups = cut(sets.groupBy("linkers").agg(F.min("page").alias("stands_for"), F.count(F.lit(1)).alias("pages")))
    members = cut(join_groups(sets, groups, "linkers", "pages").select("page", "n", "stands_for", "pages"))
    # every page has a row for each round, so these carry numbers for pages
    chosen = cut(members.where("page = stands_for").select("page", "n", F.monotonically_increasing_id().alias("number")))
    linkers = cut(pairs.withColumnRenamed("dst", "page").join(chosen, "page").select(F.col("number").alias("page"), "n", "src"))
    near = cut(candidates(linkers, rounds))
    common = near.join(linkers.select(F.col("page").alias("one"), "src"), "one").join(
        linkers.select(F.col("page").alias("other"), "src"), ["other", "src"]
    ).groupBy("one", "other", "n_one", "n_other").agg(F.count(F.lit(1)).alias("shared"))
    similarity = F.col("shared") / (F.col("n_one") + F.col("n_other") - F.col("shared"))
    matches = common.select("one", "other", "shared", similarity.alias("similarity")).where(
        (F.col("shared") >= SHARED) & (F.col("similarity") >= SIMILARITY)
    )
    for column in ("one", "other"):
        names = chosen.select(F.col("number").alias(column), F.col("page").alias("name"))
        matches = matches.join(names, column).withColumn(column, F.col("name")).drop("name")
    matches = matches.select("one", "other", "shared", "similarity")
    same = members.where("page = stands_for AND pages > 1").select("page", F.col("page").alias("other"), "n", F.lit(1.0))
    named = matches.union(same)
    for column, page in (("one", "a"), ("other", "b")):
        named = named.join(members.select(F.col("stands_for").alias(column), F.col("page").alias(page)), column)
    return named.where("one <> other OR a < b").select(
        F.least("a", "b").alias("page_a"), F.greatest("a", "b").alias("page_b"), "shared", "similarity"
    )


def pages_with_same_linkers(spark: SparkSession, tables: str) -> DataFrame:
    """Pages of all crawls that largely the same pages link to."""
    log = link_log(spark, tables).where("dst_url IS NOT NULL")
    return same_linkers(log.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst")))
