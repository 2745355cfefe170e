"""Jobs over the crawl link log (``web_links``), the page table
(``page_meta``) and the crawl calendar (``crawls``).

Pages are ranked in standard mode unless stated: a crawl's graph has one
link per distinct link_id with a resolved target, repeated and self links
kept, and every endpoint is a node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.functions.urls import host_of
from rankweave.operators.ranking import COMPAT, STANDARD
from rankweave.plans.grouped import rank_at_dampings, rank_links_by_group
from rankweave.plans.ranker import RankOptions
from rankweave.plans.runs import adjacency_from_links, rank_links
from rankweave.session import cut, new_version, scratch_folder
from rankweave.sources.adjacency import read_adjacency_text
from rankweave.sources.links import crawl_links, latest_crawl_id, write_clean_link_log
from rankweave.sources.ranking_text import adjacency_lines, write_adjacency_text
from rankweave.sources.tables import read_table

STANDARD_DEFAULTS = RankOptions(mode=STANDARD)
IGNORED_REL = ("nofollow", "sponsored", "ugc")  # rel values that pass no endorsement
TOP_PAGES = 100
PAGES_PER_HOST = 3
PERCENTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999)
DAMPINGS = (0.5, 0.85, 0.95)


def link_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "web_links")


def latest_links(spark: SparkSession, tables: str) -> DataFrame:
    """Links of the latest crawl: ``crawl_id, link_id, src, dst, rel``."""
    log = link_log(spark, tables)
    return crawl_links(log, latest_crawl_id(log))


def latest_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """One row per node of the latest crawl: ``id, neighbors, is_dangling``."""
    return adjacency_from_links(latest_links(spark, tables)).select("id", "neighbors", "is_dangling")


def latest_ranks(spark: SparkSession, tables: str, options: RankOptions = STANDARD_DEFAULTS) -> DataFrame:
    """Standard ranks of the latest crawl's pages: ``id, rank``."""
    return rank_links(latest_links(spark, tables), options=options).ranks.select("id", "rank")


def latest_ranks_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Compat ranks of the latest crawl (one line per node, N = nodes):
    ``id, rank, iterations``."""
    result = rank_links(latest_links(spark, tables), options=RankOptions(mode=COMPAT))
    return result.ranks.select("id", "rank", F.lit(result.iterations).cast("int").alias("iterations"))


def followed_link_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Latest-crawl ranks counting only endorsing links; pages whose links
    were all dropped stay as dangling nodes."""
    links = latest_links(spark, tables)
    rel = F.lower(F.trim(F.col("rel")))
    followed = links.where(F.col("rel").isNull() | ~rel.isin(*IGNORED_REL))
    nodes = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    return rank_links(followed, nodes=nodes, options=STANDARD_DEFAULTS).ranks.select("id", "rank")


def host_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Page ranks summed per host: ``host, rank_sum, pages``."""
    ranks = latest_ranks(spark, tables)
    return ranks.groupBy(host_of(F.col("id")).alias("host")).agg(
        F.sum("rank").alias("rank_sum"), F.count(F.lit(1)).cast("bigint").alias("pages")
    )


def host_graph_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Standard ranks of the host graph: page links mapped to hosts, links
    within a host dropped, repeats kept: ``host, rank``."""
    links = latest_links(spark, tables)
    hosts = links.select(host_of(F.col("src")).alias("src"), host_of(F.col("dst")).alias("dst"))
    nodes = hosts.select(F.col("src").alias("id")).unionByName(hosts.select(F.col("dst").alias("id")))
    between = hosts.where(F.col("src") != F.col("dst"))
    result = rank_links(between, nodes=nodes, options=STANDARD_DEFAULTS)
    return result.ranks.select(F.col("id").alias("host"), "rank")


def top_pages(spark: SparkSession, tables: str, k: int = TOP_PAGES) -> DataFrame:
    """The ``k`` highest-ranked pages: ``position, id, rank``.  A
    take-ordered limit keeps at most ``k`` rows per partition."""
    top = latest_ranks(spark, tables).orderBy(F.desc("rank"), F.asc("id")).limit(k)
    order = Window.orderBy(F.desc("rank"), F.asc("id"))
    return top.select(F.row_number().over(order).cast("int").alias("position"), "id", "rank")


def top_pages_per_host(spark: SparkSession, tables: str, k: int = PAGES_PER_HOST, spread: int = 16) -> DataFrame:
    """Each host's ``k`` highest-ranked pages: ``host, position, id, rank``.

    Two rounds keep a host with very many pages from landing in one task:
    the top ``k`` of each (host, slice) first, then of each host among at
    most ``k * spread`` candidates."""
    ranks = latest_ranks(spark, tables).select(host_of(F.col("id")).alias("host"), "id", "rank")
    order = [F.desc("rank"), F.asc("id")]
    sliced = ranks.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(spread)))
    local = sliced.withColumn("rn", F.row_number().over(Window.partitionBy("host", "slice").orderBy(*order)))
    candidates = local.where(F.col("rn") <= k).select("host", "id", "rank")
    final = candidates.withColumn("position", F.row_number().over(Window.partitionBy("host").orderBy(*order)))
    return final.where(F.col("position") <= k).select("host", F.col("position").cast("int"), "id", "rank")


def ranks_per_crawl(spark: SparkSession, tables: str, crawl_ids: list[int] | None = None) -> DataFrame:
    """Standard ranks of every crawl's own graph, all crawls iterating
    together: ``crawl_id, id, rank``."""
    log = link_log(spark, tables)
    if crawl_ids is not None:
        log = log.where(F.col("crawl_id").isin(*crawl_ids))
    links = crawl_links(log)
    result = rank_links_by_group(links.select("crawl_id", "src", "dst"), "crawl_id", STANDARD_DEFAULTS)
    return result.ranks.select("crawl_id", "id", "rank")


def write_crawl_ranks(ranks: DataFrame, folder: str, run_id: str | None = None) -> str:
    """Write per-crawl ranks (``crawl_id, id, rank``) partitioned by crawl,
    as a new version of each crawl present in ``ranks``.

    Every write lands in ``crawl_id=<c>/version=<run>/`` and nothing is
    deleted: :func:`read_crawl_ranks` returns, per crawl, only the latest
    version, so recomputed crawls replace their earlier ranks and the other
    crawls keep theirs.  Returns the version written."""
    version = run_id or new_version()
    ranks.select("crawl_id", "id", "rank").withColumn("version", F.lit(version)).write.mode("append").partitionBy(
        "crawl_id", "version"
    ).parquet(folder)
    return version


def read_crawl_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Latest written ranks of every crawl: ``crawl_id, id, rank``."""
    stored = spark.read.parquet(folder)
    # one row per (crawl, version): bounded by the writes made
    latest = stored.select("crawl_id", "version").distinct().groupBy("crawl_id").agg(F.max("version").alias("version"))
    return stored.join(latest, ["crawl_id", "version"]).select("crawl_id", "id", "rank")


def ranks_per_crawl_stored(spark: SparkSession, tables: str) -> DataFrame:
    """Rank every crawl, write the ranks partitioned by crawl into a fresh
    folder and read the stored ranks back: ``crawl_id, id, rank``."""
    folder = scratch_folder(spark, "crawl-ranks")
    write_crawl_ranks(ranks_per_crawl(spark, tables), folder)
    return read_crawl_ranks(spark, folder)


def rank_change(spark: SparkSession, tables: str) -> DataFrame:
    """How each page's rank moved between the two latest crawls:
    ``id, rank_before, rank_after, change``."""
    log = link_log(spark, tables)
    latest = latest_crawl_id(log)
    previous = latest_crawl_id(log.where(F.col("crawl_id") < latest))
    ranks = ranks_per_crawl(spark, tables, [previous, latest])
    before = ranks.where(F.col("crawl_id") == previous).select("id", F.col("rank").alias("rank_before"))
    after = ranks.where(F.col("crawl_id") == latest).select("id", F.col("rank").alias("rank_after"))
    joined = before.join(after, "id", "full")
    return joined.select("id", "rank_before", "rank_after", (F.col("rank_after") - F.col("rank_before")).alias("change"))


def damping_sweep(spark: SparkSession, tables: str, dampings: tuple[float, ...] = DAMPINGS) -> DataFrame:
    """Latest-crawl ranks at several damping factors, all in one run:
    ``damping, id, rank``."""
    links = latest_links(spark, tables)
    return rank_at_dampings(links, dampings, STANDARD_DEFAULTS).ranks.select("damping", "id", "rank")


def exported_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Write the latest crawl as adjacency text and return the written lines:
    ``id, line``."""
    folder = scratch_folder(spark, "adjacency")
    write_adjacency_text(adjacency_lines(latest_adjacency(spark, tables)), folder)
    return read_adjacency_text(spark, folder).select(F.substring_index("line", "\t", 1).alias("id"), "line")


def ranks_within_error(spark: SparkSession, tables: str, relative_error: float = 1e-3, damping: float = 0.85) -> DataFrame:
    """Latest-crawl ranks within ``relative_error`` of the exact fixed point
    for every node, however many iterations that takes (see
    :attr:`RankOptions.relative_error`)."""
    opts = RankOptions(mode=STANDARD, damping=damping, relative_error=relative_error, encode_ids=True)
    return rank_links(latest_links(spark, tables), options=opts).ranks.select("id", "rank")


def rank_percentiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the latest-crawl ranks: ``p, rank``
    (rank error at most ``1/accuracy`` of the node count)."""
    ranks = latest_ranks(spark, tables)
    probs = list(PERCENTILES)
    values = ranks.agg(F.percentile_approx("rank", probs, accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("v").alias("rank"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.rank").alias("rank"))


def frequent_targets(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Targets receiving at least ``share`` of all links (distinct link_ids
    with a target, every crawl): ``dst_url, links``.  Counts are exact:
    per-target counts are partially aggregated, so hub targets cost one row
    per map partition."""
    links = crawl_links(link_log(spark, tables))
    counts = cut(links.groupBy(F.col("dst").alias("dst_url")).agg(F.count(F.lit(1)).alias("links")))
    total = counts.agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0]
    return counts.where(F.col("links") >= F.lit(share * float(total))).select("dst_url", F.col("links").cast("bigint"))


def latest_page_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The page_meta row of each url with the latest fetch (ties: greater
    page_id), plus ``healthy``: whether any row of the url has status 200."""
    pages = read_table(spark, tables, "page_meta")
    pick = F.struct("fetched_at", "page_id", "http_status", "host", "title", "lang")
    return pages.groupBy("url").agg(
        F.max(pick).alias("latest"), F.max(F.when(F.col("http_status") == 200, True).otherwise(False)).alias("healthy")
    )


def popular_missing_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Ranked pages without a healthy fetch: ``id, rank, latest_status``."""
    ranks = latest_ranks(spark, tables)
    pages = latest_page_rows(spark, tables)
    joined = ranks.join(pages, ranks["id"] == pages["url"], "left")
    return joined.where(F.col("healthy").isNull() | ~F.col("healthy")).select(
        "id", "rank", F.col("latest.http_status").cast("int").alias("latest_status")
    )


def ranked_pages_with_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Ranked pages with host, title and language of their latest fetch."""
    ranks = latest_ranks(spark, tables)
    pages = latest_page_rows(spark, tables)
    joined = ranks.join(pages, ranks["id"] == pages["url"], "left")
    return joined.select("id", "rank", F.col("latest.host"), F.col("latest.title"), F.col("latest.lang"))


def crawl_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per crawl in the log: records, resent copies, links, unresolved
    targets, nodes, self-links and links that arrived after the crawl
    ended."""
    log = link_log(spark, tables)
    crawls = read_table(spark, tables, "crawls").select("crawl_id", "crawl_name", "finished_at")
    records = log.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("records"))
    distinct = log.dropDuplicates(["link_id"]).join(crawls, "crawl_id", "left")
    late = (
        F.col("dst_url").isNotNull()
        & F.col("found_at").isNotNull()
        & F.col("finished_at").isNotNull()
        & (F.col("found_at") > F.col("finished_at"))
    )
    per_crawl = distinct.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum(F.when(F.col("dst_url").isNotNull(), 1).otherwise(0)).alias("links"),
        F.sum(F.when(F.col("dst_url").isNull(), 1).otherwise(0)).alias("null_targets"),
        F.sum(F.when(F.col("dst_url").isNotNull() & (F.col("src_url") == F.col("dst_url")), 1).otherwise(0)).alias(
            "self_links"
        ),
        F.sum(F.when(late, 1).otherwise(0)).alias("late_links"),
    )
    endpoints = (
        distinct.where(F.col("dst_url").isNotNull())
        .select("crawl_id", F.explode(F.array("src_url", "dst_url")).alias("node"))
        .groupBy("crawl_id", "node")
        .agg(F.lit(1).alias("one"))
        .groupBy("crawl_id")
        .agg(F.count(F.lit(1)).alias("nodes"))
    )
    out = records.join(per_crawl, "crawl_id").join(endpoints, "crawl_id", "left").join(
        crawls, "crawl_id", "left"
    )
    return out.select(
        F.col("crawl_id").cast("int"),
        "crawl_name",
        F.col("records").cast("bigint"),
        (F.col("records") - F.col("distinct_ids")).cast("bigint").alias("resent_rows"),
        F.col("links").cast("bigint"),
        F.col("null_targets").cast("bigint"),
        F.coalesce(F.col("nodes"), F.lit(0)).cast("bigint").alias("nodes"),
        F.col("self_links").cast("bigint"),
        F.col("late_links").cast("bigint"),
    )


def crawl_marks(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(marks, steps)``: for each crawl and link (a distinct src, dst pair)
    whether it is in that crawl and in the one before, and the crawl before
    each crawl.

    Each pair of a crawl is marked as present in that crawl and as present
    in the previous crawl of the next one, with no join between crawls."""
    log = link_log(spark, tables)
    pairs = crawl_links(log).select("crawl_id", "src", "dst").distinct()
    # one row per crawl in the log, also for those without a resolved link
    order = Window.orderBy("crawl_id")
    crawl_ids = log.select("crawl_id").distinct()
    steps = crawl_ids.select(
        F.col("crawl_id").alias("previous_crawl_id"), F.lead("crawl_id").over(order).alias("crawl_id")
    ).where(F.col("crawl_id").isNotNull())
    now = pairs.select("crawl_id", "src", "dst", F.lit(1).alias("now"), F.lit(0).alias("before"))
    before = pairs.withColumnRenamed("crawl_id", "previous_crawl_id").join(steps, "previous_crawl_id").select("crawl_id", "src", "dst", F.lit(0).alias("now"), F.lit(1).alias("before"))
    marks = now.unionByName(before).groupBy("crawl_id", "src", "dst").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    return marks, steps


def changes() -> list[Column]:
    return [
            F.sum(F.when((F.col("now") == 1) & (F.col("before") == 0), 1).otherwise(0)).cast("bigint").alias("added"),
            F.sum(F.when((F.col("now") == 0) & (F.col("before") == 1), 1).otherwise(0)).cast("bigint").alias("removed"),
            F.sum(F.when((F.col("now") == 1) & (F.col("before") == 1), 1).otherwise(0)).cast("bigint").alias("kept"),
    ]


def link_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Per crawl, links added, removed and kept against the previous crawl in
    the log: ``crawl_id, previous_crawl_id, added, removed, kept``."""
    marks, steps = crawl_marks(spark, tables)
    counts = marks.groupBy("crawl_id").agg(*changes())
    return steps.join(counts, "crawl_id", "left").fillna(0, ["added", "removed", "kept"]).select(
        F.col("crawl_id").cast("int"), F.col("previous_crawl_id").cast("int"), "added", "removed", "kept"
    )


def link_churn_per_host(spark: SparkSession, tables: str) -> DataFrame:
    """The same counts for each host of the linking pages, to see which sites
    change their links most: ``crawl_id, host, added, removed, kept``."""
    marks, steps = crawl_marks(spark, tables)
    later = marks.join(steps.select("crawl_id"), "crawl_id", "left_semi")
    return later.groupBy(F.col("crawl_id").cast("int"), host_of(F.col("src")).alias("host")).agg(*changes())


def clean_links(spark: SparkSession, tables: str) -> DataFrame:
    """Load the link log into a clean and a quarantine table, and return the
    clean one: one row per distinct link_id with a target."""
    clean = scratch_folder(spark, "clean-links")
    write_clean_link_log(link_log(spark, tables), clean, scratch_folder(spark, "unresolved-links"))
    return spark.read.parquet(clean)
