"""Link churn per host against plain Python sets."""

import os
from collections import Counter

from pyspark.sql import functions as F

from rankweave.plans.crawl_jobs import link_churn, link_churn_per_host


def test_churn_per_host(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    links = {}
    for r in spark.read.parquet(f"{folder}/web_links.parquet").collect():
        found = links.setdefault(r.crawl_id, set())
        if r.dst_url is not None:
            found.add((r.src_url, r.dst_url))
    want = {}
    crawls = sorted(links)
    for before, crawl in zip(crawls, crawls[1:]):
        parts = (links[crawl] - links[before], links[before] - links[crawl], links[crawl] & links[before])
        hosts = [Counter(src.split("://", 1)[1].split("/")[0].split("?")[0].split("#")[0].lower() for src, _ in p) for p in parts]
        for host in set().union(*hosts):
            want[crawl, host] = tuple(h[host] for h in hosts)
    got = {(r.crawl_id, r.host): (r.added, r.removed, r.kept) for r in link_churn_per_host(spark, folder).collect()}
    assert got == want
    for r in link_churn(spark, folder).collect():
        assert r.added == sum(v[0] for (crawl, _), v in want.items() if crawl == r.crawl_id)


def test_crawl_without_resolved_links(spark, scratch):
    """Made-up log: crawls 1 and 3 found the same link, crawl 2 found none."""
    folder = scratch("tables")
    spark.createDataFrame(
        [(1, 1, "http://A.example/x", "b"), (2, 2, "http://a.example/x", None), (3, 3, "http://A.example/x", "b")],
        "link_id bigint, crawl_id int, src_url string, dst_url string",
    ).withColumn("rel", F.lit(None).cast("string")).write.parquet(f"{folder}/web_links.parquet")
    hosts = sorted(tuple(r) for r in link_churn_per_host(spark, folder).collect())
    assert hosts == [(2, "a.example", 0, 1, 0), (3, "a.example", 1, 0, 0)]
    assert sorted(tuple(r) for r in link_churn(spark, folder).collect()) == [(2, 1, 0, 1, 0), (3, 2, 1, 0, 0)]
