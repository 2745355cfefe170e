"""Communities, with their modularity worked out in plain Python."""

import random
from collections import Counter
from itertools import combinations

from rankweave.functions.urls import host_of
from rankweave.plans.communities import communities, page_communities
from rankweave.plans.crawl_jobs import latest_links


def shares(links, part):
    """Modularity, and what each join of two communities would add."""
    links = [(a, b) for a, b in links if a != b]
    m, inside, ends, between = len(links), 0, Counter(), Counter()
    for a, b in links:
        one, other = part[a], part[b]
        ends[one] += 1
        ends[other] += 1
        inside += one == other
        between[frozenset((one, other))] += 1
    joins = [between[frozenset(p)] / m - ends[p[0]] * ends[p[1]] / (2 * m * m) for p in combinations(ends, 2)]
    return inside / m - sum((k / (2 * m)) ** 2 for k in ends.values()), joins


def test_planted_groups(spark):
    """Ten groups of twelve; all pages link to one portal, one only to itself."""
    rng = random.Random(6)
    links = [(f"p{g}-{i}", f"p{g}-{j}") for g in range(10) for i in range(12) for j in range(12) if i != j and rng.random() < 0.5]
    links += [(f"p{g}-{i}", "portal") for g in range(10) for i in range(12)] + [("alone", "alone")]
    got = communities(spark.createDataFrame(links, "src string, dst string")).collect()
    part = {r.id: r.community for r in got}
    assert len(got) == 122 and part["alone"] == "alone"
    groups = [{part[f"p{g}-{i}"] for i in range(12)} for g in range(10)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 10
    assert all(c == min(i for i in part if part[i] == c) for c in part.values())


def test_latest_crawl(spark, data_root):
    tables = f"{data_root}/sf0.001"
    links = latest_links(spark, tables).select("src", "dst", host_of("src").alias("s"), host_of("dst").alias("d")).collect()
    hosts = {r.src: r.s for r in links} | {r.dst: r.d for r in links}
    part = {r.id: r.community for r in page_communities(spark, tables).collect()}
    assert set(part) == set(hosts)
    pairs = [(r.src, r.dst) for r in links]
    quality, joins = shares(pairs, part)
    assert quality >= shares(pairs, hosts)[0] and max(joins) <= 1e-3


def test_without_links(spark):
    alone = spark.createDataFrame([("a", "a")], "src string, dst string")
    assert [tuple(r) for r in communities(alone).collect()] == [("a", "a")]
    assert communities(alone.where("false")).count() == 0
