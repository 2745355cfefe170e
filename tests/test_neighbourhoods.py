"""Triangles and core numbers against plain Python."""

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from rankweave.plans import neighbourhoods
from rankweave.plans.crawl_jobs import latest_links
from rankweave.plans.neighbourhoods import clustering, core_numbers


def neighbours(pairs):
    around = defaultdict(set)
    for a, b in pairs:
        around[a].update({b} - {a}), around[b].update({a} - {b})
    return around


def plain_clustering(around):
    rows = set()
    for v, near in around.items():
        found = sum(b in around[a] for a, b in combinations(near, 2))
        pairs = len(near) * (len(near) - 1) // 2
        rows.add((v, len(near), found, found / pairs if pairs else None))
    return rows


def plain_cores(around):
    """Take away the node with the fewest neighbours left, again and again."""
    left, core, k = {v: set(near) for v, near in around.items()}, {}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = k
        for other in left.pop(v):
            left[other].discard(v)
    return core


def check(spark, df):
    around = neighbours([(r.src, r.dst) for r in df.collect()])
    assert {tuple(r) for r in clustering(df).collect()} == plain_clustering(around)
    assert {r.id: r.core for r in core_numbers(df).collect()} == plain_cores(around)


@pytest.mark.parametrize("chunk", [1_000_000, 5])
def test_made_up_links(spark, monkeypatch, chunk):
    """Random links, a hub that all link to, a clique, a chain and a page
    that only links to itself; with and without splitting the hub."""
    options = neighbourhoods.RankOptions
    monkeypatch.setattr(neighbourhoods, "RankOptions", lambda **more: options(fanout_chunk=chunk, **more))
    rng = random.Random(chunk)
    pairs = [(f"p{rng.randrange(60)}", f"p{rng.randrange(60)}") for _ in range(200)] + [(f"p{i}", "hub") for i in range(60)]
    pairs += [(a, b) for a in "abcdefgh" for b in "abcdefgh"] + [(f"c{i}", f"c{i + 1}") for i in range(6)] + [("self", "self")]
    check(spark, spark.createDataFrame(pairs, "src string, dst string").repartition(3))


def test_latest_crawl(spark, data_root):
    check(spark, latest_links(spark, os.path.join(data_root, "odd")))


def test_no_links(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert clustering(none).count() == core_numbers(none).count() == 0
