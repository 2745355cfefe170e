"""Densest groups against groups that are known, and against a bound."""

import os
import random
from itertools import combinations


from rankweave.plans import dense_groups
from rankweave.plans.crawl_jobs import latest_links
from rankweave.plans.dense_groups import densest_group


def density(pairs, group):
    return sum(a in group and b in group for a, b in pairs) / len(group)


def check(links, share=0.9):
    """The group's own counts are right, and nobody would make it denser by
    leaving.  Returns the group and its density."""
    pairs = {tuple(sorted(p)) for p in ((r.src, r.dst) for r in links.collect()) if p[0] != p[1]}
    rows = {r.id: r.inside_links for r in densest_group(links, share).collect()}
    found = density(pairs, rows)
    for v, n in rows.items():
        assert n == sum(v in p and p[0] in rows and p[1] in rows for p in pairs) >= found
    return rows, found, pairs


def test_small_groups_exactly(spark):
    """All groups of ten pages are tried."""
    rng = random.Random(2)
    for size in (9, 16):
        links = spark.createDataFrame([(rng.choice("abcdefghij"), rng.choice("abcdefghij")) for _ in range(size)], "src string, dst string")
        _, found, pairs = check(links, 0.97)
        best = max(density(pairs, set(g)) for k in range(1, 11) for g in combinations("abcdefghij", k))
        assert 0.97 * best <= found <= best + 1e-9


def test_planted_farm(spark):
    """A made-up link farm of 12 pages in a sparse web with a hub."""
    rng = random.Random(3)
    pairs = [(f"p{i}", f"p{rng.randrange(i)}") for i in range(1, 400)] + [("hub", f"p{i}") for i in range(400)]
    farm = [f"p{i}" for i in range(50, 62)]
    links = spark.createDataFrame(pairs + list(combinations(farm, 2)) + [("x", "x")], "src string, dst string")
    group, found, _ = check(links)
    assert set(farm) <= set(group) and found >= 0.9 * 5.5
    assert densest_group(links.where("src = 'x'")).count() == densest_group(links.where("false")).count() == 0


def test_latest_crawl(spark, data_root):
    assert check(latest_links(spark, os.path.join(data_root, "sf0.001")))[1] >= 2.7 * 0.9


def test_sparse_pages_are_not_balanced(spark, monkeypatch):
    """A ring is as dense as most of the web, but can't hold the
    densest group once a made-up farm of eight pages is found."""
    pairs = [(f"p{i}", f"p{(i + 1) % 300}") for i in range(300)] + list(combinations("abcdefgh", 2)) + [("p0", "a")]
    seen, real = [], dense_groups.densest_start
    monkeypatch.setattr(dense_groups, "densest_start", lambda pairs, loads: seen.append(loads.count()) or real(pairs, loads))
    group, found, _ = check(spark.createDataFrame(pairs, "src string, dst string"), 0.999)
    assert set(group) == set("abcdefgh") and found == 3.5
    assert max(seen, default=0) <= 8
