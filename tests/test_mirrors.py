"""Pages with the same linkers, against a comparison of all pairs."""

import random
from collections import defaultdict
from itertools import combinations

from rankweave.plans import mirrors
from rankweave.plans.mirrors import pages_with_same_linkers, same_linkers


def all_matches(links):
    linkers = defaultdict(set)
    for src, dst in links:
        if src != dst and dst is not None:
            linkers[dst].add(src)
    found = {}
    for a, b in combinations(sorted(linkers, key=str.encode), 2):
        shared = len(linkers[a] & linkers[b])
        if shared >= 2 and shared / len(linkers[a] | linkers[b]) >= 0.3:
            found[a, b] = (shared, shared / len(linkers[a] | linkers[b]))
    return found


def check(got, links):
    want = all_matches(links)
    rows = {(r.page_a, r.page_b): (r.shared, r.similarity) for r in got}
    assert len(rows) == len(got) and rows.items() <= want.items()
    assert len(rows) >= 0.9 * len(want)
    return rows


def test_planted_mirrors(spark):
    """A sitemap links to every page; some pages have the same linkers or
    nearly so, and two hubs share most of theirs."""
    rng = random.Random(5)
    links = [("map", f"p{i}") for i in range(300)] + [("p1", "p1"), ("p2", "p1"), ("p2", "p1")]
    for i in range(0, 300, 3):
        base = rng.sample(range(1000), rng.randint(1, 8))
        links += [(f"s{s}", f"p{i + j}") for j in range(3) for s in base if j < 2 or rng.random() < 0.7]
    links += [(f"s{s}", hub) for hub in ("hub é", "hub e") for s in range(1000) if rng.random() < 0.8]
    rows = check(same_linkers(spark.createDataFrame(links, "src string, dst string")).collect(), links)
    assert ("hub e", "hub é") in rows and any(s == 1 for _, s in rows.values())


def test_without_matches(spark):
    none = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "b")], "src string, dst string")
    assert same_linkers(none).count() == 0 and same_linkers(none.where("false")).count() == 0


def test_all_crawls(spark, data_root):
    tables = f"{data_root}/sf0.001"
    links = [tuple(r) for r in spark.read.parquet(f"{tables}/web_links.parquet").select("src_url", "dst_url").collect()]
    check(pages_with_same_linkers(spark, tables).collect(), links)


def test_rounds_carry_numbers(spark, monkeypatch):
    """Names of pages do not move with every round, with and without pages of
    many linkers."""
    links = [(f"s{i % 40}", page) for i in range(40) for page in ("a", "b") if page == "a" or i < 36] + [("s1", "c"), ("s2", "c"), ("s2", "d")]
    seen, real = [], mirrors.candidates
    monkeypatch.setattr(mirrors, "candidates", lambda linkers, rounds: seen.append(dict(linkers.dtypes)["page"]) or real(linkers, rounds))
    for many in (mirrors.MANY, 5):
        monkeypatch.setattr(mirrors, "MANY", many)
        assert check(same_linkers(spark.createDataFrame(links, "src string, dst string")).collect(), links) == {("a", "b"): (36, 0.9)}
    assert seen == ["bigint"] * 2
