"""Link analysis against plain Python on the whole latest crawl."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rankweave.plans import crawl_jobs, link_analysis
from rankweave.session import States


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def log(spark, folder):
    rows = {r.link_id: r for r in spark.read.parquet(f"{folder}/web_links.parquet").collect()}
    return list(rows.values())


@pytest.fixture(scope="module")
def latest(log):
    crawl = max(r.crawl_id for r in log)
    return [r for r in log if r.crawl_id == crawl and r.dst_url is not None]


@pytest.fixture(scope="module")
def seeds(spark, folder, latest):
    crawl = latest[0].crawl_id
    home = {r.seed_url for r in spark.read.parquet(f"{folder}/crawls.parquet").collect() if r.crawl_id == crawl}
    nodes = {r.src_url for r in latest} | {r.dst_url for r in latest}
    topics = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/crawl_seeds.parquet").collect():
        if r.crawl_id == crawl:
            topics[r.topic] |= ({r.seed_url} | home) & nodes
    return {topic: pages for topic, pages in topics.items() if pages}, home & nodes, nodes


def test_topic_ranks(spark, folder, latest, seeds):
    topics, _, nodes = seeds
    degree = Counter(r.src_url for r in latest)
    got = defaultdict(dict)
    for r in link_analysis.topic_ranks(spark, folder).collect():
        got[r.topic][r.id] = r.rank
    assert set(got) == set(topics)
    for topic, pages in topics.items():
        rank = dict.fromkeys(nodes, 1 / len(nodes))
        for _ in range(10):
            jump = 0.15 + 0.85 * sum(v for n, v in rank.items() if n not in degree)
            new = {n: jump / len(pages) if n in pages else 0.0 for n in nodes}
            for r in latest:
                new[r.dst_url] += 0.85 * rank[r.src_url] / degree[r.src_url]
            change = sum(abs(new[n] - rank[n]) for n in nodes)
            rank = new
            if change < 0.01:
                break
        assert got[topic] == pytest.approx(rank, rel=1e-9, abs=1e-15)
        assert sum(got[topic].values()) == pytest.approx(1)


def test_click_depths(spark, folder, latest, seeds):
    topics, home, nodes = seeds
    targets = defaultdict(set)
    for r in latest:
        targets[r.src_url].add(r.dst_url)
    want = dict.fromkeys(home.union(*topics.values()), 0)
    level = list(want)
    while level:
        level = [(t, want[n] + 1) for n in level for t in targets[n]]
        level = list({t: want.setdefault(t, d) for t, d in level if t not in want})
    got = {r.id: r.depth for r in link_analysis.click_depths(spark, folder).collect()}
    assert got == {n: want.get(n) for n in nodes}


def test_hubs_and_authorities(spark, folder, latest, seeds):
    nodes = seeds[2]
    hub = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        authority, new = dict.fromkeys(nodes, 0.0), dict.fromkeys(nodes, 0.0)
        for r in latest:
            authority[r.dst_url] += hub[r.src_url]
        total = sum(authority.values())
        authority = {n: v / total for n, v in authority.items()}
        for r in latest:
            new[r.src_url] += authority[r.dst_url]
        total = sum(new.values())
        hub = {n: v / total for n, v in new.items()}
    rows = link_analysis.hubs_and_authorities(spark, folder, rounds=3).collect()
    assert {r.id: r.authority for r in rows} == pytest.approx(authority, rel=1e-9)
    assert {r.id: r.hub for r in rows} == pytest.approx(hub, rel=1e-9)


def test_link_lifetimes(spark, folder, log):
    crawls = sorted({r.crawl_id for r in log})
    seen = {(r.src_url, r.dst_url, r.crawl_id) for r in log if r.dst_url is not None}
    want = set()
    for src, dst in {(s, d) for s, d, _ in seen}:
        run = []
        for crawl in [*crawls, None]:
            if (src, dst, crawl) in seen:
                run.append(crawl)
            elif run:
                want.add((src, dst, run[0], run[-1], len(run), run[-1] == crawls[-1]))
                run = []
    rows = [tuple(r) for r in link_analysis.link_lifetimes(spark, folder).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_anchor_phrases(spark, folder, latest):
    sources = defaultdict(list)
    for r in latest:
        phrase = re.sub("[ \t\r\n]+", " ", (r.anchor or "").lower()).strip(" ")
        if phrase and r.src_url != r.dst_url:
            sources[r.dst_url, phrase].append(r.src_url)
    got = {(r.id, r.phrase): (r.links, r.sources) for r in link_analysis.anchor_phrases(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in sources.items()}


def test_host_rank_flow(spark, folder, latest):
    ranks = {r.id: r.rank for r in crawl_jobs.latest_ranks(spark, folder).collect()}
    rows = link_analysis.host_rank_flow(spark, folder).collect()
    degree = Counter(r.src_url for r in latest)
    host = lambda url: re.match(r"(?s).*?://([^/?#]*)", url)[1].lower()
    flow = Counter()
    for r in latest:
        flow[host(r.src_url), host(r.dst_url)] += ranks[r.src_url] / degree[r.src_url]
    assert {(r.source_host, r.target_host): r.rank_flow for r in rows} == pytest.approx(dict(flow), rel=1e-9)
    assert sum(r.links for r in rows) == len(latest)


def test_a_loop_keeps_only_its_last_states(spark):
    states = States(spark, "numbers")
    state = states.store(spark.range(5))
    for _ in range(4):
        state = states.store(state.select((F.col("id") + 1).alias("id")))
    assert sorted(r.id for r in state.collect()) == [4, 5, 6, 7, 8]
    assert len(os.listdir(states.folder.removeprefix("file:"))) == 2
