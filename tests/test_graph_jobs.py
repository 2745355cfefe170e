"""Crawl and derived-graph jobs, checked against the plain-Python ranker
with graphs built by DuckDB or pandas straight from the tables."""

import os
from collections import defaultdict

import duckdb
import pandas as pd
import pytest
from brute_force import compat_rank_parsed, standard_rank

from rankweave.functions.urls import host_of
from rankweave.plans import change_jobs, crawl_jobs, derived_graphs

FOLDERS = ["sf0.001", "odd"]


def crawl_links(tables, crawl=None):
    df = pd.read_parquet(os.path.join(tables, "web_links.parquet"))
    df = df[df.dst_url.notna()].drop_duplicates("link_id")
    if crawl is not None:
        df = df[df.crawl_id == crawl]
    return df


def assert_ranks(got, want, rel=1e-9):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=rel, abs=1e-15), k


def py_host(url):
    if "://" not in url:
        return ""
    rest = url.split("://", 1)[1]
    for sep in "/?#":
        rest = rest.split(sep, 1)[0]
    return rest.lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawl_ranks(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    df = crawl_links(tables, 6)
    want, _ = standard_rank(list(zip(df.src_url, df.dst_url)), set())
    got = {r.id: r.rank for r in crawl_jobs.latest_ranks(spark, tables).collect()}
    assert_ranks(got, want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_followed_and_host_graph(spark, data_root):
    tables = os.path.join(data_root, "odd")
    df = crawl_links(tables, 6)
    rel = df.rel.fillna("").str.strip().str.lower()
    keep = df.rel.isna() | ~rel.isin(["nofollow", "sponsored", "ugc"])
    nodes = set(df.src_url) | set(df.dst_url)
    want, _ = standard_rank(list(zip(df[keep].src_url, df[keep].dst_url)), nodes)
    got = {r.id: r.rank for r in crawl_jobs.followed_link_ranks(spark, tables).collect()}
    assert_ranks(got, want)
    hosts = [(py_host(s), py_host(t)) for s, t in zip(df.src_url, df.dst_url)]
    hnodes = {h for pair in hosts for h in pair}
    want_h, _ = standard_rank([p for p in hosts if p[0] != p[1]], hnodes)
    got_h = {r.host: r.rank for r in crawl_jobs.host_graph_ranks(spark, tables).collect()}
    assert_ranks(got_h, want_h)


def test_host_rank_and_tops(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    ranks = {r.id: r.rank for r in crawl_jobs.latest_ranks(spark, tables).collect()}
    per_host = defaultdict(list)
    for node, rank in ranks.items():
        per_host[py_host(node)].append((rank, node))
    got = {r.host: (r.rank_sum, r.pages) for r in crawl_jobs.host_ranks(spark, tables).collect()}
    assert set(got) == set(per_host)
    for h, items in per_host.items():
        assert got[h][0] == pytest.approx(sum(x for x, _ in items), rel=1e-9)
        assert got[h][1] == len(items)
    order = sorted(ranks.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    top = crawl_jobs.top_pages(spark, tables).orderBy("position").collect()
    assert [r.id for r in top] == [k for k, _ in order[:100]]
    tops = crawl_jobs.top_pages_per_host(spark, tables).collect()
    want = set()
    for h, items in per_host.items():
        for pos, (rank, node) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:3], start=1):
            want.add((h, pos, node))
    assert {(r.host, r.position, r.id) for r in tops} == want


def test_each_crawl_and_change(spark, data_root):
    tables = os.path.join(data_root, "odd")
    df = crawl_links(tables)
    rows = crawl_jobs.ranks_per_crawl(spark, tables).collect()
    got = defaultdict(dict)
    for r in rows:
        got[r.crawl_id][r.id] = r.rank
    assert set(got) == set(df.crawl_id)
    for crawl, part in df.groupby("crawl_id"):
        want, _ = standard_rank(list(zip(part.src_url, part.dst_url)), set())
        assert_ranks(got[crawl], want)
    change = {r.id: r for r in crawl_jobs.rank_change(spark, tables).collect()}
    assert set(change) == set(got[5]) | set(got[6])
    for node, r in change.items():
        # separate runs partition differently, so sums may differ in the last bit
        for value, other in ((r.rank_before, got[5].get(node)), (r.rank_after, got[6].get(node))):
            assert (value is None) == (other is None)
            if value is not None:
                assert value == pytest.approx(other, rel=1e-12)
        if r.rank_before is not None and r.rank_after is not None:
            assert r.change == pytest.approx(r.rank_after - r.rank_before)
        else:
            assert r.change is None


def test_damping_sweep(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    df = crawl_links(tables, 6)
    links = list(zip(df.src_url, df.dst_url))
    got = defaultdict(dict)
    for r in crawl_jobs.damping_sweep(spark, tables).collect():
        got[r.damping][r.id] = r.rank
    for d in (0.5, 0.85, 0.95):
        want, _ = standard_rank(links, set(), damping=d)
        assert_ranks(got[d], want)


def test_within_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    df = crawl_links(tables, 6)
    exact, _ = standard_rank(list(zip(df.src_url, df.dst_url)), set(), tolerance=1e-15, max_iter=2000)
    got = {r.id: r.rank for r in crawl_jobs.ranks_within_error(spark, tables).collect()}
    assert set(got) == set(exact)
    assert max(abs(got[k] - v) / v for k, v in exact.items()) <= 1e-3


def test_compat_crawl(spark, data_root):
    tables = os.path.join(data_root, "odd")
    df = crawl_links(tables, 6)
    lists = defaultdict(list)
    for s, t in zip(df.src_url, df.dst_url):
        lists[s].append(t)
    nodes = sorted(set(df.src_url) | set(df.dst_url))
    want, trace = compat_rank_parsed([(v, lists.get(v, []), v not in lists) for v in nodes])
    rows = crawl_jobs.latest_ranks_compat(spark, tables).collect()
    assert_ranks({r.id: r.rank for r in rows}, want)
    assert {r.iterations for r in rows} == {len(trace)}


def test_page_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    ranks = {r.id: r.rank for r in crawl_jobs.latest_ranks(spark, tables).collect()}
    pages = pd.read_parquet(os.path.join(tables, "page_meta.parquet"))
    latest = pages.sort_values(["fetched_at", "page_id"]).groupby("url").tail(1).set_index("url")
    healthy = set(pages[pages.http_status == 200].url)
    titles = {r.id: r for r in crawl_jobs.ranked_pages_with_titles(spark, tables).collect()}
    assert set(titles) == set(ranks)
    for node, r in titles.items():
        if node in latest.index:
            assert r.title == latest.loc[node, "title"] or (r.title is None and pd.isna(latest.loc[node, "title"]))
        else:
            assert r.host is None and r.title is None
    missing = {r.id: r.latest_status for r in crawl_jobs.popular_missing_pages(spark, tables).collect()}
    assert set(missing) == {n for n in ranks if n not in healthy}


def test_percentiles(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ranks = sorted(r.rank for r in crawl_jobs.latest_ranks(spark, tables).collect())
    n = len(ranks)
    rows = crawl_jobs.rank_percentiles(spark, tables).orderBy("p").collect()
    assert [r.p for r in rows] == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999]
    for r in rows:
        smaller = sum(1 for x in ranks if x < r.rank)
        no_greater = sum(1 for x in ranks if x <= r.rank)
        assert r.rank in ranks
        assert smaller <= (r.p + 0.01) * n and no_greater >= (r.p - 0.01) * n
    assert [r.rank for r in rows] == sorted(r.rank for r in rows)


GRAPH_SQL = {
    "nations": (
        "SELECT n_name AS id FROM nation",
        """SELECT a.n_name AS src, b.n_name AS dst
           FROM (SELECT c_nationkey AS s, s_nationkey AS t,
                        row_number() OVER (PARTITION BY c_nationkey ORDER BY count(*) DESC, s_nationkey) AS rn
                 FROM lineitem JOIN orders ON l_orderkey = o_orderkey
                 JOIN customer ON o_custkey = c_custkey JOIN supplier ON l_suppkey = s_suppkey
                 WHERE c_nationkey % 5 <> 0 GROUP BY c_nationkey, s_nationkey) x
           JOIN nation a ON s = a.n_nationkey JOIN nation b ON t = b.n_nationkey WHERE rn <= 2""",
    ),
    "parts": (
        "SELECT CAST(p_partkey AS VARCHAR) AS id FROM part",
        """SELECT CAST(l_partkey AS VARCHAR) AS src, CAST(nxt AS VARCHAR) AS dst
           FROM (SELECT l_partkey, l_quantity, lead(l_partkey) OVER (
                   PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey, l_quantity) AS nxt
                 FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_partkey IS NOT NULL) t
           WHERE nxt IS NOT NULL AND l_quantity <= 5
             AND CAST(l_partkey AS VARCHAR) IN (SELECT CAST(p_partkey AS VARCHAR) FROM part)""",
    ),
    "trade": (
        "SELECT 'c' || c_custkey AS id FROM customer UNION ALL SELECT 's' || s_suppkey FROM supplier",
        """SELECT 'c' || o_custkey AS src, 's' || l_suppkey AS dst
           FROM orders JOIN lineitem ON o_orderkey = l_orderkey
           WHERE o_custkey IS NOT NULL AND l_suppkey IS NOT NULL
             AND 'c' || o_custkey IN (SELECT 'c' || c_custkey FROM customer)""",
    ),
}


def graph_from_sql(tables, kind):
    con = duckdb.connect()
    for name in ("nation", "customer", "supplier", "part", "orders", "lineitem"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name + '.parquet')}')")
    nodes_sql, links_sql = GRAPH_SQL[kind]
    nodes = [r[0] for r in con.execute(nodes_sql).fetchall()]
    links = con.execute(links_sql).fetchall()
    lists = defaultdict(list)
    for s, t in links:
        lists[s].append(t)
    return [(v, lists.get(v, []), v not in lists) for v in nodes]


@pytest.mark.parametrize("kind,job,forced", [
    ("nations", derived_graphs.nation_ranks, False),
    ("parts", derived_graphs.part_ranks, True),
    ("trade", derived_graphs.trade_ranks, True),
])
def test_derived_graphs(spark, data_root, kind, job, forced):
    tables = os.path.join(data_root, "sf0.001")
    parsed = graph_from_sql(tables, kind)
    kwargs = {"tolerance": 0.0, "max_iter": 10} if forced else {}
    want, _ = compat_rank_parsed(parsed, **kwargs)
    got = {r.id: r.rank for r in job(spark, tables).collect()}
    assert_ranks(got, want)


def test_nations_positions(spark, data_root):
    rows = derived_graphs.nation_ranks(spark, os.path.join(data_root, "sf0.001")).orderBy("position").collect()
    assert len(rows) == 25 and [r.position for r in rows] == list(range(1, 26))


def test_event_transitions(spark, data_root):
    tables = os.path.join(data_root, "odd")
    ev = pd.read_parquet(os.path.join(tables, "events.parquet"))
    ev = ev.dropna(subset=["user_id", "ts", "event_type"]).drop_duplicates()
    ev = ev.sort_values(["user_id", "ts", "event_id", "event_type"])
    lists = defaultdict(list)
    for _, g in ev.groupby("user_id"):
        types = list(g.event_type)
        for a, b in zip(types, types[1:]):
            lists[a].append(b)
    nodes = sorted(set(ev.event_type))
    want, _ = compat_rank_parsed([(v, lists.get(v, []), v not in lists) for v in nodes])
    got = {r.id: r.rank for r in derived_graphs.click_ranks(spark, tables).collect()}
    assert_ranks(got, want)


def test_href_graph(spark, data_root):
    import re

    tables = os.path.join(data_root, "sf0.001")
    pages = pd.read_parquet(os.path.join(tables, "pages.parquet"))
    pages = pages[pages.url.notna()]
    links = []
    for url, html in zip(pages.url, pages.html):
        if html is None:
            continue
        m = re.match(r"(https?://[^/]*)", url, re.S)
        prefix = m.group(1) if m else ""
        links.extend((url, prefix + v) for v in re.findall(r'href="([^"]*)"', html))
    want, _ = standard_rank(links, set(pages.url))
    got = {r.id: r.rank for r in derived_graphs.href_ranks(spark, tables).collect()}
    assert_ranks(got, want)


def test_ranks_after_changes(spark, data_root):
    tables = os.path.join(data_root, "odd")
    current = change_jobs.current_links(spark, tables).collect()
    from brute_force import parse_line

    lines = pd.read_parquet(os.path.join(tables, "adj_lines.parquet")).line
    nodes = set()
    for line in lines:
        node, nbrs, _ = parse_line(line)
        nodes.update([node, *nbrs])
    nodes.discard("")
    want, _ = standard_rank([(r.src_url, r.dst_url) for r in current], nodes)
    got = {r.id: r.rank for r in change_jobs.ranks_after_changes(spark, tables).collect()}
    assert_ranks(got, want)


def test_host_function(spark):
    urls = ["HTTP://Www.Example/a", "https://x.example?q=1", "no-scheme/a", "ftp://h.example#f", "http://", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(host_of("u")).collect()]
    assert got == ["www.example", "x.example", "", "h.example", "", None]
