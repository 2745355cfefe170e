"""Page changes against plain Python."""

import os
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rankweave.operators.sequences import latest_event
from rankweave.plans.change_jobs import current_links
from rankweave.plans.page_changes import present_pages, titles_when_linked, with_page_changes


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_titles_when_linked(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    changes, history = {r.change_id: r for r in spark.read.parquet(f"{tables}/page_changes.parquet").collect()}, defaultdict(list)
    for r in changes.values():
        history[r.url].append((r.changed_at, r.change_id))
    for times in history.values():
        times.sort()
    want = {}
    for r in spark.read.parquet(f"{tables}/web_links.parquet").where("dst_url IS NOT NULL").collect():
        times = history[r.dst_url]
        place = bisect_right(times, (r.found_at, float("inf"))) if r.found_at else 0
        change = changes[times[place - 1][1]] if place else None
        want[r.link_id] = (r.link_id, *((change.op, change.title, change.changed_at) if change else (None,) * 3))
    got = titles_when_linked(spark, tables).collect()
    assert {r.link_id: tuple(r) for r in got} == want and len(got) == len(want)


def test_links_without_a_change_are_spread(spark, scratch):
    """Where nothing is broadcast or dealt anew, no task gets most of the links."""
    tables = scratch("tables")
    spark.range(4000).selectExpr("id AS link_id", "concat('p', id) AS dst_url", "timestamp_seconds(id) AS found_at").write.parquet(
        f"{tables}/web_links.parquet"
    )
    spark.sql("SELECT 1L AS change_id, 'p7' AS url, timestamp_seconds(0) AS changed_at, 'add' AS op, 'seven' AS title").write.parquet(
        f"{tables}/page_changes.parquet"
    )
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        got = titles_when_linked(spark, tables).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [(r.link_id, r.title) for r in got if r.op] == [(7, "seven")] and len(got) == 4000
    assert max(Counter(r.task for r in got).values()) < 1000


def test_latest_event_across_slices(spark):
    """One hot key, cut into many slices, with gaps and equal times."""
    events = [("hot", t, t * 10 + k) for t in range(0, 400, 40) for k in range(2)] + [("b", 5, 1), (None, 1, 2)]
    rows = [("hot", t, "x") for t in range(-5, 500)] + [("b", 4, "y"), ("b", None, "z"), (None, 9, "n"), ("c", 1, "c")]
    frames = spark.createDataFrame(rows, "key string, at int, name string"), spark.createDataFrame(events, "key string, at int, event int")
    got = sorted(map(str, latest_event(*frames, "key", "at", "event", 16).collect()))
    want = spark.createDataFrame([
        (k, t, n, max((e for key, at, e in events if k is not None and key == k and t is not None and at <= t), default=None)) for k, t, n in rows
    ], "key string, at int, name string, event int")
    assert got == sorted(map(str, want.collect()))


def plain_pages(links, urls, changes):
    latest = {}
    for r in sorted(set(changes), key=lambda r: (r[2], r[0])):
        latest[r[1]] = r

    def end(url):
        seen = set()
        while url and url not in seen:
            seen.add(url)
            op, new = latest[url][3:] if url in latest else ("add", None)
            if op not in ("move", "remove"):
                return url
            url = new if op == "move" else None
        return None

    named = {*urls, *(v for link in links for v in link), *(v for r in changes for v in (r[1], r[4]))}
    pages = {v: set() for v in named if v and end(v) == v}
    for a, b in links:
        if end(a) and end(b):
            pages[end(a)].add(end(b))
    return {v: sorted(near, key=str.encode) for v, near in pages.items()}


def test_made_up_moves(spark):
    """A long chain of moves, a circle with a way in, and pages that come back."""
    day = [datetime(2026, 1, d) for d in range(1, 29)]
    changes = [(i, f"m{i}", day[0], "move", f"m{i + 1}") for i in range(21)] + [(100 + i, f"o{i}", day[0], "move", f"o{max(i + 1, 2) % 5}") for i in range(5)]
    changes += [(200, "gone", day[3], "remove", None), (201, "back", day[3], "remove", None), (202, "back", day[3], "add", None),
                (203, "x", day[1], "move", "gone"), (204, "y", day[1], "move", ""), (205, "z", day[1], "move", None), (202, "back", day[3], "add", None)]
    links = [(a, b) for a in ("m0", "m3", "a", "back", "gone", "o1") for b in ("m20", "m7", "a", "x", "y", "z", "o0", "back")] + [("", "a")]
    got = with_page_changes(
        spark.createDataFrame(links, "src string, dst string"), spark.createDataFrame([("alone",), ("",)], "id string"),
        spark.createDataFrame(changes, "change_id int, url string, changed_at timestamp, op string, new_url string"),
    ).collect()
    assert {r.id: r.neighbors for r in got} == plain_pages(links, ["alone"], changes) and len(got) == len({r.id for r in got})


def test_present_pages(spark, data_root):
    tables = os.path.join(data_root, "odd")
    links = [(r.src_url, r.dst_url) for r in current_links(spark, tables).collect()]
    changes = [(r.change_id, r.url, r.changed_at, r.op, r.new_url) for r in spark.read.parquet(f"{tables}/page_changes.parquet").collect()]
    urls = set()
    for r in spark.read.parquet(f"{tables}/adj_lines.parquet").collect():
        node, _, rest = r.line.removesuffix("\r").partition("\t")
        urls |= {node, *rest.split(" ")}
    got = present_pages(spark, tables).collect()
    assert {r.id: r.neighbors for r in got} == plain_pages(links, urls, changes)
