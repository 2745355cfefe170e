"""The word index and the reach of pages against plain Python."""

import os
import re
from collections import defaultdict

import pytest
from rankweave.plans.crawl_jobs import latest_ranks, ranked_pages_with_titles
from rankweave.plans.search_index import ranked_word_index


def test_word_index(spark, data_root):
    tables = os.path.join(data_root, "odd")
    ranks = {r.id: r.rank for r in latest_ranks(spark, tables).collect()}
    texts = [(r.id, r.title) for r in ranked_pages_with_titles(spark, tables).collect()]
    log = spark.read.parquet(f"{tables}/web_links.parquet")
    texts += [(r.dst_url, r.anchor) for r in log.where("crawl_id = 6 AND src_url <> dst_url").collect()]
    pages = defaultdict(set)
    for page, text in texts:
        for word in re.split(r"[ \t\r\n]+", (text or "").lower()):
            if word:
                pages[word].add(page)
    got = defaultdict(list)
    for r in ranked_word_index(spark, tables).orderBy("word", "position").collect():
        got[r.word].append((r.position, r.id, r.rank))
    assert set(got) == set(pages)
    for word, found in got.items():
        best = sorted((-ranks[p], p.encode()) for p in pages[word])[:10]
        assert [p for p, _, _ in found] == list(range(1, len(best) + 1))
        assert [-r for r, _ in best] == pytest.approx([r for _, _, r in found], rel=1e-9)
        assert len({i for _, i, _ in found}) == len(found) and all(ranks[i] == pytest.approx(r) and i in pages[word] for _, i, r in found)


def plain_reach(pairs):
    back = defaultdict(set)
    for a, b in pairs:
        back[b].add(a), back[a]
    for v in list(back):
        found, edge, total, n = {v}, {v}, 0.0, 0
        while edge:
            n += 1
            edge = {u for w in edge for u in back[w]} - found
            found |= edge
            total += len(edge) / n
        yield v, len(found) - 1, total
