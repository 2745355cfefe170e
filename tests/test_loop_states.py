"""What loops over a graph leave on disk, and how long they run."""

import glob
import os

import pytest

from rankweave.operators.ranking import STANDARD
from rankweave.plans import link_analysis
from rankweave.plans.ranker import RankOptions
from rankweave.plans.runs import rank_links
from rankweave.session import ensure_checkpoint_dir

#: A path of six pages, whose last links back to the third.
PATH = [(1, f"http://h.example/{a}", f"http://h.example/{b}") for a, b in [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (5, 2)]]


@pytest.fixture
def links(spark):
    return spark.createDataFrame(PATH, "crawl int, src string, dst string")


@pytest.fixture
def left(spark):
    """The states that the jobs of one test leave, by the name of the loop."""
    root = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/rankweave-*"))

    def states(label):
        folders = [f for f in glob.glob(f"{root}/rankweave-{label}-*") if f not in before]
        assert len(folders) == 1
        found = sorted(glob.glob(f"{folders[0]}/*"), key=os.path.getmtime)
        return [dict(spark.read.parquet(f).dtypes) for f in found]

    return states


def numbers_only(states):
    return len(states) <= 2 and all(s["id"] == "bigint" for s in states)


def test_sure_ranks_take_no_longer_for_more_nodes(spark, links):
    options = RankOptions(mode=STANDARD, damping=0.5, relative_error=1e-2)
    copies = links.crossJoin(spark.range(200).toDF("n")).selectExpr("concat(src, '?', n) AS src", "concat(dst, '?', n) AS dst")
    few, many = (rank_links(x, options=options) for x in (links, copies))
    assert few.iterations == many.iterations
    exact = {page: 1 / 6 for _, page, _ in PATH}
    for _ in range(60):
        exact = {page: 0.5 / 6 + 0.5 * sum(exact[src] for _, src, dst in PATH if dst == page) for page in exact}
    assert {r.id: r.rank for r in few.ranks.collect()} == pytest.approx(exact, rel=1e-2)


def test_hubs_keep_their_last_states(spark, links, left, monkeypatch):
    monkeypatch.setattr(link_analysis, "latest_links", lambda *_: links)
    assert link_analysis.hubs_and_authorities(spark, "", 3).count() == 6
    assert numbers_only(left("hubs"))
