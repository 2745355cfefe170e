"""Runs with node ids numbered (forced on small graphs) give the same
ranks, snapshots and resumes as runs on text ids."""

import os

import pytest
from brute_force import compat_rank, standard_rank
from exports import lines_frame

from rankweave import RankOptions, parse_adjacency, rank_adjacency, rank_links
from rankweave.sources.snapshots import read_snapshot_ranks
from rankweave.sources.tables import export_lines, read_table

GOLDEN_INPUT = ["1", "2\t3", "3\t2", "4\t2 1", "5\t2 4 6", "6\t2 5", "7\t2", "8\t2", "9\t2 5", "10\t5", "11\t5"]


def test_golden_numbered(spark):
    result = rank_adjacency(parse_adjacency(lines_frame(spark, GOLDEN_INPUT)), RankOptions(encode_ids=True))
    want, trace = compat_rank(GOLDEN_INPUT)
    got = {r.id: r.rank for r in result.ranks.collect()}
    assert result.iterations == len(trace) == 6
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_export_numbered_salted_resume(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    adjacency = parse_adjacency(export_lines(spark, tables))
    text = [r.line for r in export_lines(spark, tables).orderBy("line_id").collect()]
    want, _ = compat_rank(text, tolerance=0.0, max_iter=3)
    opts = RankOptions(tolerance=0.0, max_iter=3, encode_ids=True, fanout_chunk=4, warn_growth=False)
    folder = scratch("numbered")
    rank_adjacency(adjacency, RankOptions(tolerance=0.0, max_iter=2, encode_ids=True, fanout_chunk=4,
                                          warn_growth=False), snapshot_dir=folder)
    saved = read_snapshot_ranks(spark, folder)
    assert saved.schema["id"].dataType.simpleString() == "string"
    resumed = rank_adjacency(adjacency, opts, snapshot_dir=folder, resume=True)
    got = {r.id: r.rank for r in resumed.ranks.collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-15)


def test_links_numbered(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    log = read_table(spark, tables, "web_links").where("crawl_id = 6 AND dst_url IS NOT NULL").dropDuplicates(["link_id"])
    links = log.selectExpr("src_url AS src", "dst_url AS dst")
    want, _ = standard_rank([(r.src, r.dst) for r in links.collect()], set())
    got = {r.id: r.rank for r in rank_links(links, options=RankOptions(mode="standard", encode_ids=True)).ranks.collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
