"""Ranking jobs over the export table, checked against the plain-Python
ranker on the small and odd folders."""

import os

import pandas as pd
import pytest
from brute_force import cleaned_export, compat_rank, standard_rank

from rankweave import RankOptions, parse_adjacency, rank_adjacency
from rankweave.plans import export_jobs
from rankweave.sources.tables import export_lines

FOLDERS = ["sf0.001", "odd"]


def export_text(tables):
    df = pd.read_parquet(os.path.join(tables, "adj_lines.parquet")).sort_values("line_id")
    return list(df["line"])


def assert_ranks(got: dict, want: dict, rel=1e-9):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=rel, abs=1e-15), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_rank_graph(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want, trace = compat_rank(export_text(tables))
    rows = export_jobs.export_ranks(spark, tables).collect()
    assert_ranks({r.id: r.rank for r in rows}, want)
    assert {r.iterations for r in rows} == {len(trace)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_forced_ten_and_trace(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want, trace = compat_rank(export_text(tables), tolerance=0.0, max_iter=10)
    got = {r.id: r.rank for r in export_jobs.export_ranks_ten(spark, tables).collect()}
    assert_ranks(got, want)
    rows = export_jobs.export_trace(spark, tables).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == list(range(1, 11))
    for row, (it, dmass, delta, total) in zip(rows, trace):
        assert row.dangling_mass == pytest.approx(dmass, rel=1e-12)
        assert row.delta == pytest.approx(delta, rel=1e-9)
        assert row.total_mass == pytest.approx(total, rel=1e-12)
        assert row.tolerance == 0.0


@pytest.mark.parametrize("folder", FOLDERS)
def test_standard(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    links, nodes = cleaned_export(export_text(tables))
    want, trace = standard_rank(links, nodes)
    got = {r.id: r.rank for r in export_jobs.export_standard_ranks(spark, tables).collect()}
    assert_ranks(got, want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_standard_trace(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    links, nodes = cleaned_export(export_text(tables))
    _, trace = standard_rank(links, nodes, tolerance=0.0, max_iter=10)
    rows = export_jobs.export_standard_trace(spark, tables).orderBy("iteration").collect()
    assert len(rows) == 10
    for row, (it, dmass, delta, total) in zip(rows, trace):
        assert row.iteration == it
        assert row.dangling_mass == pytest.approx(dmass, rel=1e-9)
        assert row.delta == pytest.approx(delta, rel=1e-6, abs=1e-15)
        assert row.total_mass == pytest.approx(1.0, abs=1e-9)
    deltas = [r.delta for r in rows]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(deltas, deltas[1:]))


def test_compat_vs_standard(spark, data_root):
    tables = os.path.join(data_root, "odd")
    compat, _ = compat_rank(export_text(tables))
    links, nodes = cleaned_export(export_text(tables))
    standard, _ = standard_rank(links, nodes)
    rows = export_jobs.export_compat_vs_standard(spark, tables).collect()
    assert {r.id for r in rows} == set(compat) | set(standard)
    for r in rows:
        assert (r.compat_rank is None) == (r.id not in compat)
        assert (r.standard_rank is None) == (r.id not in standard)
        if r.compat_rank is not None:
            assert r.compat_rank == pytest.approx(compat[r.id], rel=1e-9)


def test_ordered_ranking(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = export_jobs.export_ordered_ranking(spark, tables).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.rank, r.id.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_ranking_lines_round_trip(spark, data_root):
    tables = os.path.join(data_root, "odd")
    ranks = {r.id: r.rank for r in export_jobs.export_ranks(spark, tables).collect()}
    rows = export_jobs.export_ranking_lines(spark, tables).orderBy("position").collect()
    assert len(rows) == len(ranks)
    for row in rows:
        text, node = row.line.split("\t", 1)
        assert node == row.id and float(text) == row.rank
        # a separate run may sum in another order: equal up to the last bit
        assert row.rank == pytest.approx(ranks[node], rel=1e-12)
        assert "." in text.split("E")[0]
    keys = [(-r.rank, r.id.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_snapshots_and_resume(spark, data_root):
    tables = os.path.join(data_root, "odd")
    text = export_text(tables)
    one, _ = compat_rank(text, tolerance=0.0, max_iter=1)
    two, _ = compat_rank(text, tolerance=0.0, max_iter=2)
    three, _ = compat_rank(text, tolerance=0.0, max_iter=3)
    saved = export_jobs.export_snapshots(spark, tables).collect()
    by_iter = {1: {}, 2: {}}
    for r in saved:
        by_iter[r.iteration][r.id] = r.rank
    assert_ranks(by_iter[1], one)
    assert_ranks(by_iter[2], two)
    read = export_jobs.export_snapshot_read(spark, tables).collect()
    assert {r.iteration for r in read} == {2}
    assert {r.node_count for r in read} == {len(text)}
    assert_ranks({r.id: r.rank for r in read}, two)
    resumed = {r.id: r.rank for r in export_jobs.export_resumed(spark, tables).collect()}
    assert_ranks(resumed, three)


def test_incomplete_snapshot_refused(spark, scratch):
    from rankweave.sources.snapshots import latest_snapshot

    folder = scratch("snap")
    spark.createDataFrame([("a", 0.5)], "id string, rank double").write.parquet(f"{folder}/ranks/iteration=1/attempt=x")
    with pytest.raises(FileNotFoundError):
        latest_snapshot(spark, folder)


def test_resume_equals_unbroken_with_salting(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    adjacency = parse_adjacency(export_lines(spark, tables))
    opts = RankOptions(tolerance=0.0, max_iter=4, fanout_chunk=3)
    unbroken = {r.id: r.rank for r in rank_adjacency(adjacency, opts).ranks.collect()}
    folder = scratch("resume")
    rank_adjacency(adjacency, RankOptions(tolerance=0.0, max_iter=2, fanout_chunk=3), snapshot_dir=folder)
    resumed = rank_adjacency(adjacency, opts, snapshot_dir=folder, resume=True)
    assert resumed.iterations == 4
    assert_ranks({r.id: r.rank for r in resumed.ranks.collect()}, unbroken, rel=1e-12)
    assert [r.iteration for r in resumed.trace.orderBy("iteration").collect()] == [1, 2, 3, 4]


def test_approx_node_count(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    text = export_text(tables)
    from brute_force import parse_line

    nodes = set()
    for line in text:
        node, nbrs, _ = parse_line(line)
        nodes.add(node)
        nodes.update(nbrs)
    nodes.discard("")
    row = export_jobs.export_approx_node_count(spark, tables).first()
    assert row.lines == len(text)
    assert abs(row.estimate - len(nodes)) <= 0.02 * len(nodes)
