"""The 11-node graph with known ranks, order, iteration count and trace."""

import pytest
from exports import lines_frame

from rankweave import RankOptions, parse_adjacency, rank_adjacency
from rankweave.sources.ranking_text import order_by_rank, read_ranking_text, write_ranking

GOLDEN_INPUT = ["1", "2\t3", "3\t2", "4\t2 1", "5\t2 4 6", "6\t2 5", "7\t2", "8\t2", "9\t2 5", "10\t5", "11\t5"]
# node, rank in output order
GOLDEN = [
    ("2", 0.3246220255528827),
    ("3", 0.29418321517660867),
    ("5", 0.10097810152510592),
    ("4", 0.05406190822121632),
    ("6", 0.05406190822121632),
    ("1", 0.04847451913874228),
    ("10", 0.02907545454545455),
    ("11", 0.02907545454545455),
    ("7", 0.02907545454545455),
    ("8", 0.02907545454545455),
    ("9", 0.02907545454545455),
]
# iteration, dangling mass, total mass, delta
TRACE = [
    (1, 0.0909, 1.0110, 7963 / 110000),
    (2, 0.0650, 1.0161, 4900 / 110000),
    (3, 0.0498, 1.0178, 2755 / 110000),
    (4, 0.0599, 1.0202, 1923 / 110000),
    (5, 0.0497, 1.0207, 1293 / 110000),
    (6, 0.0498, 1.0210, 929 / 110000),
]


@pytest.fixture(scope="module")
def golden_run(spark):
    return rank_adjacency(parse_adjacency(lines_frame(spark, GOLDEN_INPUT)))


def test_golden_ranks(golden_run):
    got = {r.id: r.rank for r in golden_run.ranks.collect()}
    assert set(got) == {k for k, _ in GOLDEN}
    for node, rank in GOLDEN:
        assert got[node] == pytest.approx(rank, abs=1e-12)
    assert golden_run.iterations == 6


def test_golden_trace(golden_run):
    rows = golden_run.trace.orderBy("iteration").collect()
    assert [r.iteration for r in rows] == [t[0] for t in TRACE]
    for row, (it, dangling, total, delta) in zip(rows, TRACE):
        assert row.node_count == 11 and row.scale == 10000
        assert row.dangling_mass == pytest.approx(dangling, abs=1e-12)
        assert row.total_mass == pytest.approx(total, abs=1e-12)
        assert row.delta == pytest.approx(delta, abs=1e-12)


def test_golden_order(golden_run):
    ordered = order_by_rank(golden_run.ranks).orderBy("position").collect()
    assert [r.id for r in ordered] == [k for k, _ in GOLDEN]
    assert [r.position for r in ordered] == list(range(1, 12))


def test_golden_text_output(spark, golden_run, scratch):
    folder = scratch("golden-out")
    write_ranking(golden_run.ranks, folder, partitions=3)
    back = read_ranking_text(spark, folder).orderBy("position").collect()
    assert [r.id for r in back] == [k for k, _ in GOLDEN]
    ranks = {r.id: r.rank for r in golden_run.ranks.collect()}
    for row in back:
        text, node = row.line.split("\t", 1)
        assert node == row.id and float(text) == ranks[node] == row.rank
        assert repr(ranks[node]) == text or "E" in text
    assert back[-1].line == "0.02907545454545455\t9"


def test_one_iteration_values(spark):
    result = rank_adjacency(parse_adjacency(lines_frame(spark, GOLDEN_INPUT)), RankOptions(max_iter=1))
    got = {r.id: r.rank for r in result.ranks.collect()}
    assert got["2"] == pytest.approx(0.3497134848, abs=1e-10)
    assert got["3"] == pytest.approx(0.0979331818, abs=1e-10)
    assert got["1"] == pytest.approx(0.0650922727, abs=1e-10)


def test_standard_converged(spark):
    opts = RankOptions(mode="standard", tolerance=1e-13, max_iter=400)
    result = rank_adjacency(parse_adjacency(lines_frame(spark, GOLDEN_INPUT)), opts)
    got = {r.id: r.rank for r in result.ranks.collect()}
    assert got["2"] == pytest.approx(0.4001474695, abs=1e-9)
    assert got["5"] == pytest.approx(0.0645715644, abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
