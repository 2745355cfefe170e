"""Updated ranks against ranks solved exactly."""

import random

import numpy as np
import pytest

from rankweave.plans import rank_updates
from rankweave.plans.rank_updates import update_ranking


def exact(links, nodes, damping=0.85):
    at = {v: i for i, v in enumerate(sorted(nodes))}
    flow = np.zeros((len(at), len(at)))
    for src, dst in links:
        flow[at[dst], at[src]] = 1
    degree = flow.sum(axis=0)
    flow = np.where(degree > 0, flow / np.maximum(degree, 1), 1 / len(at))
    found = np.linalg.solve(np.eye(len(at)) - damping * flow, np.full(len(at), (1 - damping) / len(at)))
    return {v: found[i] for v, i in at.items()}


def test_updates(spark, scratch, monkeypatch):
    rng, folder = random.Random(4), scratch("published")
    nodes = [f"p{i}" for i in range(300)]
    links = {(rng.choice(nodes[:200]), rng.choice(nodes)) for _ in range(900)} | {(v, "p0") for v in nodes[50:]}
    links |= {("p7", v) for v in nodes}  # a sitemap
    sent = []
    real = rank_updates.settled
    monkeypatch.setattr(rank_updates, "settled", lambda graph, moving, *rest: sent.append(moving.count()) or real(graph, moving, *rest))

    def update(links, nodes):
        frames = spark.createDataFrame(sorted(links), "src string, dst string"), spark.createDataFrame([(v,) for v in nodes], "id string")
        return {r.id: r.rank for r in update_ranking(folder, *frames).collect()}

    for step in range(4):
        got = update(links, nodes)
        assert got == pytest.approx(exact(links, nodes), rel=1e-3)
        assert update(links, nodes) == got and len(sent) == step + 1
        links = links - set(rng.sample(sorted(links), 3)) | {(rng.choice(nodes), rng.choice(nodes)) for _ in range(3)}
        if step == 1:
            nodes = [*nodes, "new", "lone"]
            links |= {("new", "p9"), ("p9", "new"), ("p11", "p11")}
    assert sent[0] == 300 and max(sent[1:]) < 330


def test_without_links(spark, scratch):
    nodes = spark.createDataFrame([("a",), ("b",)], "id string")
    none = spark.createDataFrame([], "src string, dst string")
    assert {tuple(r) for r in update_ranking(scratch("published"), none, nodes).collect()} == {("a", 0.5), ("b", 0.5)}
    assert update_ranking(scratch("published"), none, nodes.where("false")).count() == 0


def test_numbers_move_instead_of_addresses(spark, scratch, monkeypatch):
    """Addresses are long; what nodes send each other in every round is not."""
    types = []
    real = rank_updates.settled
    monkeypatch.setattr(rank_updates, "settled", lambda graph, moving, *rest: types.extend(
        (moving.schema["id"].dataType.typeName(), graph.edges.schema["dst"].dataType.typeName())) or real(graph, moving, *rest))
    links = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("lone",)], "id string")
    got = {r.id: r.rank for r in update_ranking(scratch("published"), links, nodes).collect()}
    assert got == pytest.approx(exact({("a", "b"), ("b", "a"), ("c", "a")}, set(got)), rel=1e-3) and len(got) == 4
    assert types == ["long", "long"]
