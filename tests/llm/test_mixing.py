"""Mixtures of made-up sources."""

import random
from collections import defaultdict

import pytest

from rankweave.llm import mixing
from rankweave.llm.mixing import mixed


def plain_targets(sizes, weights, most):
    """Hand out words by weight until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[t] for t in sizes if t not in full) for s in sizes if s not in full}
        above = {s for s in share if share[s] > most * sizes[s]}
        if not above:
            return {**share, **{s: most * sizes[s] for s in full}}
        full |= above


def test_mixture(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 16)
    rng, rows = random.Random(6), []
    for source, size in {"a": 900, "b": 40, "é": 3, None: 200, "z": 1, "empty": 5}.items():
        for _ in range(size):
            words = 0 if source == "empty" else int(rng.paretovariate(1)) % 400 + 1
            rows.append((len(rows), source, "w\t " * words, words, "x"))
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, words int, part string")
    got = mixed(docs.repartition(3)).collect()
    assert sorted(got) == sorted(mixed(docs.orderBy("text").repartition(7)).collect()) and len(got) == len(rows)
    sizes, taken, partly = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == rows[r.doc_id][3] and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        partly[r.source] += r["size"] > 0 and r.taken % r["size"] > 0
    target = plain_targets(sizes, (1, 2, 3), 3)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 1 and partly[s] <= 1 for s in sizes)
    assert mixed(odd).count() == odd.count() and mixed(empty).count() == 0


def test_rounding_is_fair():
    """Each part is rounded up as often as its share of the size says."""
    rng, up, sizes = random.Random(1), [0] * 5, [10, 30, 5, 20, 35]
    shares = [0.2, 0.5, 0.8, 0.35, 0.6]
    for _ in range(20_000):
        parts = [s * p for s, p in zip(sizes, shares)]
        total = sum(parts)
        held = mixing.round_in_pairs(parts, sizes, [rng.random() for _ in sizes])
        assert sum(parts) == pytest.approx(total)
        assert all(i == held or p in (0, s) for i, (p, s) in enumerate(zip(parts, sizes)))
        for i, part in enumerate(parts):
            up[i] += part / sizes[i]
    assert [u / 20_000 for u in up] == pytest.approx(shares, abs=0.02)
