"""Randomised graphs: Spark runs agree with the plain-Python ranker, split
hot sources change nothing, and standard ranks form a distribution."""

import pytest
from brute_force import cleaned_export, compat_rank, standard_rank
from exports import lines_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankweave import RankOptions, parse_adjacency, rank_adjacency

NODE = st.sampled_from(["a", "b", "c", "d", "e", "f", "é", "é", "A", ""])


@st.composite
def exports(draw):
    """Adjacency lines made up for the test, with repeated ids, dangling
    lines, blank lines and stray spaces."""
    lines = []
    for _ in range(draw(st.integers(1, 9))):
        node = draw(NODE)
        kind = draw(st.sampled_from(["links", "links", "links", "no_tab", "tab_only", "spaces"]))
        if kind == "links":
            nbrs = draw(st.lists(NODE, min_size=1, max_size=6))
            lines.append(node + "\t" + " ".join(nbrs) + draw(st.sampled_from(["", " ", "\r"])))
        elif kind == "no_tab":
            lines.append(node)
        elif kind == "tab_only":
            lines.append(node + "\t")
        else:
            lines.append(node + "\t  ")
    return lines


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(lines=exports(), chunk=st.sampled_from([1, 2, 1_000_000]))
def test_compat_matches_plain_python(spark, lines, chunk):
    want, trace = compat_rank(lines, tolerance=0.0, max_iter=3)
    result = rank_adjacency(
        parse_adjacency(lines_frame(spark, lines)),
        RankOptions(tolerance=0.0, max_iter=3, fanout_chunk=chunk, warn_growth=False),
    )
    got = {r.id: r.rank for r in result.ranks.collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-15)


@SETTINGS
@given(lines=exports(), chunk=st.sampled_from([1, 1_000_000]))
def test_standard_is_a_distribution(spark, lines, chunk):
    links, nodes = cleaned_export(lines)
    if not (nodes or links):
        return
    want, _ = standard_rank(links, nodes, tolerance=0.0, max_iter=4)
    result = rank_adjacency(
        parse_adjacency(lines_frame(spark, lines)),
        RankOptions(mode="standard", tolerance=0.0, max_iter=4, fanout_chunk=chunk),
    )
    got = {r.id: r.rank for r in result.ranks.collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-15)
