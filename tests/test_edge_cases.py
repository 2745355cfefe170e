"""Small inputs with known compat ranks after one iteration and known run
lengths, including the dirty-line cases."""

import pytest
from brute_force import compat_rank
from exports import lines_frame

from rankweave import RankOptions, parse_adjacency, rank_adjacency

CASES = [
    ("stationary", "a\tb\nb\ta", {"a": 0.5, "b": 0.5}, 1),
    ("crlf", "a\tb\r\nb\ta\r\n", {"a": 0.5, "b": 0.5}, 1),
    ("dangling_no_tab", "a\tb\nb", {"a": 0.35125, "b": 0.7125}, 8),
    ("dangling_tab", "a\tb\nb\t", {"a": 0.35125, "b": 0.7125}, 8),
    ("one_node", "a", {"a": 1.1275}, 10),
    ("self_link", "a\ta b\nb\ta", {"a": 0.680625, "b": 0.319375}, 4),
    ("repeated_link", "a\tb b c\nb\ta\nc\ta", {"a": 0.574166667, "b": 0.253055556, "c": 0.172777778}, 10),
    ("undeclared_target", "a\tb", {"a": 0.2775, "b": 1.0}, 10),
    ("duplicate_line", "a\tb\na\tb\nb\ta", {"a": 0.333333333, "b": 0.574166667}, 10),
    ("blank_line", "a\tb\n\nb\ta", {"": 0.18685, "a": 0.427683333, "b": 0.427683333}, 3),
    ("trailing_space", "a\tb \nb\ta", {"a": 0.5, "b": 0.5}, 1),
    ("leading_space", "a\t b\nb\ta", {"": 0.319375, "a": 0.5, "b": 0.319375}, 10),
    ("two_spaces", "a\tb\x20\x20b\nb\ta", {"": 0.259166667, "a": 0.5, "b": 0.379583333}, 10),
    ("only_spaces", "a\t \nb\ta", {"a": 0.5, "b": 0.13875}, 3),
    ("second_tab", "a\tb\tc\nb\ta", {"a": 0.5, "b": 0.13875, "b\tc": 0.5}, 10),
    ("space_for_tab", "a b\nb", {"a b": 0.56375, "b": 0.56375}, 10),
]


def export_lines(text):
    """Split like a text reader: a final newline ends the last line."""
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return lines


@pytest.mark.parametrize("name,text,after_one,iterations", CASES, ids=[c[0] for c in CASES])
def test_case(spark, name, text, after_one, iterations):
    lines = export_lines(text)
    adjacency = parse_adjacency(lines_frame(spark, lines))
    one = rank_adjacency(adjacency, RankOptions(max_iter=1, warn_growth=False))
    got = {r.id: r.rank for r in one.ranks.collect()}
    assert set(got) == set(after_one)
    for node, value in after_one.items():
        assert got[node] == pytest.approx(value, abs=5e-10)
    full = rank_adjacency(adjacency, RankOptions(warn_growth=False))
    assert full.iterations == iterations
    expected, trace = compat_rank(lines)
    assert len(trace) == iterations
    final = {r.id: r.rank for r in full.ranks.collect()}
    assert set(final) == set(expected)
    for node, value in expected.items():
        assert final[node] == pytest.approx(value, rel=1e-12, abs=1e-15)


@pytest.mark.parametrize("size,iterations", [(143, 2), (144, 1)])
def test_star_stop_rule(spark, size, iterations):
    hub = "h"
    lines = [f"{hub}\t{hub}"] + [f"n{i}\t{hub}" for i in range(size - 1)]
    result = rank_adjacency(parse_adjacency(lines_frame(spark, lines)))
    assert result.iterations == iterations


def test_empty_input(spark):
    result = rank_adjacency(parse_adjacency(lines_frame(spark, [])))
    assert result.ranks.count() == 0 and result.trace.count() == 0


def test_growth_warning(spark):
    from rankweave import RankGrowthWarning

    lines = ["a\tb c d e"]  # one line, four targets without a line of their own
    with pytest.warns(RankGrowthWarning):
        result = rank_adjacency(parse_adjacency(lines_frame(spark, lines)), RankOptions(max_iter=3))
    masses = [r.total_mass for r in result.trace.orderBy("iteration").collect()]
    assert masses[-1] > masses[0] > 1.0


def test_no_warning_when_well_formed(spark):
    import warnings

    with warnings.catch_warnings():
        warnings.simplefilter("error")
        rank_adjacency(parse_adjacency(lines_frame(spark, ["a\tb", "b\ta"])), RankOptions(max_iter=1))
