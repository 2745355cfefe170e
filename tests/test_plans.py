"""Physical plans: links scanned in place, filters and columns pushed to
the scan, no Python evaluation and no Cartesian products."""

import os

from exports import lines_frame

from rankweave import RankOptions, parse_adjacency
from rankweave.operators.ranking import StepConstants, advance
from rankweave.plans.ranker import prepare_compat
from rankweave.sources.links import crawl_links
from rankweave.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_iteration_scans_links_in_place(spark):
    lines = ["a\tb c", "b\tc", "c\ta", "d\ta b c"]
    graph = prepare_compat(parse_adjacency(lines_frame(spark, lines)), RankOptions())
    k = StepConstants.for_mode("compat", 0.85, graph.node_count, graph.dangling_mass)
    step = advance(graph.state, graph.edges, "compat", graph.salted, k)
    text = formatted(step)
    assert "Bucketed: true" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    import re

    # senders to the links, inflow by target, and the merge by node id
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 3


def test_salted_iteration(spark):
    lines = ["a\tb c d e f", "b\tc", "c\ta", "d\ta b c"]
    graph = prepare_compat(parse_adjacency(lines_frame(spark, lines)), RankOptions(fanout_chunk=2))
    assert graph.salted
    k = StepConstants.for_mode("compat", 0.85, graph.node_count, graph.dangling_mass)
    text = formatted(advance(graph.state, graph.edges, "compat", True, k))
    assert "Bucketed: true" in text and "Generate" in text


def test_crawl_filter_reaches_scan(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.001"), "web_links")
    text = formatted(crawl_links(log, 6))
    assert "PushedFilters: [IsNotNull(crawl_id), EqualTo(crawl_id,6), IsNotNull(dst_url)]" in text
    assert "ReadSchema: struct<link_id:bigint,crawl_id:int,src_url:string,dst_url:string,rel:string>" in text


def test_parse_reads_only_needed_columns(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "adj_lines")
    text = formatted(parse_adjacency(lines))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text
    assert "EvalPython" not in text


def test_plan_does_not_grow_with_iterations(spark):
    from rankweave.plans.ranker import _observe_and_cut

    lines = ["a\tb c", "b\tc", "c\ta", "d\ta b c", "e"]
    graph = prepare_compat(parse_adjacency(lines_frame(spark, lines)), RankOptions())
    state, sizes = graph.state, []
    for _ in range(4):
        k = StepConstants.for_mode("compat", 0.85, graph.node_count, graph.dangling_mass)
        step = advance(state, graph.edges, "compat", graph.salted, k)
        sizes.append(len(step._jdf.queryExecution().analyzed().toString().splitlines()))
        state, _ = _observe_and_cut(step, "compat", graph.scale)
    # the prepared state carries one projection more; afterwards the size is fixed
    assert len(set(sizes[1:])) == 1 and sizes[-1] <= sizes[0]


def test_export_is_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    lines = ["a\tb c d", "b\tc", "c\ta", "a\tb", "e"]
    adjacency = parse_adjacency(lines_frame(spark, lines))
    prepare_compat(adjacency.mapInArrow(count, adjacency.schema), RankOptions(fanout_chunk=2))
    assert parsed.value == len(lines)


def test_trade_pairs_are_counted_by_key(spark, data_root):
    from rankweave.plans.derived_graphs import trade_links

    text = formatted(trade_links(spark, os.path.join(data_root, "sf0.001"))[0])
    assert "Keys [2]: [o_custkey" in text and "Keys [2]: [src" not in text
