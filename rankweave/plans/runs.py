"""Entry points of a ranking run over adjacency frames and link tables."""

from __future__ import annotations

import logging
import warnings
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankweave.operators.ranking import COMPAT, STANDARD
from rankweave.plans.ranker import (
    PreparedGraph,
    RankOptions,
    RankResult,
    empty_result,
    encode_state,
    iterate,
    prepare_compat,
    prepare_links,
)
from rankweave.sources.snapshots import latest_snapshot, write_snapshot

log = logging.getLogger(__name__)


class RankGrowthWarning(UserWarning):
    """Dangling nodes outnumber ``N / d``: compat ranks will grow from
    iteration to iteration instead of settling."""


def cleaned_links(adjacency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standard-mode view of an adjacency frame: empty ids and empty-string
    neighbours dropped, the lines of an id pooled (repeats kept).

    Returns ``(links, nodes)``: link occurrences ``src, dst, line_id,
    position`` and declared node ids ``id``."""
    kept = adjacency.where(F.col("id") != "")
    links = kept.select(
        "line_id", F.col("id").alias("src"), F.posexplode("neighbors").alias("position", "dst")
    ).where(F.col("dst") != "")
    return links, kept.select("id")


def _snapshot_writer(folder: str | None, opts: RankOptions):
    if folder is None:
        return None

    def save(iteration, state, trace_rows):
        write_snapshot(state, trace_rows, folder, iteration, opts.mode, opts.damping)

    return save


def _resume(graph: PreparedGraph, folder: str, opts: RankOptions) -> PreparedGraph:
    """Replace the prepared state with the latest complete snapshot; N, S
    and the iteration count come from the snapshot, not from the input."""
    snap = latest_snapshot(graph.state.sparkSession, folder)
    if snap.mode != opts.mode:
        raise ValueError(f"snapshot was taken in {snap.mode} mode, not {opts.mode}")
    if snap.damping != opts.damping:
        raise ValueError(f"snapshot was taken with damping {snap.damping}, not {opts.damping}")
    state = snap.ranks.select("id", "rank", "prev_rank", "is_dangling", "out_degree", "fanout")
    if graph.dictionary is not None:
        state = encode_state(state, graph.dictionary)
    from rankweave.operators.ranking import metric_columns, finish_metrics

    m = state.agg(*metric_columns(opts.mode, snap.scale)).first()
    _, _, next_d = finish_metrics(opts.mode, snap.node_count, snap.scale, m)
    trace_rows = [tuple(r) for r in snap.trace.select(
        "iteration", "node_count", "scale", "dangling_mass", "delta", "total_mass", "tolerance"
    ).collect()]
    # Continuing a finished run only makes sense with a larger cap.
    trace_rows = [r[:6] + (opts.tolerance,) for r in trace_rows]
    return replace(
        graph,
        node_count=snap.node_count,
        scale=snap.scale,
        state=state,
        iteration=snap.iteration,
        dangling_mass=next_d,
        trace_rows=trace_rows,
        saved=True,
    )


def rank_adjacency(
    adjacency: DataFrame,
    options: RankOptions | None = None,
    snapshot_dir: str | None = None,
    resume: bool = False,
) -> RankResult:
    """Rank every node of an adjacency frame (``line_id, id, neighbors,
    is_dangling``).

    ``compat`` (default) reproduces the original job's arithmetic: N counts
    lines, sums are truncated, damping enters twice and the stop rule tests
    the mean truncated change.  ``standard`` ranks the cleaned graph with the
    damped random surfer.  With ``snapshot_dir`` the state and trace are
    saved after each iteration; with ``resume`` the run continues from the
    latest complete snapshot there.
    """
    opts = options or RankOptions()
    spark = adjacency.sparkSession
    if opts.mode == COMPAT:
        graph = prepare_compat(adjacency, opts)
        if graph is None:
            return empty_result(spark, opts.mode)
        growing = graph.undeclared_targets > 0 and _dangling_nodes(graph) * opts.damping > graph.node_count
        if growing and opts.warn_growth:
            msg = (
                f"{graph.undeclared_targets} link targets have no line of their own; dangling nodes "
                f"outnumber N/d (N={graph.node_count}), so compat ranks will grow each iteration"
            )
            log.warning(msg)
            warnings.warn(msg, RankGrowthWarning, stacklevel=2)
    else:
        links, nodes = cleaned_links(adjacency)
        graph = prepare_links(links, nodes, opts)
        if graph is None:
            return empty_result(spark, opts.mode)
    if resume:
        graph = _resume(graph, snapshot_dir, opts)
    return iterate(graph, opts, _snapshot_writer(snapshot_dir, opts))


def _dangling_nodes(graph: PreparedGraph) -> int:
    return int(graph.state.where(F.col("is_dangling")).count())


def rank_links(
    links: DataFrame,
    nodes: DataFrame | None = None,
    options: RankOptions | None = None,
    snapshot_dir: str | None = None,
    resume: bool = False,
    declared_only: bool = False,
) -> RankResult:
    """Rank a link table (``src, dst``; one row per link occurrence), one
    line per node.  Every endpoint is a node; ``nodes`` (``id``) may add
    nodes without links.  Standard arithmetic unless ``options`` asks for
    compat; ``declared_only`` counts only ``nodes`` in ``N`` (see
    :func:`~rankweave.plans.ranker.prepare_links`)."""
    opts = options or RankOptions(mode=STANDARD)
    graph = prepare_links(links, nodes, opts, declared_only=declared_only)
    if graph is None:
        return empty_result(links.sparkSession, STANDARD)
    if resume:
        graph = _resume(graph, snapshot_dir, opts)
    return iterate(graph, opts, _snapshot_writer(snapshot_dir, opts))


def adjacency_from_links(links: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Adjacency rows from a link table: one row per node (every endpoint,
    plus ``nodes``), listing the targets of its links; nodes without links
    are dangling.  ``line_id`` is left null: each node has one line."""
    node_ids = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    if nodes is not None:
        node_ids = node_ids.unionByName(nodes.select("id"))
    lists = links.groupBy(F.col("src").alias("id")).agg(F.collect_list("dst").alias("neighbors"))
    return (
        node_ids.distinct()
        .join(lists, "id", "left")
        .select(
            F.lit(None).cast("bigint").alias("line_id"),
            "id",
            F.coalesce(F.col("neighbors"), F.array().cast("array<string>")).alias("neighbors"),
            F.col("neighbors").isNull().alias("is_dangling"),
        )
    )
