"""The iterative ranking run.

A run prepares a graph once and then iterates on two frames:

``edges`` (``src, dst``, plus ``salt`` when some source is hot)
    every link occurrence used by the loop, stored once as a bucketed
    table in the checkpoint folder, so every iteration scans it in place and
    only the per-node shares are shuffled to it.  Sources with more links
    than ``fanout_chunk`` are split over several salts, each bucketed apart.
``state`` (``id, rank, prev_rank, is_dangling, out_degree, fanout``)
    one row per node, rewritten and checkpointed after every iteration.

Only scalar metrics travel to the Python driver, which applies the stop
rule.  Runs can save a snapshot after each iteration and resume from one.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankweave.functions.numeric import INT_MAX, scale_for_count
from rankweave.operators.ranking import (
    COMPAT,
    STANDARD,
    StepConstants,
    advance,
    finish_metrics,
    literal_update,
    metric_columns,
)
from rankweave.session import MIN_ROWS_PER_PARTITION, States, bucketed, cut, ensure_checkpoint_dir, partitions_for, scratch_folder, shuffle_partitions

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("node_count", T.LongType(), False),
        T.StructField("scale", T.LongType(), True),
        T.StructField("dangling_mass", T.DoubleType(), False),
        T.StructField("delta", T.DoubleType(), False),
        T.StructField("total_mass", T.DoubleType(), False),
        T.StructField("tolerance", T.DoubleType(), False),
    ]
)


@dataclass(frozen=True)
class RankOptions:
    """Settings of a run.  ``tolerance=0`` forces ``max_iter`` iterations."""

    damping: float = 0.85
    tolerance: float = 0.01
    max_iter: int = 10
    mode: str = COMPAT
    fanout_chunk: int = 1_000_000
    links_per_partition: int = 4_000_000
    least_links: int = MIN_ROWS_PER_PARTITION
    broadcast_rows: int = 1_000_000
    warn_growth: bool = True
    relative_error: float | None = None
    encode_ids: bool = False

    def stop_tolerance(self, node_count: int) -> float:
        """The change below which a run stops.

        With ``relative_error`` set (standard mode), the run iterates until
        every rank is provably within that relative error of the exact
        fixed point, with no cap on iterations.  The exact ranks are what the
        jumps, ``(1-d)/N`` for each node, add up to as they are passed along
        the links again and again.  What is still to come adds up in the same
        way from the last changes.  So if no node changed by more than a share
        of ``(1-d)/N``, no rank is off by more than that share, however many
        nodes there are."""
        if self.relative_error is None:
            return self.tolerance
        return self.relative_error * (1 - self.damping) / max(node_count, 1)

    def iteration_cap(self) -> int:
        return 10**9 if self.relative_error is not None else self.max_iter

    def __post_init__(self):
        if self.mode not in (COMPAT, STANDARD):
            raise ValueError(f"unknown mode {self.mode!r}")
        if not 0.0 < self.damping < 1.0:
            raise ValueError("damping must lie strictly between 0 and 1")
        if self.max_iter < 1:
            raise ValueError("max_iter must be at least 1")
        if self.tolerance < 0:
            raise ValueError("tolerance must not be negative")


@dataclass
class RankResult:
    """Outcome of a run: the final ``ranks`` (``id, rank, prev_rank,
    is_dangling``), the ``trace`` (one row per iteration) and the counts."""

    ranks: DataFrame
    trace: DataFrame
    iterations: int
    node_count: int
    scale: int | None
    trace_rows: list = field(default_factory=list)


@dataclass
class PreparedGraph:
    """A graph ready for the loop, with its first state.

    ``state`` is the state after iteration ``iteration`` (0 when no
    iteration has run); ``dangling_mass`` is the ``D`` the next iteration
    uses."""

    mode: str
    node_count: int
    scale: int | None
    edges: DataFrame
    salted: bool
    state: DataFrame
    iteration: int
    dangling_mass: float
    trace_rows: list = field(default_factory=list)
    first_delta: float | None = None
    undeclared_targets: int = 0
    saved: bool = False
    dictionary: DataFrame | None = None


def node_dictionary(nodes: DataFrame) -> DataFrame:
    """``id, vid``: a dense long number for every node id, materialised so
    the numbering never changes when a partition is recomputed."""
    return cut(nodes.select("id").withColumn("vid", F.monotonically_increasing_id()))


def encode_ends(links: DataFrame, dictionary: DataFrame, extra: list[str]) -> DataFrame:
    """Replace the ``src`` and ``dst`` ids of link rows by their numbers."""
    by_src = dictionary.select(F.col("id").alias("src"), F.col("vid").alias("src_vid"))
    by_dst = dictionary.select(F.col("id").alias("dst"), F.col("vid").alias("dst_vid"))
    joined = links.join(by_src, "src").join(by_dst, "dst")
    return joined.select(F.col("src_vid").alias("src"), F.col("dst_vid").alias("dst"), *extra)


def numbered(links: DataFrame, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``links(src, dst, *extra)`` with numbers for ids, and the numbers as
    ``id, vid``."""
    dictionary = node_dictionary(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct())
    return encode_ends(links, dictionary, list(extra)), dictionary


def encode_state(state: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Number the ``id`` column of a state frame."""
    cols = [c for c in state.columns if c != "id"]
    return state.join(dictionary, "id").select(F.col("vid").alias("id"), *cols)


def decode_state(state: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """Give a numbered state frame its text ids back."""
    if dictionary is None:
        return state
    cols = [c for c in state.columns if c != "id"]
    named = dictionary.select(F.col("vid").alias("id"), F.col("id").alias("_name"))
    return state.join(named, "id").select(F.col("_name").alias("id"), *cols)


def fanout_of(targets, chunk: int):
    """Over how many salts the stored links of a source are spread."""
    return F.greatest(F.lit(1), F.ceil(targets / F.lit(float(chunk))).cast("int"))


def stored_links(
    pairs: DataFrame, nodes: DataFrame, hot_rows: int, opts: RankOptions, partitions: int, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Store weighted link rows ``(*keys, src, dst, weight)`` bucketed by
    source.  When ``nodes`` has ``hot_rows`` rows with ``fanout > 1``, a salt
    spreads the targets of those sources by hash.  The hot sources are
    broadcast only when their measured number allows."""
    if not hot_rows:
        return bucketed(pairs.select(*keys, "src", "dst", "weight"), [*keys, "src"], partitions)
    hot = nodes.where("fanout > 1").select(*keys, F.col("id").alias("src"), F.col("fanout").alias("hot_fanout"))
    side = F.broadcast(hot) if hot_rows <= opts.broadcast_rows else hot
    salt = F.when(F.col("hot_fanout") > 1, F.pmod(F.xxhash64("dst"), F.col("hot_fanout"))).otherwise(F.lit(0))
    rows = pairs.join(side, [*keys, "src"], "left").select(*keys, "src", salt.cast("int").alias("salt"), "dst", "weight")
    return bucketed(rows, [*keys, "src", "salt"], partitions)


def _observe_and_cut(df: DataFrame, mode: str, scale, extra: list | None = None, store=cut):
    obs = Observation(f"rank_{uuid.uuid4().hex[:8]}")
    cols = metric_columns(mode, scale) + list(extra or [])
    stored = store(df.observe(obs, *cols))
    return stored, obs.get


def prepare_compat(adjacency: DataFrame, opts: RankOptions) -> PreparedGraph | None:
    """Prepare an adjacency frame (``line_id, id, neighbors, is_dangling``)
    for compat ranking and run its first iteration.

    ``N`` counts lines.  In the first iteration every line sends ``1/N``
    along its own links and every dangling line adds to ``D``; afterwards a
    node acts by its last line (greatest ``line_id``), and link targets
    without a line are dangling nodes with previous rank 0.  Returns
    ``None`` for an empty input.
    """
    spark = adjacency.sparkSession
    # parsed once: the counts, the first state and the links all read this
    parsed = scratch_folder(spark, "parsed")
    adjacency.select("line_id", "id", "neighbors", "is_dangling").write.parquet(parsed)
    adjacency = spark.read.parquet(parsed)
    lines = adjacency.select(
        "line_id", "id", "neighbors", "is_dangling", F.size("neighbors").alias("out_degree")
    )
    counts = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("is_dangling"), 1).otherwise(0)), F.lit(0)).alias("dangling"),
    ).first()
    n = int(counts["n"])
    if n == 0:
        return None
    scale = scale_for_count(n)
    r0 = 1.0 / n
    q0 = min(math.floor(r0 * scale), INT_MAX)
    d1 = float(int(counts["dangling"]) * q0) / float(scale)
    k1 = StepConstants.for_mode(COMPAT, opts.damping, n, d1)

    last = F.struct(
        F.col("line_id").alias("line_id"),
        F.col("is_dangling").alias("is_dangling"),
        F.col("out_degree").alias("out_degree"),
    )
    line_rows = lines.select("id", last.alias("last"), F.lit(1).alias("n_lines"), F.lit(0.0).alias("inflow"))
    link_rows = lines.where(F.col("out_degree") > 0).select(
        F.explode("neighbors").alias("id"),
        F.lit(None).cast(line_rows.schema["last"].dataType).alias("last"),
        F.lit(0).alias("n_lines"),
        (F.lit(r0) / F.col("out_degree")).alias("inflow"),
    )
    first = line_rows.unionByName(link_rows).groupBy("id").agg(
        F.max("last").alias("last"), F.sum("n_lines").alias("n_lines"), F.sum("inflow").alias("inflow")
    )
    declared = F.col("n_lines") > 0
    out_degree = F.coalesce(F.col("last.out_degree"), F.lit(0))
    state1 = first.select(
        "id",
        literal_update(COMPAT, F.col("inflow"), k1).alias("rank"),
        F.when(declared, F.lit(r0)).otherwise(F.lit(0.0)).alias("prev_rank"),
        F.coalesce(F.col("last.is_dangling"), F.lit(True)).alias("is_dangling"),
        out_degree.alias("out_degree"),
        fanout_of(out_degree, opts.fanout_chunk).alias("fanout"),
        F.col("n_lines"),
        F.col("last.line_id").alias("last_line_id"),
    )
    extra = [
        F.sum(F.when(F.col("n_lines") > 1, 1).otherwise(0)).alias("multi_line_ids"),
        F.sum(F.when(F.col("fanout") > 1, 1).otherwise(0)).alias("hot_sources"),
        F.sum(F.when(F.col("n_lines") == 0, 1).otherwise(0)).alias("undeclared"),
        F.sum(F.col("out_degree").cast("long")).alias("loop_links"),
        F.count(F.lit(1)).alias("nodes"),
    ]
    stored, m = _observe_and_cut(state1, COMPAT, scale, extra)
    delta, mass, next_d = finish_metrics(COMPAT, n, scale, m)
    trace = [(1, n, scale, d1, delta, mass, opts.tolerance)]

    # Links of the loop: only each id's last line sends from iteration 2 on.
    special_rows = int(m["multi_line_ids"] or 0) + int(m["hot_sources"] or 0)
    loop_links = int(m["loop_links"] or 0)
    partitions = partitions_for(loop_links, opts.links_per_partition, shuffle_partitions(spark))
    salted = int(m["hot_sources"] or 0) > 0
    if special_rows:
        special = stored.where((F.col("n_lines") > 1) | (F.col("fanout") > 1)).select(
            F.col("id").alias("hot_id"), F.col("last_line_id"), F.col("fanout").alias("hot_fanout")
        )
        side = F.broadcast(special) if special_rows <= opts.broadcast_rows else special
        kept = adjacency.join(side, adjacency["id"] == side["hot_id"], "left").where(
            F.col("last_line_id").isNull() | (F.col("line_id") == F.col("last_line_id"))
        )
        exploded = kept.select(
            "line_id",
            F.col("id").alias("src"),
            F.posexplode("neighbors").alias("position", "dst"),
            F.col("hot_fanout"),
        )
        salt = F.when(
            F.col("hot_fanout") > 1, F.pmod(F.xxhash64("line_id", "position", "dst"), F.col("hot_fanout"))
        ).otherwise(F.lit(0))
        links = exploded.select("src", "dst", salt.cast("int").alias("salt"))
    else:
        links = adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"), F.lit(0).alias("salt"))
    links = links.withColumn("weight", F.lit(1).cast("bigint"))
    state = stored.select("id", "rank", "prev_rank", "is_dangling", "out_degree", "fanout")
    dictionary = None
    if opts.encode_ids:
        dictionary = node_dictionary(stored)
        state = cut(encode_state(state, dictionary))
        links = encode_ends(links, dictionary, ["salt", "weight"])
    if salted:
        edges = bucketed(links.select("src", "salt", "dst", "weight"), ["src", "salt"], partitions)
    else:
        edges = bucketed(links.select("src", "dst", "weight"), ["src"], partitions)


    return PreparedGraph(
        mode=COMPAT,
        node_count=n,
        scale=scale,
        edges=edges,
        salted=salted,
        state=state,
        iteration=1,
        dangling_mass=next_d,
        trace_rows=trace,
        first_delta=delta,
        undeclared_targets=int(m["undeclared"] or 0),
        dictionary=dictionary,
    )


def prepare_links(
    links: DataFrame, nodes: DataFrame | None, opts: RankOptions, declared_only: bool = False
) -> PreparedGraph | None:
    """Prepare a link table for ranking, one line per node.

    ``links`` holds one row per link occurrence (``src, dst``; repeats and
    self-links each count); ``nodes`` (``id``) may declare extra nodes.
    A node without links is dangling.  By default every endpoint is a node
    and ``N`` is the number of distinct nodes, all starting at ``1/N``.  With
    ``declared_only`` (compat reading of an export whose lines are
    ``nodes``), ``N`` counts the declared nodes only, link targets without a
    line start at 0 and links must come from declared nodes.  The
    arithmetic (compat or standard) follows ``opts.mode``.

    Repeated links are stored once with their multiplicity as ``weight``:
    a multigraph with many copies of a link costs one edge row.  ``links``
    that have a ``weight`` already must hold each pair once.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    pair_obs = Observation(f"pairs_{uuid.uuid4().hex[:8]}")
    counted = "weight" in links.columns
    pairs = cut(
        (links.select("src", "dst", "weight") if counted else links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))
        .observe(pair_obs, F.count(F.lit(1)).alias("pairs"))
    )
    n_pairs = int(pair_obs.get["pairs"])
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("weight").alias("deg"), F.lit(1).alias("target"), F.lit(0).alias("declared")),
                F.struct(F.col("dst").alias("id"), F.lit(0).cast("bigint").alias("deg"), F.lit(0).alias("target"), F.lit(0).alias("declared")),
            )
        ).alias("e")
    ).select("e.*")
    if nodes is not None:
        ends = ends.unionByName(
            nodes.select("id", F.lit(0).cast("bigint").alias("deg"), F.lit(0).alias("target"), F.lit(1).alias("declared"))
        )
    degrees = ends.groupBy("id").agg(
        F.sum("deg").alias("out_degree"), F.sum("target").alias("targets"), F.max("declared").alias("declared")
    )
    declared = (F.col("declared") > 0) if declared_only else F.lit(True)
    base = degrees.select(
        "id",
        (F.col("out_degree") == 0).alias("is_dangling"),
        F.col("out_degree").cast("bigint").alias("out_degree"),
        fanout_of(F.col("targets"), opts.fanout_chunk).alias("fanout"),
        declared.alias("declared"),
    )
    obs = Observation(f"nodes_{uuid.uuid4().hex[:8]}")
    base = cut(
        base.observe(
            obs,
            F.coalesce(F.sum(F.when(F.col("declared"), 1).otherwise(0)), F.lit(0)).alias("n"),
            F.coalesce(F.sum(F.when(F.col("is_dangling") & F.col("declared"), 1).otherwise(0)), F.lit(0)).alias(
                "dangling"
            ),
            F.coalesce(F.sum(F.when(F.col("fanout") > 1, 1).otherwise(0)), F.lit(0)).alias("hot"),
            F.count(F.lit(1)).alias("pairs_nodes"),
        )
    )
    counts = obs.get
    n = int(counts["n"])
    if n == 0:
        return None
    r0 = 1.0 / n
    dangling = int(counts["dangling"])
    if opts.mode == COMPAT:
        scale = scale_for_count(n)
        d0 = float(dangling * min(math.floor(r0 * scale), INT_MAX)) / float(scale)
    else:
        scale = None
        d0 = dangling * r0
    state = base.select(
        "id",
        F.when(F.col("declared"), F.lit(r0)).otherwise(F.lit(0.0)).alias("rank"),
        F.lit(None).cast("double").alias("prev_rank"),
        "is_dangling",
        "out_degree",
        "fanout",
    )
    dictionary = None
    if opts.encode_ids:
        dictionary = node_dictionary(base)
        base = cut(encode_state(base, dictionary))
        state = encode_state(state, dictionary)
        pairs = encode_ends(pairs, dictionary, ["weight"])
    hot_rows = int(counts["hot"])
    partitions = partitions_for(n_pairs, opts.links_per_partition, shuffle_partitions(spark))
    edges = stored_links(pairs, base, hot_rows, opts, partitions)
    return PreparedGraph(
        mode=opts.mode,
        node_count=n,
        scale=scale,
        edges=edges,
        salted=hot_rows > 0,
        state=state,
        iteration=0,
        dangling_mass=float(d0),
        dictionary=dictionary,
    )


def iterate(graph: PreparedGraph, opts: RankOptions, on_iteration=None) -> RankResult:
    """Run iterations until the change falls below the tolerance (strictly)
    or ``max_iter`` iterations have run; at least one iteration always runs.

    ``on_iteration(iteration, state, trace_rows)`` is called after every
    iteration with the checkpointed state (used for snapshots)."""
    spark = graph.state.sparkSession
    state = graph.state
    trace = list(graph.trace_rows)
    iteration = graph.iteration
    d = graph.dangling_mass
    n, scale, mode = graph.node_count, graph.scale, graph.mode
    tolerance, cap = opts.stop_tolerance(n), opts.iteration_cap()
    names = graph.dictionary
    states = States(spark, "ranks")
    largest = F.max(F.abs(F.col("rank") - F.col("prev_rank"))).alias("largest")
    if iteration >= 1 and on_iteration is not None and not graph.saved:
        on_iteration(iteration, decode_state(state, names), trace)
    stop = iteration >= 1 and bool(trace) and (trace[-1][4] < tolerance or iteration >= cap)
    while not stop:
        iteration += 1
        k = StepConstants.for_mode(mode, opts.damping, n, d)
        new_state = advance(state, graph.edges, mode, graph.salted, k)
        state, m = _observe_and_cut(new_state, mode, scale, [largest], states.store)
        delta, mass, next_d = finish_metrics(mode, n, scale, m)
        trace.append((iteration, n, scale, d, delta, mass, tolerance))
        d = next_d
        if on_iteration is not None:
            on_iteration(iteration, decode_state(state, names), trace)
        change = delta if opts.relative_error is None else m["largest"]
        stop = change < tolerance or iteration >= cap
    trace_df = spark.createDataFrame(trace, TRACE_SCHEMA)
    ranks = decode_state(state.select("id", "rank", "prev_rank", "is_dangling"), names)
    return RankResult(ranks, trace_df, iteration, n, scale, trace)


def empty_result(spark, mode: str) -> RankResult:
    schema = "id string, rank double, prev_rank double, is_dangling boolean"
    return RankResult(spark.createDataFrame([], schema), spark.createDataFrame([], TRACE_SCHEMA), 0, 0, 0 if mode == COMPAT else None)
