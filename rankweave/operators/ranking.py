"""Rank arithmetic as column expressions, and one synchronous iteration.

Two arithmetic modes share the same dataflow:

``compat``
    ``r'(v) = (1-d)/N + d*((D/N + (1-d)/N) + d*c(v))`` with the brackets as
    written; global sums use the truncating fixed-point counters of
    :mod:`rankweave.functions.numeric`.
``standard``
    The damped random surfer, ``r'(v) = (1-d)/N + d*(D/N + c(v))``, with
    plain double sums, so ranks form a probability distribution.

``D`` is the rank held by dangling nodes before the iteration and ``c(v)``
the rank flowing into ``v`` along its in-links (each link occurrence carries
``rank(src) / out_degree(src)``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankweave.functions.numeric import truncated

COMPAT = "compat"
STANDARD = "standard"


@dataclass(frozen=True)
class StepConstants:
    """Per-iteration constants of the update, as plain doubles."""

    damping: float
    teleport: float  # (1-d)/N
    dangling_share: float  # compat: D/N + (1-d)/N ; standard: D/N

    @staticmethod
    def for_mode(mode: str, damping: float, node_count: int, dangling_mass: float) -> "StepConstants":
        teleport = (1 - damping) / node_count
        if mode == COMPAT:
            share = dangling_mass / node_count + (1 - damping) / node_count
        else:
            share = dangling_mass / node_count
        return StepConstants(damping, teleport, share)


def updated_rank(mode: str, inflow: Column, teleport: Column, damping: Column, dangling_share: Column) -> Column:
    """The rank after one iteration, from the inflow ``c(v)``."""
    if mode == COMPAT:
        return teleport + damping * (dangling_share + damping * inflow)
    return teleport + damping * (dangling_share + inflow)


def literal_update(mode: str, inflow: Column, k: StepConstants) -> Column:
    return updated_rank(mode, inflow, F.lit(k.teleport), F.lit(k.damping), F.lit(k.dangling_share))


def metric_columns(mode: str, scale: int | None) -> list[Column]:
    """Aggregates over a state frame: the change of the iteration, the total
    rank after it and the dangling rank the next iteration starts from.

    compat returns the raw fixed-point counters (longs); standard the sums."""
    change = F.abs(F.col("rank") - F.col("prev_rank"))
    if mode == COMPAT:
        return [
            F.coalesce(F.sum(truncated(change, scale)), F.lit(0)).alias("delta_sum"),
            F.coalesce(F.sum(truncated(F.col("rank"), scale)), F.lit(0)).alias("mass_sum"),
            F.coalesce(
                F.sum(F.when(F.col("is_dangling"), truncated(F.col("rank"), scale)).otherwise(F.lit(0))), F.lit(0)
            ).alias("dangling_sum"),
        ]
    return [
        F.coalesce(F.sum(change), F.lit(0.0)).alias("delta_sum"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("mass_sum"),
        F.coalesce(F.sum(F.when(F.col("is_dangling"), F.col("rank")).otherwise(F.lit(0.0))), F.lit(0.0)).alias(
            "dangling_sum"
        ),
    ]


def finish_metrics(mode: str, node_count: int, scale: int | None, row) -> tuple[float, float, float]:
    """Turn the aggregates of :func:`metric_columns` into
    ``(delta, total_mass, next_dangling_mass)``."""
    if mode == COMPAT:
        delta = float(row["delta_sum"]) / (float(node_count) * float(scale))
        return delta, float(row["mass_sum"]) / float(scale), float(row["dangling_sum"]) / float(scale)
    return float(row["delta_sum"]), float(row["mass_sum"]), float(row["dangling_sum"])


def sql_literal(value) -> str:
    """A SQL literal that reads back as exactly ``value``."""
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    if isinstance(value, int):
        return f"CAST({value} AS BIGINT)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def update_sql(mode: str, inflow: str, teleport: str, damping: str, share: str) -> str:
    """SQL form of :func:`updated_rank`, with the same brackets."""
    if mode == COMPAT:
        return f"{teleport} + {damping} * ({share} + {damping} * {inflow})"
    return f"{teleport} + {damping} * ({share} + {inflow})"


def advance(
    state: DataFrame, edges: DataFrame, mode: str, salted: bool, constants: StepConstants
) -> DataFrame:
    """One synchronous iteration: the new state, with ``prev_rank`` holding
    the rank before it.

    1. Every node with links sends ``rank / out_degree`` per link; a node
       whose links were split over ``fanout`` salts is repeated once per
       salt.  These shares are shuffled to the link table, which is
       bucketed by source and never moves, and joined with a hash join
       built on the shares.
    2. The received rank is summed per target, partially aggregated before
       the shuffle, so a hub target costs one row per map partition.
    3. Node rows and received rank meet in one union-aggregation by id (no
       join on the node table), and the update is applied.

    The step is one SQL statement over temporary views, analysed once.
    """
    salt, same_salt = (", explode(sequence(0, fanout - 1)) AS salt", " AND e.salt = s.salt") if salted else ("", "")
    rank = update_sql(
        mode, "inflow", *map(sql_literal, (constants.teleport, constants.damping, constants.dangling_share))
    )
    return state.sparkSession.sql(
        f"""
    WITH s AS (
        SELECT id AS src, rank / out_degree AS share{salt} FROM {{state}} WHERE out_degree > 0
    ), inflow AS (
        SELECT /*+ SHUFFLE_HASH(s) */ e.dst AS id,
               sum(CASE WHEN e.weight = 1 THEN s.share ELSE s.share * e.weight END) AS inflow
        FROM {{edges}} e JOIN s ON e.src = s.src{same_salt}
        GROUP BY e.dst
    ), m AS (
        SELECT id, max(rank) AS old_rank, max(is_dangling) AS is_dangling,
               max(out_degree) AS out_degree, max(fanout) AS fanout, sum(inflow) AS inflow
        FROM (
            SELECT id, rank, is_dangling, out_degree, fanout, CAST(0.0 AS DOUBLE) AS inflow FROM {{state}}
            UNION ALL
            SELECT id, NULL, NULL, NULL, NULL, inflow FROM inflow
        ) u
        GROUP BY id
    )
    SELECT id, {rank} AS rank, old_rank AS prev_rank, is_dangling, out_degree, fanout
    FROM m
    WHERE old_rank IS NOT NULL
    """,
        state=state,
        edges=edges,
    )
