"""Merging a feed of link additions and removals into a link set.

For every (src, dst) pair the change with the latest ``changed_at`` decides
(ties: the greater ``change_id``): ``add`` makes the pair present and
``remove`` absent, whatever the earlier state.  The decision is a maximum,
so redelivered and late changes need no ordering: applying a feed twice, or
in any order or batching, gives the same link set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECISION = "decision"


def decision_of(changed_at: str = "changed_at", change_id: str = "change_id", op: str = "op"):
    """The comparable decision value of a change row."""
    return F.struct(
        F.col(changed_at).alias("changed_at"), F.col(change_id).alias("change_id"), F.col(op).alias("op")
    )


def pair_decisions(changes: DataFrame) -> DataFrame:
    """``src, dst, decision``: the deciding change of each pair in a feed.
    Partially aggregated, so a pair changed very often costs one row per
    map partition."""
    return changes.groupBy(F.col("src_url").alias("src"), F.col("dst_url").alias("dst")).agg(
        F.max(decision_of()).alias(DECISION)
    )


def merge_decisions(state: DataFrame, decisions: DataFrame) -> DataFrame:
    """Merge pair decisions into a link state (``src, dst, in_base,
    decision``); both inputs may hold any pairs.  Returns the same columns."""
    incoming = decisions.select("src", "dst", F.lit(False).alias("in_base"), DECISION)
    return (
        state.select("src", "dst", "in_base", DECISION)
        .unionByName(incoming)
        .groupBy("src", "dst")
        .agg(F.max("in_base").alias("in_base"), F.max(DECISION).alias(DECISION))
    )


def base_state(pairs: DataFrame) -> DataFrame:
    """Link state of an untouched link set (``src, dst``)."""
    return pairs.select(
        "src",
        "dst",
        F.lit(True).alias("in_base"),
        F.lit(None).cast("struct<changed_at:timestamp,change_id:bigint,op:string>").alias(DECISION),
    )


def present_links(state: DataFrame) -> DataFrame:
    """Present pairs of a link state: ``src_url, dst_url, last_change_id``
    (null for pairs no change touched)."""
    present = F.when(F.col(DECISION).isNull(), F.col("in_base")).otherwise(F.col(f"{DECISION}.op") == "add")
    return state.where(present).select(
        F.col("src").alias("src_url"), F.col("dst").alias("dst_url"), F.col(f"{DECISION}.change_id").alias("last_change_id")
    )


def apply_link_changes(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Current links after the feed: present pairs of ``pairs`` merged with
    ``changes`` (``change_id, src_url, dst_url, op, changed_at``)."""
    state = merge_decisions(base_state(pairs), pair_decisions(changes))
    return present_links(state)
