"""Snapshots of a ranking run, saved after each iteration.

Layout under a snapshot folder (nothing is ever overwritten or deleted)::

    ranks/iteration=<k>/attempt=<id>/   node rows after iteration k
    trace/iteration=<k>/attempt=<id>/   trace rows 1..k, written last

A snapshot is complete exactly when its trace exists: the trace is written
only after the rank rows have been committed, so an iteration interrupted
midway leaves either nothing or rank rows without a trace, which readers
ignore.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_RANKS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("rank", T.DoubleType(), True),
        T.StructField("prev_rank", T.DoubleType(), True),
        T.StructField("is_dangling", T.BooleanType(), True),
        T.StructField("out_degree", T.LongType(), True),
        T.StructField("fanout", T.IntegerType(), True),
        T.StructField("iteration", T.IntegerType(), True),
        T.StructField("attempt", T.StringType(), True),
    ]
)

SNAPSHOT_TRACE_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType(), True),
        T.StructField("node_count", T.LongType(), True),
        T.StructField("scale", T.LongType(), True),
        T.StructField("dangling_mass", T.DoubleType(), True),
        T.StructField("delta", T.DoubleType(), True),
        T.StructField("total_mass", T.DoubleType(), True),
        T.StructField("tolerance", T.DoubleType(), True),
        T.StructField("mode", T.StringType(), True),
        T.StructField("damping", T.DoubleType(), True),
        T.StructField("iteration", T.IntegerType(), True),
        T.StructField("attempt", T.StringType(), True),
    ]
)


@dataclass
class Snapshot:
    """A complete snapshot: the node state after ``iteration`` and the trace
    rows up to it (``iteration`` renamed ``step`` inside the trace)."""

    iteration: int
    attempt: str
    ranks: DataFrame
    trace: DataFrame
    node_count: int
    scale: int | None
    mode: str
    damping: float


def write_snapshot(state: DataFrame, trace_rows: list, folder: str, iteration: int, mode: str, damping: float) -> str:
    """Save the state after ``iteration`` and its trace; returns the attempt
    id.  Rank rows are committed before the trace that marks them complete."""
    spark = state.sparkSession
    attempt = uuid.uuid4().hex
    suffix = f"iteration={iteration}/attempt={attempt}"
    rows = state.select(
        "id",
        "rank",
        "prev_rank",
        "is_dangling",
        F.col("out_degree").cast("bigint"),
        F.col("fanout").cast("int"),
    )
    rows.write.mode("errorifexists").parquet(f"{folder}/ranks/{suffix}")
    trace = [
        (int(r[0]), int(r[1]), None if r[2] is None else int(r[2]), float(r[3]), float(r[4]), float(r[5]), float(r[6]), mode, float(damping))
        for r in trace_rows
        if int(r[0]) <= iteration
    ]
    schema = T.StructType(SNAPSHOT_TRACE_SCHEMA.fields[:-2])
    spark.createDataFrame(trace, schema).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/trace/{suffix}")
    return attempt


def _trace_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_TRACE_SCHEMA).parquet(f"{folder}/trace")


def latest_snapshot(spark: SparkSession, folder: str, iteration: int | None = None) -> Snapshot:
    """The complete snapshot of ``iteration`` (default: the latest one).

    Raises ``FileNotFoundError`` when no complete snapshot exists: rank rows
    whose trace is missing are refused."""
    try:
        index = _trace_index(spark, folder)
        done = index.groupBy("iteration", "attempt").agg(F.max("step").alias("last_step"))
        done = done.where(F.col("last_step") == F.col("iteration"))
        if iteration is not None:
            done = done.where(F.col("iteration") == iteration)
        pick = done.orderBy(F.desc("iteration"), F.desc("attempt")).first()
    except Exception as err:  # no trace folder at all
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            pick = None
        else:
            raise
    if pick is None:
        which = "any iteration" if iteration is None else f"iteration {iteration}"
        raise FileNotFoundError(f"no complete snapshot (ranks and trace) for {which} under {folder}")
    it, attempt = int(pick["iteration"]), pick["attempt"]
    trace = index.where((F.col("iteration") == it) & (F.col("attempt") == attempt)).drop("iteration", "attempt")
    head = trace.orderBy(F.desc("step")).first()
    ranks = (
        spark.read.schema(SNAPSHOT_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .where((F.col("iteration") == it) & (F.col("attempt") == attempt))
        .drop("attempt")
    )
    return Snapshot(
        iteration=it,
        attempt=attempt,
        ranks=ranks,
        trace=trace.withColumnRenamed("step", "iteration").orderBy("iteration"),
        node_count=int(head["node_count"]),
        scale=None if head["scale"] is None else int(head["scale"]),
        mode=head["mode"],
        damping=float(head["damping"]),
    )


def read_snapshot(spark: SparkSession, folder: str, iteration: int | None = None) -> DataFrame:
    """Node rows of a complete snapshot: ``id, rank, is_dangling, iteration,
    node_count`` with ``node_count`` taken from the saved trace."""
    snap = latest_snapshot(spark, folder, iteration)
    return snap.ranks.select(
        "id",
        "rank",
        "is_dangling",
        F.lit(snap.iteration).cast("int").alias("iteration"),
        F.lit(snap.node_count).cast("bigint").alias("node_count"),
    )


def read_snapshot_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank rows of every complete snapshot in the folder, one per node per
    iteration: ``iteration, id, rank, prev_rank, is_dangling``."""
    index = _trace_index(spark, folder)
    done = (
        index.groupBy("iteration", "attempt")
        .agg(F.max("step").alias("last_step"))
        .where(F.col("last_step") == F.col("iteration"))
        .groupBy("iteration")
        .agg(F.max("attempt").alias("attempt"))
    )
    ranks = spark.read.schema(SNAPSHOT_RANKS_SCHEMA).parquet(f"{folder}/ranks")
    return ranks.join(F.broadcast(done), ["iteration", "attempt"]).select(
        "iteration", "id", "rank", "prev_rank", "is_dangling"
    )
