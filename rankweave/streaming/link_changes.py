"""Applying the link-change feed continuously.

The feed (``change_id, src_url, dst_url, op, changed_at, received_at``) is
read incrementally from a folder.  A streaming aggregation keeps, per
(src, dst) pair, the deciding change (latest ``changed_at``, then greatest
``change_id``) in Spark's state store; every micro-batch emits the pairs
whose deciding change moved, and these rows are upserted into the current
link table.

The current link table lives in a folder::

    base/                     the link set before the feed (written once)
    decisions/batch=<id>/     pairs whose deciding change moved in a batch
    state/through=<id>/       compacted state: base and decisions up to a batch

and is read by merging the newest compacted state (or the base) with the
decisions of later batches (:func:`current_link_table`).
:func:`compact_link_table` folds the decisions into a new state version so
reads stay short; older versions are left in place.  Because a decision is a maximum, a replayed
batch (after a restart from the checkpoint) or a redelivered change
rewrites the same values, so nothing is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankweave.operators.changes import DECISION, base_state, decision_of, merge_decisions, present_links

FEED_SCHEMA = "change_id bigint, src_url string, dst_url string, op string, changed_at timestamp, received_at timestamp"
DECISION_SCHEMA = "src string, dst string, decision struct<changed_at:timestamp,change_id:bigint,op:string>, batch bigint"
STATE_SCHEMA = (
    "src string, dst string, in_base boolean, decision struct<changed_at:timestamp,change_id:bigint,op:string>, "
    "through bigint"
)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # missing, or without files yet
            return False
        raise


def write_base(pairs: DataFrame, table: str) -> None:
    """Write the link set before the feed (``src, dst``) once; a restarted
    stream finds it in place."""
    if not _exists(pairs.sparkSession, f"{table}/base"):
        pairs.select("src", "dst").write.mode("errorifexists").parquet(f"{table}/base")


def _latest_state(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The newest compacted state and the last batch it includes (the base
    and -1 when nothing was compacted)."""
    if _exists(spark, f"{table}/state"):
        states = spark.read.schema(STATE_SCHEMA).parquet(f"{table}/state")
        through = states.select(F.max("through")).first()[0]
        if through is not None:
            latest = states.where(F.col("through") == through).select("src", "dst", "in_base", DECISION)
            return latest, int(through)
    return base_state(spark.read.parquet(f"{table}/base")), -1


def current_link_state(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """Merged state of every pair (``src, dst, in_base, decision``) and the
    last batch it includes."""
    state, through = _latest_state(spark, table)
    if _exists(spark, f"{table}/decisions"):
        decisions = spark.read.schema(DECISION_SCHEMA).parquet(f"{table}/decisions")
        later = decisions.where(F.col("batch") > through)
        last = decisions.select(F.max("batch")).first()[0]
        return merge_decisions(state, later.select("src", "dst", DECISION)), max(through, -1 if last is None else int(last))
    return state, through


def compact_link_table(spark: SparkSession, table: str) -> int:
    """Write the merged state as a new version; returns the last batch it
    includes.  Reads then start from it and skip the decisions it folds in.
    If no batch came since the last version, nothing is written.
    Nothing is deleted.  Run it while the stream is stopped (between runs),
    so that no batch is half-written when its decisions are folded in."""
    compacted = _latest_state(spark, table)[1]
    state, through = current_link_state(spark, table)
    if through == compacted:
        return through
    state.write.mode("errorifexists").parquet(f"{table}/state/through={through}")
    return through


def current_link_table(spark: SparkSession, table: str) -> DataFrame:
    """Present links of the table: ``src_url, dst_url, last_change_id``."""
    return present_links(current_link_state(spark, table)[0])


def start_link_change_stream(
    spark: SparkSession,
    feed_path: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    after_batch: Callable[[int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying the feed under ``feed_path`` to the link table in
    ``table`` (whose ``base`` must exist).  ``after_batch(batch_id)`` runs
    after each batch's upsert, e.g. to re-rank."""
    feed = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed_path)
    deciding = feed.groupBy(F.col("src_url").alias("src"), F.col("dst_url").alias("dst")).agg(
        F.max(decision_of()).alias(DECISION)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select("src", "dst", DECISION).write.mode("append").parquet(f"{table}/decisions/batch={batch_id}")
        if after_batch is not None:
            after_batch(batch_id)

    writer = deciding.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(f"link_changes_{abs(hash(table)) % 10**8}").start()
