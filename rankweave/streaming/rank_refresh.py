"""Keeping ranks fresh while link changes stream in.

After every batch of the link-change stream the current link graph is
re-ranked (standard mode, from the uniform start, so the ranking published
after the last batch equals a batch ranking of the final graph) and written
as a complete table under ``rankings/batch=<id>/attempt=<version>/``.  A batch
that is repeated after a stop is a new attempt, and readers take the latest
finished one (:func:`published_ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankweave.operators.ranking import STANDARD
from rankweave.plans.ranker import RankOptions
from rankweave.plans.runs import rank_links
from rankweave.session import finished_writes, new_version
from rankweave.streaming.link_changes import current_link_table, start_link_change_stream


def start_rank_refresh(
    spark: SparkSession,
    feed_path: str,
    table: str,
    nodes: DataFrame,
    rankings: str,
    checkpoint: str,
    options: RankOptions | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Apply the feed to ``table`` and publish a complete ranking of the
    current graph (links of the table plus ``nodes``) after every batch."""
    opts = options or RankOptions(mode=STANDARD, encode_ids=True)

    def rerank(batch_id: int) -> None:
        links = current_link_table(spark, table).select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
        ranks = rank_links(links, nodes, opts).ranks.select("id", "rank")
        ranks.write.mode("append").parquet(f"{rankings}/batch={batch_id:012d}/attempt={new_version()}")

    return start_link_change_stream(spark, feed_path, table, checkpoint, files_per_batch, after_batch=rerank)


def published_ranking(spark: SparkSession, rankings: str) -> DataFrame:
    """The latest complete ranking: ``id, rank``."""
    return spark.read.parquet(finished_writes(spark, f"{rankings}/batch=*/attempt=*")[-1]).select("id", "rank")
