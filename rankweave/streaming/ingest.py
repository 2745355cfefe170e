"""Ingesting adjacency lines as they arrive.

Each new line (``line_id, line``) is checked for the defects a line shows
on its own; lines whose meaning is doubtful go to a quarantine table with
their issues, the others are parsed into the clean table.  Both outputs
are file sinks with their own checkpoints, so every line lands exactly
once even across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankweave.operators.validation import is_quarantined, with_line_issues
from rankweave.sources.adjacency import parse_adjacency

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def start_ingest(
    spark: SparkSession,
    source_path: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two sinks over the lines under ``source_path``."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)
    checked = with_line_issues(lines.select("line_id", "line"))
    checked = checked.withColumn("quarantined", is_quarantined(F.col("issues")))
    clean = parse_adjacency(checked.where(~F.col("quarantined")))
    bad = checked.where(F.col("quarantined")).select("line_id", "line", "issues")

    def sink(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    return sink(clean, clean_path, "clean"), sink(bad, quarantine_path, "quarantine")
