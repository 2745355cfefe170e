"""The crawl link log (``web_links``): one row per link record; a resent
record repeats the whole row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_COLUMNS = ("link_id", "crawl_id", "src_url", "dst_url", "anchor", "rel", "found_at")


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per ``link_id``.  Copies of a link_id are identical, so any
    row represents it; partial aggregation drops copies within a partition
    before the shuffle."""
    return log.dropDuplicates(["link_id"])


def clean_link_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: distinct records with a target, and distinct
    records whose target could not be resolved (null ``dst_url``)."""
    distinct = distinct_records(log.select(*LINK_COLUMNS))
    return distinct.where(F.col("dst_url").isNotNull()), distinct.where(F.col("dst_url").isNull())


def write_clean_link_log(log: DataFrame, clean_path: str, quarantine_path: str, existing: DataFrame | None = None) -> None:
    """Append the clean and quarantined records of ``log`` to their tables,
    skipping link_ids already loaded (``existing``: the clean and quarantine
    tables read back), so loading the same log again adds nothing."""
    clean, quarantine = clean_link_log(log)
    if existing is not None:
        seen = existing.select("link_id")
        clean = clean.join(seen, "link_id", "left_anti")
        quarantine = quarantine.join(seen, "link_id", "left_anti")
    clean.write.mode("append").parquet(clean_path)
    quarantine.write.mode("append").parquet(quarantine_path)


def crawl_links(log: DataFrame, crawl_id: int | None = None) -> DataFrame:
    """Links of one crawl (all crawls when ``crawl_id`` is None): one row per
    distinct link_id with a target, as ``crawl_id, link_id, src, dst, rel``.
    The crawl filter is pushed down to the scan before the de-duplication."""
    rows = log
    if crawl_id is not None:
        rows = rows.where(F.col("crawl_id") == crawl_id)
    rows = rows.where(F.col("dst_url").isNotNull()).select("link_id", "crawl_id", "src_url", "dst_url", "rel")
    return distinct_records(rows).select(
        "crawl_id", "link_id", F.col("src_url").alias("src"), F.col("dst_url").alias("dst"), "rel"
    )


def latest_crawl_id(log: DataFrame) -> int:
    """Greatest crawl_id in the log (the latest crawl)."""
    return int(log.agg(F.max("crawl_id")).first()[0])
