"""Writers: clean link log loads, quarantine split of the export, per-crawl
rank versions and re-applying the change feed."""

import os

from pyspark.sql import functions as F

from rankweave.operators.changes import apply_link_changes
from rankweave.operators.validation import validate_lines, write_validated
from rankweave.plans.change_jobs import export_pairs
from rankweave.plans.crawl_jobs import ranks_per_crawl, read_crawl_ranks, write_crawl_ranks
from rankweave.sources.adjacency import parse_adjacency
from rankweave.sources.links import write_clean_link_log
from rankweave.sources.tables import export_lines, read_table


def test_clean_link_log_loads_once(spark, data_root, scratch):
    log = read_table(spark, os.path.join(data_root, "odd"), "web_links")
    clean, bad = scratch("clean"), scratch("bad")
    write_clean_link_log(log, clean, bad)
    first = (spark.read.parquet(clean).count(), spark.read.parquet(bad).count())
    existing = spark.read.parquet(clean).select("link_id").unionByName(spark.read.parquet(bad).select("link_id"))
    write_clean_link_log(log, clean, bad, existing=existing)
    assert (spark.read.parquet(clean).count(), spark.read.parquet(bad).count()) == first
    ids = log.select("link_id").distinct().count()
    assert first[0] + first[1] == ids
    assert spark.read.parquet(bad).where(F.col("dst_url").isNotNull()).count() == 0


def test_quarantine_split(spark, data_root, scratch):
    lines = export_lines(spark, os.path.join(data_root, "odd"))
    validated = validate_lines(lines)
    clean, bad = scratch("clean"), scratch("bad")
    write_validated(validated, parse_adjacency, clean, bad)
    c, b = spark.read.parquet(clean), spark.read.parquet(bad)
    assert c.count() + b.count() == lines.count()
    assert c.columns == ["line_id", "id", "neighbors", "is_dangling"]
    assert b.where(F.size("issues") == 0).count() == 0


def test_crawl_rank_versions(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    ranks = ranks_per_crawl(spark, tables)
    folder = scratch("crawl-ranks")
    write_crawl_ranks(ranks, folder, run_id="v1")
    # crawl 6 recomputed with changed values: only it is replaced
    write_crawl_ranks(ranks.where("crawl_id = 6").withColumn("rank", F.col("rank") * 2), folder, run_id="v2")
    back = read_crawl_ranks(spark, folder)
    before = {(r.crawl_id, r.id): r.rank for r in ranks.collect()}
    after = {(r.crawl_id, r.id): r.rank for r in back.collect()}
    assert set(after) == set(before)
    for key, value in before.items():
        assert after[key] == (value * 2 if key[0] == 6 else value)


def test_feed_applied_twice_changes_nothing(spark, data_root):
    tables = os.path.join(data_root, "odd")
    adjacency = parse_adjacency(export_lines(spark, tables))
    changes = read_table(spark, tables, "link_changes")
    once = apply_link_changes(export_pairs(adjacency), changes)
    twice_base = once.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
    twice = apply_link_changes(twice_base, changes)
    assert sorted((r.src_url, r.dst_url) for r in once.collect()) == sorted((r.src_url, r.dst_url) for r in twice.collect())
