"""Streaming jobs end to end: the feed arrives as files built here, and the
result after the whole feed must equal the batch job; a restart from the
checkpoint must not lose or repeat anything."""

import os

import pytest

from rankweave.operators.changes import apply_link_changes
from rankweave.plans.change_jobs import export_nodes, export_pairs, rank_current_links
from rankweave.sources.adjacency import parse_adjacency
from rankweave.sources.tables import export_lines, read_table
from rankweave.streaming.ingest import start_ingest
from rankweave.streaming.link_changes import (
    compact_link_table,
    current_link_table,
    start_link_change_stream,
    write_base,
)
from rankweave.streaming.rank_refresh import published_ranking, start_rank_refresh


def write_in_pieces(df, order_col, folder, pieces):
    ordered = df.orderBy(order_col).collect()
    size = (len(ordered) + pieces - 1) // pieces
    for i in range(pieces):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/piece-{i:03d}")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_tables(data_root):
    return os.path.join(data_root, "odd")


def test_link_change_stream_matches_batch_and_restarts(spark, odd_tables, scratch):
    adjacency = parse_adjacency(export_lines(spark, odd_tables))
    changes = read_table(spark, odd_tables, "link_changes")
    expected = rows(apply_link_changes(export_pairs(adjacency), changes))
    feed, table, ck = scratch("feed"), scratch("table"), scratch("ck")
    write_base(export_pairs(adjacency), table)
    # the first half of the feed arrives, the stream stops, the rest arrives
    ordered = changes.orderBy("received_at")
    n = ordered.count()
    first = ordered.limit(n // 2)
    rest = ordered.exceptAll(first)
    write_in_pieces(first, "received_at", f"{feed}/a", 2)
    start_link_change_stream(spark, f"{feed}/*/*", table, ck).awaitTermination()
    through = compact_link_table(spark, table)
    assert through >= 0 and compact_link_table(spark, table) == through
    write_in_pieces(rest, "received_at", f"{feed}/b", 2)
    start_link_change_stream(spark, f"{feed}/*/*", table, ck).awaitTermination()
    assert rows(current_link_table(spark, table)) == expected
    # nothing new: a third start changes nothing
    start_link_change_stream(spark, f"{feed}/*/*", table, ck).awaitTermination()
    assert rows(current_link_table(spark, table)) == expected


def test_rank_refresh_publishes_final_ranking(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    adjacency = parse_adjacency(export_lines(spark, tables))
    changes = read_table(spark, tables, "link_changes")
    current = apply_link_changes(export_pairs(adjacency), changes)
    expected = {r.id: r.rank for r in rank_current_links(current, adjacency).collect()}
    feed, table, rankings, ck = scratch("feed"), scratch("table"), scratch("rankings"), scratch("ck")
    write_base(export_pairs(adjacency), table)
    write_in_pieces(changes, "received_at", feed, 2)
    start_rank_refresh(spark, f"{feed}/*", table, export_nodes(adjacency), rankings, ck).awaitTermination()
    got = {r.id: r.rank for r in published_ranking(spark, rankings).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    assert spark.read.parquet(rankings).select("batch").distinct().count() == 2


def test_ingest_lands_each_line_once(spark, odd_tables, scratch):
    lines = export_lines(spark, odd_tables)
    source, clean, bad, ck = scratch("lines"), scratch("clean"), scratch("bad"), scratch("ck")
    ordered = lines.orderBy("line_id")
    n = ordered.count()
    write_in_pieces(ordered.limit(n // 2), "line_id", f"{source}/a", 2)
    for q in start_ingest(spark, f"{source}/*/*", clean, bad, ck):
        q.awaitTermination()
    write_in_pieces(ordered.exceptAll(ordered.limit(n // 2)), "line_id", f"{source}/b", 2)
    for q in start_ingest(spark, f"{source}/*/*", clean, bad, ck):
        q.awaitTermination()
    clean_df = spark.read.parquet(clean)
    bad_df = spark.read.parquet(bad)
    ids = [r.line_id for r in clean_df.select("line_id").collect()] + [r.line_id for r in bad_df.select("line_id").collect()]
    assert sorted(ids) == sorted(r.line_id for r in lines.select("line_id").collect())
    quarantine = {"blank", "space_in_id", "extra_tab", "only_spaces", "empty_neighbour"}
    for r in bad_df.collect():
        assert quarantine & set(r.issues)
    parsed = {r.line_id: r for r in parse_adjacency(lines).collect()}
    for r in clean_df.collect():
        p = parsed[r.line_id]
        assert (r.id, list(r.neighbors), r.is_dangling) == (p.id, list(p.neighbors), p.is_dangling)
