"""Readers and writers: adjacency text, link logs, snapshots and rankings."""

from rankweave.sources.adjacency import parse_adjacency, read_adjacency_text
from rankweave.sources.ranking_text import read_ranking_text, write_adjacency_text, write_ranking
from rankweave.sources.snapshots import latest_snapshot, read_snapshot, read_snapshot_ranks, write_snapshot

__all__ = [
    "latest_snapshot",
    "parse_adjacency",
    "read_adjacency_text",
    "read_ranking_text",
    "read_snapshot",
    "read_snapshot_ranks",
    "write_adjacency_text",
    "write_ranking",
    "write_snapshot",
]
