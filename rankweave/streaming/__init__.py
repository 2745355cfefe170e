"""Structured Streaming jobs: link-change feed, rank refresh and adjacency
ingest."""
