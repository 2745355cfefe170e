"""rankweave: link-analysis ranking of large directed graphs on Spark.

Reads adjacency text exports or link tables into DataFrames, propagates rank
along links with damping and redistribution from dead-end nodes, reports
convergence per iteration, saves and resumes runs, and writes an ordered
ranking.  Everything runs as Spark joins, aggregations and shuffles.
"""

from rankweave.plans.ranker import RankOptions, RankResult
from rankweave.plans.runs import RankGrowthWarning, adjacency_from_links, cleaned_links, rank_adjacency, rank_links
from rankweave.sources.adjacency import parse_adjacency, read_adjacency_text

__all__ = [
    "RankGrowthWarning",
    "RankOptions",
    "RankResult",
    "adjacency_from_links",
    "cleaned_links",
    "parse_adjacency",
    "rank_adjacency",
    "rank_links",
    "read_adjacency_text",
]
