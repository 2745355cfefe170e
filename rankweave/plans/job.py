"""The whole ranking job: adjacency text in, ordered ranking text out.

Usage (``spark.checkpoint.dir`` must name a folder shared by the cluster)::

    zip -r rankweave.zip rankweave
    spark-submit --py-files rankweave.zip --conf spark.checkpoint.dir=hdfs:///tmp/ck \\
        rankweave/plans/job.py INPUT OUTPUT [--mode compat|standard] ...
    python -m rankweave.plans.job INPUT OUTPUT          # local session

``INPUT`` is a file, a folder (read recursively) or a glob of UTF-8 text
files with one ``id<TAB>neighbour neighbour ...`` line per node.  The
ranking is written as ``rank<TAB>id`` lines, highest first, into
a new version folder under ``OUTPUT/ranking``.  The job never deletes data:
it can run again with the same ``OUTPUT``, and readers take the latest finished
version.  Wrong arguments or a failed stage end the process with a non-zero status.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from rankweave.plans.ranker import RankOptions, RankResult
from rankweave.plans.runs import rank_adjacency
from rankweave.session import finished_writes, new_version
from rankweave.sources.adjacency import parse_adjacency, read_adjacency_text
from rankweave.sources.ranking_text import RESULTS_FOLDER, write_ranking

log = logging.getLogger("rankweave.job")


def results_path(spark: SparkSession, output: str) -> str:
    """The latest finished ranking under ``output``."""
    return finished_writes(spark, f"{output.rstrip('/')}/{RESULTS_FOLDER}/*")[-1]


def rank_file(spark: SparkSession, input_path: str, output_path: str, options: RankOptions | None = None) -> RankResult:
    """Read the export under ``input_path``, rank it and write the ranking
    as a new version under ``output_path``.  Every line of every input file
    counts in ``N``."""
    adjacency = parse_adjacency(read_adjacency_text(spark, input_path))
    result = rank_adjacency(adjacency, options or RankOptions())
    write_ranking(result.ranks, f"{output_path.rstrip('/')}/{RESULTS_FOLDER}/{new_version()}")
    return result


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rankweave", description="Rank the nodes of an adjacency text export.")
    p.add_argument("input", help="file, folder or glob of adjacency text")
    p.add_argument("output", help="folder that receives the ranking")
    p.add_argument("--mode", choices=("compat", "standard"), default="compat")
    p.add_argument("--damping", type=float, default=0.85)
    p.add_argument("--tolerance", type=float, default=0.01)
    p.add_argument("--max-iter", type=int, default=10)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        options = RankOptions(damping=args.damping, tolerance=args.tolerance, max_iter=args.max_iter, mode=args.mode)
    except ValueError as err:
        print(f"rankweave: {err}", file=sys.stderr)
        return 2
    spark = (
        SparkSession.builder.appName("rankweave")
        # old iteration states are freed once nothing refers to them
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    try:
        result = rank_file(spark, args.input, args.output, options)
    except Exception as err:
        log.exception("ranking job failed")
        print(f"rankweave: ranking failed: {err}", file=sys.stderr)
        return 1
    for row in result.trace_rows:
        print("iteration %d: nodes %d, delta %.6g, total mass %.6g, dangling %.6g" % (row[0], row[1], row[4], row[5], row[3]))
    print(f"ranking written to {results_path(spark, args.output)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
