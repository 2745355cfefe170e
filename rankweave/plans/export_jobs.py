"""Jobs over the adjacency export table (``adj_lines``: one row per raw text
line).  Each job takes a session and the folder holding the tables and
returns a DataFrame; the ranking jobs use compat arithmetic unless stated.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.operators import adjacency as adj_ops
from rankweave.operators import validation
from rankweave.operators.ranking import STANDARD
from rankweave.plans.ranker import RankOptions
from rankweave.plans.runs import rank_adjacency
from rankweave.session import cut, scratch_folder
from rankweave.sources.adjacency import parse_adjacency
from rankweave.sources.ranking_text import order_by_rank, read_ranking_text, write_ranking
from rankweave.sources.snapshots import read_snapshot, read_snapshot_ranks
from rankweave.sources.tables import export_lines

DEFAULTS = RankOptions()
FORCED_TEN = RankOptions(tolerance=0.0, max_iter=10)


def parsed_export(spark: SparkSession, tables: str) -> DataFrame:
    """Every line parsed: ``line_id, id, neighbors, is_dangling``."""
    return parse_adjacency(export_lines(spark, tables))


def export_links(spark: SparkSession, tables: str) -> DataFrame:
    return adj_ops.adjacency_links(parsed_export(spark, tables))


def export_out_degrees(spark: SparkSession, tables: str) -> DataFrame:
    return adj_ops.out_degrees(parsed_export(spark, tables))


def export_initial_ranks(spark: SparkSession, tables: str) -> DataFrame:
    return adj_ops.initial_ranks(parsed_export(spark, tables))


def export_dangling_lines(spark: SparkSession, tables: str) -> DataFrame:
    return adj_ops.dangling_lines(parsed_export(spark, tables))


def export_node_count(spark: SparkSession, tables: str) -> DataFrame:
    return adj_ops.node_count(parsed_export(spark, tables))


def export_contributions(spark: SparkSession, tables: str) -> DataFrame:
    return adj_ops.rank_contributions(parsed_export(spark, tables))


def export_inflow(spark: SparkSession, tables: str) -> DataFrame:
    return adj_ops.rank_inflow(parsed_export(spark, tables))


def export_dangling_mass(spark: SparkSession, tables: str) -> DataFrame:
    return adj_ops.dangling_mass(parsed_export(spark, tables))


def export_attach_inflow(spark: SparkSession, tables: str) -> DataFrame:
    return adj_ops.attach_inflow(parsed_export(spark, tables))


def export_ranks(spark: SparkSession, tables: str, options: RankOptions = DEFAULTS) -> DataFrame:
    """Compat ranks with the default stop rule: ``id, rank, iterations``."""
    result = rank_adjacency(parsed_export(spark, tables), options)
    return result.ranks.select("id", "rank", F.lit(result.iterations).cast("int").alias("iterations"))


def export_first_update(spark: SparkSession, tables: str) -> DataFrame:
    """Ranks after the first iteration: ``id, prev_rank, rank``."""
    result = rank_adjacency(parsed_export(spark, tables), RankOptions(max_iter=1))
    return result.ranks.select("id", "prev_rank", "rank")


def export_second_step(spark: SparkSession, tables: str) -> DataFrame:
    """The second iteration from the first one's ranks: ``id, prev_rank,
    rank``."""
    result = rank_adjacency(parsed_export(spark, tables), RankOptions(tolerance=0.0, max_iter=2))
    return result.ranks.select("id", "prev_rank", "rank")


def _first_trace(spark: SparkSession, tables: str) -> DataFrame:
    return rank_adjacency(parsed_export(spark, tables), RankOptions(max_iter=1)).trace


def export_first_delta(spark: SparkSession, tables: str) -> DataFrame:
    return _first_trace(spark, tables).select("delta", "node_count")


def export_first_total_mass(spark: SparkSession, tables: str) -> DataFrame:
    return _first_trace(spark, tables).select("total_mass")


def export_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Metrics of each of ten forced compat iterations."""
    trace = rank_adjacency(parsed_export(spark, tables), FORCED_TEN).trace
    return trace.select("iteration", "node_count", "scale", "dangling_mass", "delta", "total_mass", "tolerance")


def export_ordered_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Final compat ranks ordered: ``position, rank, id``."""
    ranks = rank_adjacency(parsed_export(spark, tables), DEFAULTS).ranks
    return order_by_rank(ranks)


def export_ranking_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ordered ranking as text into a fresh folder and read the
    written lines back: ``position, id, rank, line``."""
    ranks = rank_adjacency(parsed_export(spark, tables), DEFAULTS).ranks
    folder = scratch_folder(spark, "ranking")
    write_ranking(ranks, folder)
    return read_ranking_text(spark, folder)


def _two_saved_iterations(spark: SparkSession, tables: str) -> str:
    folder = scratch_folder(spark, "snapshots")
    rank_adjacency(parsed_export(spark, tables), RankOptions(tolerance=0.0, max_iter=2), snapshot_dir=folder)
    return folder


def export_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Rank rows saved after iterations 1 and 2: ``iteration, id, rank,
    prev_rank, is_dangling``."""
    return read_snapshot_ranks(spark, _two_saved_iterations(spark, tables))


def export_snapshot_read(spark: SparkSession, tables: str) -> DataFrame:
    """The snapshot of iteration 2 read back: ``id, rank, is_dangling,
    iteration, node_count``."""
    return read_snapshot(spark, _two_saved_iterations(spark, tables), iteration=2)


def export_resumed(spark: SparkSession, tables: str) -> DataFrame:
    """A three-iteration run stopped after iteration 2 and resumed from its
    snapshot: ``id, rank`` after iteration 3."""
    folder = _two_saved_iterations(spark, tables)
    result = rank_adjacency(
        parsed_export(spark, tables), RankOptions(tolerance=0.0, max_iter=3), snapshot_dir=folder, resume=True
    )
    return result.ranks.select("id", "rank")


def export_ranks_ten(spark: SparkSession, tables: str) -> DataFrame:
    return rank_adjacency(parsed_export(spark, tables), FORCED_TEN).ranks.select("id", "rank")


def export_standard_ranks(spark: SparkSession, tables: str, options: RankOptions | None = None) -> DataFrame:
    opts = options or RankOptions(mode=STANDARD)
    return rank_adjacency(parsed_export(spark, tables), opts).ranks.select("id", "rank")


def export_standard_trace(spark: SparkSession, tables: str) -> DataFrame:
    trace = rank_adjacency(parsed_export(spark, tables), RankOptions(mode=STANDARD, tolerance=0.0, max_iter=10)).trace
    return trace.select("iteration", "node_count", "dangling_mass", "delta", "total_mass", "tolerance")


def export_compat_vs_standard(spark: SparkSession, tables: str) -> DataFrame:
    """Compat and standard ranks side by side, per node of either run."""
    adjacency = parsed_export(spark, tables)
    compat = rank_adjacency(adjacency, DEFAULTS).ranks.select("id", F.col("rank").alias("compat_rank"))
    standard = rank_adjacency(adjacency, RankOptions(mode=STANDARD)).ranks.select(
        "id", F.col("rank").alias("standard_rank")
    )
    return compat.join(standard, "id", "full").select("id", "compat_rank", "standard_rank")


def export_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Write the doubtful lines to a quarantine table and the others, parsed,
    to a clean one, and return one row per (line_id, issue)."""
    checked = cut(validation.validate_lines(export_lines(spark, tables)))
    validation.write_validated(
        checked, parse_adjacency, scratch_folder(spark, "clean-lines"), scratch_folder(spark, "quarantined-lines")
    )
    return validation.issue_rows(checked)


def export_profile(spark: SparkSession, tables: str) -> DataFrame:
    return validation.adjacency_profile(export_lines(spark, tables))


def export_undeclared_targets(spark: SparkSession, tables: str) -> DataFrame:
    return validation.undeclared_targets(parsed_export(spark, tables))


def export_duplicate_ids(spark: SparkSession, tables: str) -> DataFrame:
    return validation.duplicate_node_lines(export_lines(spark, tables))


def export_in_degrees(spark: SparkSession, tables: str) -> DataFrame:
    return validation.in_degrees(parsed_export(spark, tables))


def export_degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return validation.degree_distribution(parsed_export(spark, tables))


def export_approx_node_count(spark: SparkSession, tables: str) -> DataFrame:
    return validation.approx_node_count(parsed_export(spark, tables))
