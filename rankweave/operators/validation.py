"""Format checks and profiles of an adjacency export.

All operators work on raw lines (``line_id, line``) or on the parsed frame
and use aggregations rather than windows keyed by id, so an id repeated on a
large share of the lines is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankweave.functions.text import neighbour_list, split_first_tab, strip_trailing_cr
from rankweave.session import scratch_folder
from rankweave.sources.adjacency import parse_adjacency

QUARANTINE_ISSUES = ("blank", "space_in_id", "extra_tab", "only_spaces", "empty_neighbour")


PARSED_FIELDS = ("_text", "_id", "_rest", "_nbrs")


def parsed_fields(raw: Column) -> list[Column]:
    """The parsed parts of a raw line, computed once per row and named
    :data:`PARSED_FIELDS` for :func:`line_issues`."""
    text = strip_trailing_cr(raw)
    node_id, rest = split_first_tab(text)
    return [text.alias("_text"), node_id.alias("_id"), rest.alias("_rest"), neighbour_list(rest).alias("_nbrs")]


def _issue_checks(raw: Column) -> list[tuple[str, Column]]:
    text, node_id, rest, neighbors = (F.col(c) for c in PARSED_FIELDS)
    non_empty = F.array_remove(neighbors, "")
    only_spaces = (rest != "") & (F.rtrim(rest) == "")
    return [
        ("crlf", raw.endswith("\r")),
        ("blank", text == ""),
        ("no_tab", (text != "") & (F.instr(text, "\t") == 0)),
        ("space_in_id", F.instr(node_id, " ") > 0),
        ("extra_tab", F.instr(rest, "\t") > 0),
        ("only_spaces", only_spaces),
        ("empty_neighbour", F.size(non_empty) < F.size(neighbors)),
        ("trailing_space", rest.endswith(" ") & ~only_spaces),
        ("self_link", F.array_contains(neighbors, node_id)),
        ("repeated_neighbour", F.size(F.array_distinct(non_empty)) < F.size(non_empty)),
    ]


def line_issues(raw: Column) -> Column:
    """Array of the issue names a raw line has on its own (every issue but
    ``duplicate_id``, which needs the other lines).  Reads the columns of
    :func:`parsed_fields`, which must be selected first."""
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in _issue_checks(raw)])
    return F.array_compact(tagged)


def with_line_issues(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` plus ``issues`` (see :func:`line_issues`)."""
    parsed = lines.select("*", *parsed_fields(F.col(line_col)))
    return parsed.withColumn("issues", line_issues(F.col(line_col))).drop(*PARSED_FIELDS)


def is_quarantined(issues: Column) -> Column:
    return F.arrays_overlap(issues, F.array(*[F.lit(i) for i in QUARANTINE_ISSUES]))


def _with_duplicate_flag(lines: DataFrame, line_col: str) -> DataFrame:
    """Add ``dup`` to every line: another non-blank line has the same id.

    Non-blank lines are counted per id (partially aggregated, so an id
    repeated on many lines costs one row per map partition).  Only the ids
    that matter are stored and joined back: those on several lines, and
    ``''``, since a blank line is a duplicate when any non-blank line has that
    id.  Stored, they have a known size, so that Spark need not move the lines
    while they are few."""
    text = strip_trailing_cr(F.col(line_col))
    node_id, _ = split_first_tab(text)
    keyed = lines.select("*", node_id.alias("_id"), (text != "").alias("_nonblank"))
    folder = scratch_folder(lines.sparkSession, "repeated-ids")
    keyed.where("_nonblank").groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 OR _id = ''").write.parquet(folder)
    out = keyed.join(lines.sparkSession.read.parquet(folder), "_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    dup = F.when(F.col("_nonblank"), n > 1).otherwise(n >= 1)
    return out.select(*lines.columns, dup.alias("dup"))


def validate_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``line_id, line, issues, quarantined`` for every raw line, ``issues``
    being the array of issue names (``duplicate_id`` included)."""
    flagged = with_line_issues(_with_duplicate_flag(lines.select("line_id", line_col), line_col), line_col)
    issues = F.concat(
        F.col("issues"),
        F.when(F.col("dup"), F.array(F.lit("duplicate_id"))).otherwise(F.array().cast("array<string>")),
    )
    return flagged.select("line_id", line_col, issues.alias("issues")).withColumn(
        "quarantined", is_quarantined(F.col("issues"))
    )


def issue_rows(validated: DataFrame) -> DataFrame:
    """One row per (line_id, issue).  ``explode_outer`` plus a null filter
    keeps the optimizer from re-evaluating every check in an inferred
    ``size(issues) > 0`` filter below the projection."""
    rows = validated.select("line_id", F.explode_outer("issues").alias("issue"))
    return rows.where(F.col("issue").isNotNull())


def write_validated(validated: DataFrame, parse, clean_path: str, quarantine_path: str) -> None:
    """Write quarantined lines with all their issues, and the other lines
    parsed (``parse`` maps raw lines to the adjacency frame)."""
    validated.where("quarantined").select("line_id", "line", "issues").write.mode("errorifexists").parquet(
        quarantine_path
    )
    parse(validated.where(~F.col("quarantined")).select("line_id", "line")).write.mode("errorifexists").parquet(
        clean_path
    )


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def adjacency_profile(raw_lines: DataFrame) -> DataFrame:
    """One row summarising the export: lines, blank lines, distinct and
    repeated ids, links, dangling lines, undeclared targets, self-links
    and empty-string neighbours.  One aggregation by node id feeds a
    single-row aggregation."""
    adjacency = parse_adjacency(raw_lines, keep=("line_id", "line"))
    lines = adjacency.withColumn("blank", strip_trailing_cr(F.col("line")) == "")
    line_rows = lines.select(
        "id",
        F.lit(1).alias("n_lines"),
        F.when(~F.col("blank"), 1).otherwise(0).alias("n_nonblank"),
        F.when(F.col("blank"), 1).otherwise(0).alias("n_blank"),
        F.size("neighbors").alias("n_links"),
        F.when(F.col("is_dangling"), 1).otherwise(0).alias("n_dangling"),
        (F.size("neighbors") - F.size(F.array_remove("neighbors", F.col("id")))).alias("n_self"),
        (F.size("neighbors") - F.size(F.array_remove("neighbors", ""))).alias("n_empty"),
        F.lit(0).alias("n_refs"),
    )
    ref_rows = adjacency.select(F.explode("neighbors").alias("id")).select(
        "id",
        *[F.lit(0).alias(c) for c in ("n_lines", "n_nonblank", "n_blank", "n_links", "n_dangling", "n_self", "n_empty")],
        F.lit(1).alias("n_refs"),
    )
    cols = ("n_lines", "n_nonblank", "n_blank", "n_links", "n_dangling", "n_self", "n_empty", "n_refs")
    per_id = line_rows.unionByName(ref_rows).groupBy("id").agg(*[F.sum(c).alias(c) for c in cols])
    total, count_if = _total, _count_if
    return per_id.agg(
        total("n_lines").alias("lines"),
        total("n_blank").alias("blank_lines"),
        count_if(F.col("n_nonblank") > 0).alias("distinct_ids"),
        count_if(F.col("n_nonblank") > 1).alias("duplicate_ids"),
        total("n_links").alias("links"),
        total("n_dangling").alias("dangling_lines"),
        count_if((F.col("n_lines") == 0) & (F.col("id") != "") & (F.col("n_refs") > 0)).alias("undeclared_targets"),
        total("n_self").alias("self_links"),
        total("n_empty").alias("empty_neighbours"),
    )


def _target_pairs(adjacency: DataFrame) -> DataFrame:
    """``dst, src, n``: link occurrences per (target, listing id), partially
    aggregated."""
    return (
        adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))
        .groupBy("dst", "src")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _node_refs(adjacency: DataFrame) -> DataFrame:
    """Per id (declared or referenced): ``declared`` (has a line),
    ``links`` (occurrences as a neighbour) and ``sources`` (distinct ids of
    lines listing it)."""
    pairs = _target_pairs(adjacency).select(
        F.col("dst").alias("id"), F.col("n").alias("links"), F.lit(1).alias("sources"), F.lit(0).alias("declared")
    )
    ids = adjacency.select("id", F.lit(0).alias("links"), F.lit(0).alias("sources"), F.lit(1).alias("declared"))
    return pairs.unionByName(ids).groupBy("id").agg(
        F.sum("links").cast("bigint").alias("links"),
        F.sum("sources").cast("bigint").alias("sources"),
        (F.max("declared") > 0).alias("declared"),
    )


def undeclared_targets(adjacency: DataFrame) -> DataFrame:
    """Non-empty link targets without a line: ``id, links, sources``."""
    refs = _node_refs(adjacency)
    return refs.where(~F.col("declared") & (F.col("id") != "") & (F.col("links") > 0)).select("id", "links", "sources")


def in_degrees(adjacency: DataFrame) -> DataFrame:
    """Every non-empty id and neighbour: ``id, in_degree, sources``."""
    refs = _node_refs(adjacency)
    return refs.where(F.col("id") != "").select("id", F.col("links").alias("in_degree"), "sources")


def duplicate_node_lines(raw_lines: DataFrame) -> DataFrame:
    """Ids with two or more non-blank lines: ``id, lines, distinct_texts,
    first_line_id, last_line_id``.  Texts are compared through a SHA-256
    digest so long lines are not shuffled."""
    text = strip_trailing_cr(F.col("line"))
    node_id, _ = split_first_tab(text)
    keyed = raw_lines.where(text != "").select("line_id", node_id.alias("id"), F.sha2(text, 256).alias("digest"))
    per_text = keyed.groupBy("id", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("lo"), F.max("line_id").alias("hi")
    )
    per_id = per_text.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_texts"),
        F.min("lo").alias("first_line_id"),
        F.max("hi").alias("last_line_id"),
    )
    return per_id.where(F.col("lines") > 1)


def clean_graph_degrees(adjacency: DataFrame) -> DataFrame:
    """Per node of the cleaned graph (empty ids and empty neighbours
    dropped, lines pooled): ``id, in_degree, out_degree``."""
    kept = adjacency.where(F.col("id") != "")
    links = kept.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst")).where(F.col("dst") != "")
    out_rows = kept.select("id", F.lit(0).alias("ind"), F.size(F.array_remove("neighbors", "")).alias("outd"))
    in_rows = links.select(F.col("dst").alias("id"), F.lit(1).alias("ind"), F.lit(0).alias("outd"))
    return out_rows.unionByName(in_rows).groupBy("id").agg(
        F.sum("ind").cast("bigint").alias("in_degree"), F.sum("outd").cast("bigint").alias("out_degree")
    )


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """``kind, degree, nodes``: in- and out-degree histograms of the cleaned
    graph, zero degrees included."""
    deg = clean_graph_degrees(adjacency)
    both = deg.select(
        F.explode(
            F.array(
                F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("degree")),
                F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("degree")),
            )
        ).alias("k")
    ).select("k.kind", "k.degree")
    return both.groupBy("kind", "degree").agg(F.count(F.lit(1)).cast("bigint").alias("nodes"))


def approx_node_count(adjacency: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: ``estimate`` of the distinct non-empty ids and neighbours
    (HyperLogLog++, relative standard deviation ``rsd``) and the exact
    number of ``lines``.  One pass, no shuffle of node ids."""
    # position 0 of each exploded list is the line's own id: it counts lines
    tagged = adjacency.select(F.posexplode(F.concat(F.array("id"), "neighbors")).alias("pos", "node")).select(
        "node", F.when(F.col("pos") == 0, 1).otherwise(0).alias("line")
    )
    return tagged.agg(
        F.approx_count_distinct(F.when(F.col("node") != "", F.col("node")), rsd).cast("bigint").alias("estimate"),
        F.coalesce(F.sum("line"), F.lit(0)).cast("bigint").alias("lines"),
    )
