"""A mixture of sources with given weights: how often each document is taken.

A source that should give 1.4 times its size takes each document once, and
once more with probability 0.4.  Independent draws would miss the target by
chance.  Instead, documents are rounded in pairs: words move from one document
to the other, in a random direction, until one of the two is taken fully or
not at all.  The source's total never changes on the way, and each document
keeps its probability.

Every group of neighbouring documents leaves at most one open.  These meet in
groups again, level by level, until each source has one open document, which is
taken in part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.batches import WORD, table
from rankweave.operators.sequences import running_start
from rankweave.session import cut

#: Documents rounded together in one group.
GROUP = 4096


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``sources(source, source_size)`` with ``target``: the words to take
    from each, in proportion to its weight.

    No target exceeds ``most`` times the source's size.  What such sources
    leave goes to the others by weight, until none is above."""
    placed = running_start(sources.withColumn("one", F.lit(1)), [F.asc_nulls_last("source")], "one", "place")
    weight = F.array(*map(F.lit, weights))[(F.col("place") % len(weights)).cast("int")]
    weighted = cut(placed.select("source", "source_size", weight.alias("weight")))
    limit = F.col("source_size") * most
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * level > limit
        taken, open_weight = weighted.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        level, before = (total - taken) / open_weight if open_weight else level, level
    return weighted.select("source", "source_size", F.least(F.col("weight") * level, limit.cast("double")).alias("target"))


def round_in_pairs(parts: list[float], sizes: list[int], draws: list[float]) -> int | None:
    """Round ``parts``, each between 0 and its size, in place.  Their sum
    stays the same.  At most one remains between; its index is returned."""
    held = None
    for i, draw in enumerate(draws):
        if not 0 < parts[i] < sizes[i]:
            continue
        if held is None:
            held = i
            continue
        up = min(sizes[held] - parts[held], parts[i])
        down = min(parts[held], sizes[i] - parts[i])
        gains, loses, moved = (held, i, up) if draw * (up + down) < down else (i, held, down)
        filled, emptied = moved == sizes[gains] - parts[gains], moved == parts[loses]
        parts[gains] = sizes[gains] if filled else parts[gains] + moved
        parts[loses] = 0 if emptied else parts[loses] - moved
        held = None if filled and emptied else loses if filled else gains
    return held


def rounded(docs: DataFrame, seed: int) -> DataFrame:
    """``docs(source, place, size, part)`` with all parts rounded, except at
    most one for each source.  ``place`` numbers all rows."""

    def round_group(level: int):
        def run(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("place")
            parts, sizes = rows["part"].to_pylist(), rows["size"].to_pylist()
            first = rows["place"][0].as_py()
            held = round_in_pairs(parts, sizes, np.random.default_rng([seed, level, first]).random(len(parts)).tolist())
            is_open = np.zeros(len(parts), bool)
            if held is not None:
                is_open[held] = True
            names = rows.schema.names
            return rows.set_column(names.index("part"), "part", pa.array(parts, pa.float64())).set_column(
                names.index("is_open"), "is_open", pa.array(is_open)
            )

        return run

    rest, done, level = docs.withColumn("chunk", F.col("place")).withColumn("is_open", F.lit(True)), [], 0
    last = docs.agg(F.max("place")).first()[0] or 0
    while level == 0 or last > 0:
        last, chunk = last // GROUP, F.floor(F.col("chunk") / GROUP)
        grouped = rest.withColumn("chunk", chunk).groupBy("source", "chunk")
        stepped = cut(grouped.applyInArrow(round_group(level), rest.withColumn("chunk", chunk).schema))
        done.append(stepped.where("NOT is_open"))
        rest, level = stepped.where("is_open"), level + 1
    for part in done:
        rest = rest.union(part)
    return rest.drop("chunk", "is_open")


def mixed(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 1,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """How many words of each document the mixture takes: ``doc_id, source,
    size, source_size, target, taken``.

    The mixture has as many words as ``docs``.  Sources in order of their
    names, null last, have the ``weights`` in turn.  ``taken`` is a multiple of
    ``size``, and up to ``most`` times as much.  Only one document of each
    source is taken in part, so that sources meet their ``target`` to the word.

    A null or blank text has no words, and nothing is taken from it.  Repeated
    rows count as documents of their own.  The same rows and ``seed`` give the
    same mixture, however they are partitioned."""
    size = F.regexp_count(F.coalesce(F.col(text_column).cast("string"), F.lit("")), F.lit(WORD)).cast("bigint")
    # stored, since putting rows in order looks at them twice
    sized = cut(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"), size.alias("size"), F.lit(1).alias("one")
    ))
    placed = running_start(sized, ["source", "doc_id", "size"], "one", "place").drop("one")
    sources = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    expected = placed.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        *placed.columns, "source_size", "target", F.floor(each).alias("copies"),
        ((each - F.floor(each)) * F.col("size")).alias("part"),
    )
    return rounded(expected, seed).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.round("part").cast("bigint")).alias("taken"),
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed with source weights 1, 2 and 3 in turn."""
    return mixed(table(spark, folder, "documents")).drop("source")
