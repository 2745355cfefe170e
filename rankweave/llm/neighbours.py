"""Nearest neighbours of vectors by inner product, with shifted space-filling
curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve,
which keeps most near points near each other.  Several curves, each with a
projection and a shift of its own, make up for neighbours that one of them
tears apart.  Spark range-partitions the vectors along each curve, every query
looks through the windows of keys around it, and the findings are merged.

Vectors without near ones, as in noise of many dimensions, have neighbours
that no curve keeps together.  So the windows of the first curve also carry
their centre and radius.  A query goes on to each window that could still hold
something better than what it has found, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.llm.batches import map_batches, table, type_of
from rankweave.session import cut, shuffle_partitions

AXES = 6
BITS = 9
WINDOW = 1024


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of whole numbers below ``2 ** bits``)
    on the Hilbert curve, after Skilling's transposition."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(axes)):
            high = (axes[i] >> level) & 1
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = (axes[0] ^ np.where(high, low, 0)) ^ swap
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> level) & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys along one curve, which has its own projection and shift."""
    rng = np.random.default_rng(curve)
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(AXES, vectors.shape[1]))))[0]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cells = ((units @ axes + 1) / 2 + rng.uniform(0, 0.5, axes.shape[1])) / 1.5 * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def best(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """``query_id, vec_id, score`` of the ``k`` best vectors for each query
    that score at least ``least``, ties to the smaller id."""
    found = []
    rough = queries @ vectors.T
    for row, (query_id, query, scores) in enumerate(zip(query_ids.tolist(), queries, rough)):
        scores[ids == query_id] = -np.inf
        limit = least[row]
        if len(scores) > k:
            limit = max(limit, np.partition(scores, -k)[-k])
        near = np.flatnonzero((scores >= limit - 1e-9 * (1 + abs(limit)) if np.isfinite(limit) else scores > -np.inf))
        if len(near):
            exact = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            found += [(query_id, i, s) for i, s in zip(ids[near][order].tolist(), exact[order].tolist())]
    return found


def columns(found: list[tuple]) -> tuple[list, ...]:
    return tuple([f[i] for f in found] for i in range(3))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def nearest(
    embeddings: DataFrame, is_query: str, k: int = 20, curves: int = 4,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors of each
    query, a row for which ``is_query`` holds.

    The score is the inner product in double precision.  Rows without an id,
    and vectors that are null, zero or hold a null or non-finite component,
    take no part; vectors of different length are not compared.  Rows that
    share an id are not neighbours of each other.  Such a vector is
    found once for each different score."""
    id_type = type_of(embeddings, id_column)
    rows = embeddings.select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("query"),
    ).where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
        " AND exists(vector, x -> x <> 0)"
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1).to_pylist()], np.int64)
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                vectors = same.column(1).flatten().to_numpy().reshape(-1, size)
                packed = [v.tobytes() for v in vectors]
                for curve in range(curves):
                    n = len(packed)
                    yield [size] * n, [curve] * n, curve_keys(vectors, curve), same.column(0), same.column(2), packed

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Runs of up to WINDOW rows of one curve."""
        held: list = []
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(6))):
                if held and (len(held) == WINDOW or held[0][:2] != row[:2]):
                    yield held
                    held = []
                held.append(row)
        if held:
            yield held

    def unpacked(window: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = np.frombuffer(b"".join(r[5] for r in window)).reshape(-1, window[0][0])
        return np.array([r[3] for r in window]), np.array([r[4] for r in window]), vectors

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each query against its own window and the two beside it.  Windows of
        the first curve are handed on whole."""
        before = here = None
        for after in and_none(windows(batches)):
            if here is not None:
                ids, asks, vectors = here[1]
                near = [w[1] for w in (before, here, after) if w is not None and w[0] == here[0]]
                found = columns(best(
                    ids[asks], vectors[asks], np.concatenate([n[0] for n in near]),
                    np.concatenate([n[2] for n in near]), np.full(int(asks.sum()), -np.inf), k,
                ))
                yield *found, *[[None] * len(found[0])] * 5
                if here[0][1] == 0:
                    yield [None], [None], [None], *packed(here[0][0], ids, vectors)
            before, here = here, after

    def and_none(found: Iterator[list]) -> Iterator[tuple | None]:
        for window in found:
            yield window[0][:2], unpacked(window)
        yield None

    def packed(size: int, ids: np.ndarray, vectors: np.ndarray) -> tuple:
        centre = vectors.mean(axis=0)
        radius = float(np.sqrt(((vectors - centre) ** 2).sum(axis=1).max()))
        return [size], [ids.tolist()], [vectors.tobytes()], [centre.tobytes()], [radius]

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW):
                part = batch.slice(at, WINDOW)
                sizes = part.column(0).to_numpy()
                for size in np.unique(sizes).tolist():
                    same = part.filter(pa.array(sizes == size))
                    yield [size], [same.column(1).to_pylist()], [same.column(2).flatten().to_numpy().tobytes()], [same.column(3).to_pylist()]

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for size, asked, queries, least, ids, vectors, centre, radius in zip(*(c.to_pylist() for c in batch.columns)):
                asked, least, ids = np.array(asked), np.array(least), np.array(ids)
                queries, vectors = (np.frombuffer(x).reshape(-1, size) for x in (queries, vectors))
                most = queries @ np.frombuffer(centre) + np.linalg.norm(queries, axis=1) * radius
                open_ = most * (1 + 1e-9 * np.sign(most)) + 1e-12 >= least
                yield columns(best(asked[open_], queries[open_], ids, vectors, least[open_], k))

    order = ["size", "curve", "key"]
    placed = (
        map_batches(rows.select("id", "vector", "query"),
                    f"size int, curve int, key bigint, id {id_type}, query boolean, vector binary", place)
        .repartitionByRange(shuffle_partitions(embeddings.sparkSession), *order)
        .sortWithinPartitions(*order)
    )
    pairs = f"query_id {id_type}, vec_id {id_type}, score double"
    block = f"block_size int, ids array<{id_type}>, vectors binary, centre binary, radius double"
    # one pass over the curves: what it finds, and the packed vectors, are all that is stored
    passed = cut(map_batches(placed, f"{pairs}, {block}", look_around))
    blocks = passed.where("block_size IS NOT NULL").select("block_size", "ids", "vectors", "centre", "radius")
    found = cut(passed.where("block_size IS NULL").select("query_id", "vec_id", "score").distinct())
    limits = ranked(found, k).groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(float("-inf")).alias("least")
    )
    parts = shuffle_partitions(embeddings.sparkSession)
    queries = rows.where("query").join(limits, F.col("id") == F.col("query_id"), "left").select(
        F.size("vector").alias("size"), "id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least")
    ).repartition(max(1, limits.count() // WINDOW))
    asked = map_batches(queries, f"size int, asked array<{id_type}>, queries binary, least array<double>", pack_queries)
    # both sides are packed: a row stands for up to a thousand vectors, and
    # packed queries visit every part of the packed windows.  The copies of the
    # queries are many times what their table's size suggests, so they are never
    # broadcast
    met = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge").join(
        blocks.withColumn("block_part", F.pmod(F.hash("centre"), F.lit(parts))),
        (F.col("size") == F.col("block_size")) & (F.col("part") == F.col("block_part")),
    )
    further = map_batches(met.select(*asked.columns, *blocks.columns[1:]), pairs, go_on)
    return ranked(found.union(further).distinct(), k).select("query_id", "rank", "vec_id", "score")


def ranked(found: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(table(spark, folder, "embeddings"), "vec_id % 20 = 0")
