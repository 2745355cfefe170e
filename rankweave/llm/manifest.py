"""A manifest that proves what a dataset holds: a tree of hashes over all rows.

Each row is a leaf.  Up to 16 neighbouring nodes have one parent, the hash of
their digests.  Every group of rows has a tree of its own, and the roots of all
groups form another tree, up to one root for the dataset.

To check a row, its parents are hashed again with the row's present digest.
Nothing before the row's place needs hashing: parents keep a copy of the hash
state before each child, and the check resumes the one at its slot with the new
digest and the siblings to the right.

Trees are built and checked in subtrees of three levels (up to 4,096 nodes),
so that a task holds one subtree and the siblings on its way to the root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankweave.llm.batches import type_of
from rankweave.operators.sequences import running_start
from rankweave.session import cut

#: Children of a node.
CHILDREN = 16
#: Levels handled by one task at a time.
LEVELS = 3

#: The subtree that a node belongs to.
SUBTREE = f"place div {CHILDREN**LEVELS}"

NODE = "tree bigint, place bigint, levels int, digest string"


def leaf_digest(*columns: str | Column) -> Column:
    """The hash of a row's values.  Each counts with its length in UTF-8
    bytes, so that no two rows look alike; null is a sign of its own."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def levels_of(nodes: Column) -> Column:
    """The levels above ``nodes`` leaves."""
    return sum((nodes > CHILDREN**k).cast("int") for k in range(1, 16)) + (nodes > 1).cast("int")


def parents(children: list[bytes]) -> tuple[list[bytes], list[tuple]]:
    """The nodes one level up.  For each child: its parent's hash state before
    it, the siblings to its right, and all its siblings."""
    above, ways = [], []
    for at in range(0, len(children), CHILDREN):
        run, state = children[at : at + CHILDREN], hashlib.sha256()
        for slot, child in enumerate(run):
            right = b"".join(run[slot + 1 :])
            ways.append((state.copy(), right, b"".join(run[:slot]) + right))
            state.update(child)
        above.append(state.hexdigest().encode())
    return above, ways


def folded(child: bytes, ways: list[tuple]) -> bytes:
    """The root that follows from ``child`` along its way up."""
    for state, right, _ in ways:
        state = state.copy()
        state.update(child + right)
        child = state.hexdigest().encode()
    return child


def subtree(rows: pa.Table) -> tuple[pa.Table, list[bytes], list[list[tuple]]]:
    """The sorted rows of one subtree, its top, and the way up from each row
    to the top."""
    rows = rows.sort_by("place")
    nodes = [d.encode() for d in rows["digest"].to_pylist()]
    ways: list[list[tuple]] = [[] for _ in nodes]
    for level in range(min(LEVELS, max(0, rows["levels"][0].as_py()))):
        nodes, steps = parents(nodes)
        for i, way in enumerate(ways):
            way.append(steps[i // CHILDREN**level])
    return rows, nodes, ways


def grown(leaves: DataFrame) -> list[DataFrame]:
    """``leaves(tree, place, levels, digest)`` and the tops of their subtrees,
    and so on up to one row for each tree."""

    def top(rows: pa.Table) -> pa.Table:
        rows, nodes, _ = subtree(rows)
        return pa.table({
            "tree": rows["tree"][:1], "place": [rows["place"][0].as_py() // CHILDREN**LEVELS],
            "levels": pa.array([max(0, rows["levels"][0].as_py() - LEVELS)], pa.int32()), "digest": [nodes[0].decode()],
        })

    tiers = [leaves]
    for _ in range(0, leaves.agg(F.max("levels")).first()[0] or 0, LEVELS):
        nodes = tiers[-1].select("tree", "place", "levels", "digest")
        tiers.append(cut(nodes.groupBy("tree", F.expr(SUBTREE)).applyInArrow(top, NODE)))
    return tiers


WAY = "tree bigint, place bigint, subroot string, lefts array<string>, rights array<string>"


def way_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """For each of ``nodes`` the siblings on its way to the root: those up to
    the top of its subtree, then those of ``above`` for that top."""

    def run(rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, nodes, ways = subtree(rows)
        top = tops.to_pylist()[0]
        lefts = [[w[2][: len(w[2]) - len(w[1])].decode() for w in way] + top["lefts"] for way in ways]
        rights = [[w[1].decode() for w in way] + top["rights"] for way in ways]
        return pa.table({
            "tree": rows["tree"], "place": rows["place"], "subroot": pa.array([top["subroot"]] * len(ways), pa.string()),
            "lefts": pa.array(lefts, pa.list_(pa.string())), "rights": pa.array(rights, pa.list_(pa.string())),
        })

    grouped = nodes.select("tree", "place", "levels", "digest").groupBy("tree", F.expr(SUBTREE))
    return cut(grouped.cogroup(above.groupBy("tree", "place")).applyInArrow(run, WAY))


def manifest(
    rows: DataFrame, leaf: str = "leaf", claimed: str = "claimed", id_column: str = "doc_id", group_column: str = "source"
) -> DataFrame:
    """The place of every row in the hash tree, and whether it still fits:
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``leaf`` is the digest that the tree is built from (:func:`leaf_digest`)
    and ``claimed`` the one to check.  ``subroot`` covers the row's group, and
    ``root`` all groups.  ``proof_sha256`` is the hash of all siblings on the
    way to the root.  ``folded_root`` follows from ``claimed`` and these
    siblings; the row is ``verified`` if it equals ``root``.

    Rows are ordered by id within their group, and groups by name, null first.
    Rows that repeat an id are leaves of their own, ordered by digest.  An
    empty table has no rows and no root."""
    # stored, since putting rows in order looks at them twice
    given = cut(rows.select(
        F.col(id_column).alias("doc_id"), F.col(group_column).alias("part_of"), F.col(leaf).alias("digest"),
        F.col(claimed).alias("claimed"), F.lit(1).alias("one"),
    ))
    placed = running_start(given, ["part_of", "doc_id", "digest", "claimed"], "one", "at")
    groups = placed.groupBy(F.col("part_of").alias("group")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"), F.lit(1).alias("one")
    )
    groups = cut(running_start(groups, ["group"], "one", "tree"))
    leaves = cut(placed.join(groups.drop("one"), F.col("part_of").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), levels_of(F.col("rows")).alias("levels"),
        "digest", "doc_id", "claimed",
    ))
    tiers = grown(leaves)
    subroots = tiers[-1].select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"),
        levels_of(F.lit(groups.count())).alias("levels"), "digest",
    )
    upper = grown(subroots)
    first = upper[-1].first()
    root = first["digest"] if first else ""
    nothing = F.array().cast("array<string>")
    way = upper[-1].select("tree", "place", F.lit("").alias("subroot"), nothing.alias("lefts"), nothing.alias("rights"))
    for nodes in reversed(upper[:-1]):
        way = way_down(nodes, way)
    way = way.withColumnRenamed("place", "of").join(subroots, F.col("of") == F.col("place")).select(
        F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "lefts", "rights"
    )
    for nodes in reversed(tiers[1:-1]):
        way = way_down(nodes, way)

    def check(rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, _, ways = subtree(rows)
        top = tops.to_pylist()[0]
        upper = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(top["lefts"], top["rights"])]
        shared = "".join(left + right for left, right in zip(top["lefts"], top["rights"])).encode()
        beyond = [(state, right, b"") for state, right in upper]
        roots = [folded((c or "").encode(), way + beyond).decode() for c, way in zip(rows["claimed"].to_pylist(), ways)]
        return pa.table({
            "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": pa.array([top["subroot"]] * len(ways), pa.string()),
            "root": pa.array([root] * len(ways), pa.string()),
            "proof_sha256": [hashlib.sha256(b"".join(w[2] for w in way) + shared).hexdigest() for way in ways],
            "folded_root": pa.array(roots, pa.string()), "verified": pa.array([r == root for r in roots], pa.bool_()),
        })

    return leaves.groupBy("tree", F.expr(SUBTREE)).cogroup(way.groupBy("tree", "place")).applyInArrow(
        check,
        f"doc_id {type_of(rows, id_column)}, leaf string, subroot string, root string, proof_sha256 string, "
        "folded_root string, verified boolean",
    )
