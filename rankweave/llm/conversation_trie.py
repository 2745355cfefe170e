"""Prefix tree of conversations: which of them begin with the same turns, and
how many words are saved by storing shared turns once.

The tree is found by blocks of turns.  First, conversations are grouped by the
digests of successive blocks.  Where everyone in a group goes on with the same
block, all its turns have the same members, and the block stays whole.  Only
where siblings diverge, the block is cut at its turn boundaries.  Either way a
conversation becomes a few *runs* of turns, and a run is a path in the tree
with the same members throughout.

Sums over subtrees need no walk through the tree.  Every run belongs to its
smallest member.  What lies below a run is what its members own further down
their own conversations, so one running sum for each conversation and one
aggregation by run give them all.

The turns themselves are read once and replaced by digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankweave.llm.batches import WORD, map_batches, type_of
from rankweave.operators.groups import join_groups
from rankweave.session import cut

#: Turns in a block.
BLOCK = 4
#: Ids of ended conversations are joined to texts of this many at most.
IDS_IN_TEXT = 10_000


def digest(*parts: bytes) -> bytes:
    return hashlib.sha256(b"".join(parts)).digest()


def turn_blocks(turns: DataFrame) -> DataFrame:
    """``conv, depth, before, after, digests, words, ends``: the turns of
    every conversation in blocks.  ``before`` and ``after`` stand for all turns
    up to the block and including it.

    A task reads its conversations turn by turn and holds one block."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, depth, before, digests, words = None, 0, b"", [], []
        for batch in batches:
            done = []
            for c, d, w in zip(*(batch.column(name).to_pylist() for name in ("conv", "digest", "words"))):
                if digests and (c != conv or len(digests) == BLOCK):
                    after = digest(before, *digests)
                    done.append((conv, depth, before, after, b"".join(digests), words, c != conv))
                    depth, before, digests, words = depth + BLOCK, after, [], []
                if c != conv:
                    conv, depth, before = c, 0, b""
                digests.append(d)
                words.append(w)
            if done:
                yield tuple(zip(*done))
        if digests:
            yield tuple([x] for x in (conv, depth, before, digest(before, *digests), b"".join(digests), words, True))

    ordered = turns.repartition("conv").sortWithinPartitions("conv", "turn", "digest")
    return map_batches(
        ordered,
        f"conv {type_of(turns, 'conv')}, depth bigint, before binary, after binary, digests binary, "
        "words array<bigint>, ends boolean",
        blocks,
    )


def turn_runs(blocks: DataFrame) -> DataFrame:
    """``conv, depth, key, words, ends``: whole blocks where all that share
    the turns before go on alike, and single turns elsewhere."""
    forks = cut(blocks.groupBy("before").agg(
        (F.min("after") != F.max("after")).alias("fork"), F.count(F.lit(1)).alias("followers")
    ))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["fork"]:
                    turns = len(row["words"])
                    for i, words in enumerate(row["words"]):
                        key = digest(row["before"], row["digests"][: 32 * (i + 1)])
                        done.append((row["conv"], row["depth"] + i, key, [words], row["ends"] and i == turns - 1))
                else:
                    done.append((row["conv"], row["depth"], row["after"], row["words"], row["ends"]))
            if done:
                yield tuple(zip(*done))

    return map_batches(
        join_groups(blocks, forks, "before", "followers").drop("followers"),
        f"conv {type_of(blocks, 'conv')}, depth bigint, key binary, words array<bigint>, ends boolean",
        runs,
    )


def with_owned_below(runs: DataFrame) -> DataFrame:
    """Each member's runs with what the member owns further down:
    ``leaves_below``, ``saved_below``, ``leads`` (1 if it owns the next run)
    and, at its own runs, the owner of the run before as ``parent``.

    A task reads its conversations from their last run to the first and holds
    one run."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, leaves, saved, leads = None, 0, 0, 0
        for batch in batches:
            done = []
            for row in batch.select(["conv", "key", "owner", "leaf", "saved"]).to_pylist():
                if held and held["conv"] == row["conv"]:
                    mine = held["owner"] == held["conv"]
                    done.append((held["key"], leaves, saved, leads, row["owner"] if mine else None))
                    if mine:
                        leaves, saved = leaves + held["leaf"], saved + held["saved"]
                    leads = int(mine)
                else:
                    if held:
                        done.append((held["key"], leaves, saved, leads, None))
                    leaves, saved, leads = 0, 0, 0
                held = row
            if done:
                yield tuple(zip(*done))
        if held:
            yield tuple([x] for x in (held["key"], leaves, saved, leads, None))

    ordered = runs.repartition("conv").sortWithinPartitions("conv", F.desc("depth"))
    return map_batches(
        ordered,
        f"key binary, leaves_below bigint, saved_below bigint, leads bigint, parent {type_of(runs, 'conv')}",
        sums,
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256`` of ``ends(key, conv)``: the SHA-256 of the ids in
    ascending order, joined by commas.

    A hot run's ids are sorted and joined by many tasks.  Only the texts they
    make pass through one task, as a stream, since this hash can't be split."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys, convs = (batch.column(name).to_pylist() for name in ("key", "conv"))
            starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            cuts = [i for a, b in zip(starts, [*starts[1:], len(keys)]) for i in range(a, b, IDS_IN_TEXT)]
            if cuts:
                yield [keys[i] for i in cuts], [convs[i] for i in cuts], [
                    ",".join(map(str, convs[a : min(b, a + IDS_IN_TEXT)])) for a, b in zip(cuts, [*cuts[1:], len(keys)])
                ]

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for k, text in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if k == key:
                    state.update(b",")
                else:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = k, hashlib.sha256()
                state.update(text.encode())
            if done:
                yield tuple(zip(*done))
        if key is not None:
            yield [key], [state.hexdigest()]

    joined = map_batches(
        ends.repartitionByRange("key", "conv").sortWithinPartitions("key", "conv"),
        f"key binary, conv {type_of(ends, 'conv')}, ids string",
        texts,
    )
    return map_batches(
        joined.repartition("key").sortWithinPartitions("key", "conv"), "key binary, ends_sha256 string", hashes
    )


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None,
    id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``:
    ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``.

    ``depth`` counts its turns; 0 is the root, which all share.  ``conv_id`` is
    the smallest conversation that begins so, and names the node together with
    ``depth``.  ``saved_tokens`` counts the words that need not be stored again
    from this turn on.  ``ends_sha256`` identifies the conversations that end
    here.

    Turns are ordered by ``turn``, null first.  Rows with the same number are
    turns of their own, in a fixed order.  A null role or text is an empty one.
    ``conversations`` may name further ids that have no turns.  Rows without an
    id belong to no conversation and are left out.  Empty tables give no rows."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    named = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv"), F.col(turn_column).alias("turn"),
        F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    blocks = cut(turn_blocks(named))
    ids = blocks.where("depth = 0").select("conv", "ends")
    if conversations is not None:
        more = conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("conv"), F.lit(None).alias("ends"))
        ids = ids.union(more)
    roots = ids.groupBy("conv").agg(F.count("ends").alias("blocks")).select(
        "conv", F.lit(-1).cast("bigint").alias("depth"), F.lit(b"").alias("key"),
        F.array(F.lit(0).cast("bigint")).alias("words"), (F.col("blocks") == 0).alias("ends"),
    )
    runs = cut(turn_runs(blocks).union(roots))
    members = cut(runs.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv").alias("owner"), F.bool_and("ends").cast("bigint").alias("leaf")
    ))
    owned = join_groups(runs, members, "key", "n").withColumn(
        "saved", (F.col("n") - 1) * F.aggregate("words", F.lit(0).cast("bigint"), lambda a, w: a + w)
    )
    below = with_owned_below(owned).groupBy("key").agg(
        F.sum("leaves_below").alias("leaves_below"), F.sum("saved_below").alias("saved_below"),
        F.sum("leads").alias("children"), F.max("parent").alias("parent"),
    )
    paths = owned.where("conv = owner").join(below, "key").join(
        end_digests(runs.where("ends").select("key", "conv")), "key", "left"
    )
    last = F.col("offset") == F.size("words") - 1
    rest = F.aggregate(F.expr("slice(words, offset + 1, size(words))"), F.lit(0).cast("bigint"), lambda a, w: a + w)
    return paths.select("*", F.posexplode("words").alias("offset", "_")).select(
        F.col("owner").alias("conv_id"),
        (F.col("depth") + F.col("offset") + 1).alias("depth"),
        F.when(F.col("offset") == 0, F.col("parent")).otherwise(F.col("owner")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(last, F.col("children")).otherwise(1).alias("n_children"),
        (F.col("leaves_below") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_below") + (F.col("n") - 1) * rest).alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ends_sha256")), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
