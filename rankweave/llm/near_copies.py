"""Documents whose SimHash fingerprints differ in a few bits only.

A fingerprint has the bits that most of a text's word shingles have in their
hashes.  Near fingerprints are found in the middle: each one emits all
variants within half the allowed distance, and two fingerprints that share a
variant are neighbours.  When the distance is odd, one differing bit is left
over.  It lies in some block of the fingerprint, so each block is set aside
in turn, and the variants of the rest must meet.

A family of near copies shares one variant many times.  Its members are
linked one to the next and not in all pairs, because all of those with the
same block set aside are near each other.  No link between different texts is
lost that way, and the links of a group stay as many as its members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.batches import map_batches, table, text_bytes, type_of
from rankweave.llm.components import components
from rankweave.session import cut

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
REST_BITS = 64 - BLOCK_BITS
REST = np.uint64((1 << REST_BITS) - 1)
#: Shingles hashed at a time, which bounds the memory for a very long text.
SHINGLES = 1 << 16


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """SimHash of the ``words``-word shingles of ``text`` (repeats count); 0
    without words.  ASCII letters are compared in lower case."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    words = min(words, len(found))
    starts, ends = starts[: len(found) - words + 1], ends[words - 1 :]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), SHINGLES):
        part = zip(starts[at : at + SHINGLES].tolist(), ends[at : at + SHINGLES].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in part]), np.uint8)
        bits = np.unpackbits(hashes.reshape(-1, 8), axis=1)
        for k in range(0, len(bits), 255):  # sums of 255 bits fit in a byte
            counts += np.add.reduce(bits[k : k + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, words: int, seed: int) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed 64-bit number)."""

    def hashed(batches):
        for b in batches:
            bits = [fingerprint(t, words, seed) for t in text_bytes(b.column(1))]
            yield b.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))

    rows = docs.select(id_column, F.col(text_column).cast("string"))
    return map_batches(rows, f"doc_id {type_of(docs, id_column)}, bits bigint", hashed)


def flips(bits: int, most: int) -> np.ndarray:
    """All masks of ``bits`` bits with at most ``most`` bits set."""
    masks = [sum(1 << i for i in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]
    return np.array(masks, np.uint64)


NEXT = flips(BLOCK_BITS, 1)[1:].tolist()
WITHIN = {distance: flips(BLOCK_BITS, distance)[1:].tolist() for distance in (1, 3)}


def turned_to(bits: np.ndarray, block: int) -> np.ndarray:
    """The fingerprints with one of their blocks turned to the top."""
    turn = np.uint64(block * BLOCK_BITS)
    return (bits >> turn) | (bits << (np.uint64(64) - turn)) if block else bits


def variants(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Variants within half of ``distance`` and, beside each, the block set
    aside (0 for an even distance)."""
    half = distance // 2
    if distance % 2 == 0:
        keys = bits[:, None] ^ flips(64, half)[None, :]
        return keys.ravel(), np.zeros(keys.size, np.uint64)
    keys, aside = [], []
    for block in range(BLOCKS):
        turned = turned_to(bits, block)
        rest = turned & REST
        near = rest[:, None] ^ flips(REST_BITS, half)[None, :]
        keys.append((near | np.uint64(block << REST_BITS)).ravel())
        aside.append(np.repeat(turned >> np.uint64(REST_BITS), near.shape[1]))
    return np.concatenate(keys), np.concatenate(aside)


def meeting_links(blocks: list[int], bits: list[int], whole: list[bool], distance: int) -> list[tuple[int, int]]:
    """Links among fingerprints that share one variant; ``blocks`` are the
    bits set aside, and ``whole`` tells whether the variant is the rest of
    the fingerprint unchanged.

    Outside the block they differ in at most ``distance - 1`` bits, so those
    whose blocks are equal or one bit apart are near.  Any other near pair
    meets that way with another block set aside, except when all differing
    bits lie in one block.  Then the rest is equal, and blocks up to
    ``distance`` bits apart are looked up."""
    first: dict[int, int] = {}
    links = []
    for block, value in zip(blocks, bits):
        if block in first:
            links.append((first[block], value))
        else:
            first[block] = value
    if distance % 2 == 0 or len(first) == 1:
        return links
    same_rest = {block: value for block, value, equal in zip(blocks, bits, whole) if equal}
    for known, masks in ((first, NEXT), (same_rest, WITHIN[distance] if len(same_rest) > 1 else ())):
        for block, value in known.items():
            for mask in masks:
                other = known.get(block ^ mask)
                if other is not None and other < value:
                    links.append((other, value))
    return links


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints in ``nodes(bits)`` within
    ``distance`` of each other."""
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3 bits")

    def emit(batches):
        for b in batches:
            bits = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(bits), 2000):
                part = bits[at : at + 2000]
                keys, aside = variants(part, distance)
                own = np.tile(np.repeat(part, len(keys) // len(part) // (BLOCKS if distance % 2 else 1)),
                              BLOCKS if distance % 2 else 1)
                yield pa.array(keys.view(np.int64)), pa.array(own.view(np.int64))

    def meet(batches):
        held_keys = held_bits = np.zeros(0, np.int64)
        for b in batches:
            keys = np.concatenate((held_keys, b.column(0).to_numpy()))
            bits = np.concatenate((held_bits, b.column(1).to_numpy()))
            # the last key may go on in the next batch
            cut_at = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held_keys, held_bits = keys[cut_at:], bits[cut_at:]
            yield links_of(keys[:cut_at], bits[:cut_at])
        yield links_of(held_keys, held_bits)

    def links_of(keys, bits):
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(keys)))
        links: list[tuple[int, int]] = []
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            values = bits[start : start + size]
            if distance % 2:
                variant = int(keys[start])
                turned = turned_to(values.view(np.uint64), variant >> REST_BITS)
                blocks = (turned >> np.uint64(REST_BITS)).tolist()
                whole = ((turned & REST) == (np.uint64(variant) & REST)).tolist()
            else:
                blocks, whole = [0] * size, [False] * size
            links += meeting_links(blocks, values.tolist(), whole, distance)
        return [a for a, _ in links], [b for _, b in links]

    met = map_batches(nodes.select("bits"), "variant bigint, bits bigint", emit)
    dealt = met.repartition("variant").sortWithinPartitions("variant", "bits")
    return map_batches(dealt, "a bigint, b bigint", meet).distinct()


def near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    words: int = 3, distance: int = 3, seed: int = 42,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Fingerprints within ``distance`` bits are linked, and ``component_id`` is
    the smallest id that links lead to, the document's own included.  Texts
    without words (null texts too) have fingerprint zero and are linked like
    any other.  Null ids are never a component's id unless it has no other.
    Rows that repeat an id are one document with several texts, each in its
    own component."""
    prints = cut(fingerprints(docs, id_column, text_column, words, seed))
    nodes = cut(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = cut(components(near_links(nodes, distance)))
    placed = nodes.join(roots, nodes.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    named = placed.join(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return prints.join(named.select("bits", "component_id"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(table(spark, folder, "documents"))
