"""Passages that occur more than once, removed word by word.

A passage counts as repeated from a given number of words on.  Every such
window holds at least one whole block of about half its length, if a document
is cut into blocks without overlap.  So the blocks of all documents form the
index, and each document probes it with every rolling window of a block's
length.  A hit anchors a candidate.  It is extended in both directions by the
full windows that contain the anchor; those found anywhere else in the corpus
are kept, and where they overlap they join to the longest exact repeats.

Documents are read in batches of bounded size.  A batch sends each hash once,
however often it holds a passage, and packs the hashes for one lookup task
into one row.  The lookup returns the known ones to the batch.  The texts are
stored once, bucketed by batch, and never shuffled.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.batches import table, text_bytes, type_of
from rankweave.session import cut, scratch_folder, shuffle_partitions

#: Rows of a batch as a power of two, and the bytes of text it may hold.  Only a
#: single longer text makes a larger batch.
BATCH_BITS, BATCH_BYTES = 12, 64 << 20
#: Hashes that one lookup task holds.
LOOKUP = 4_000_000
SPACED_WORD = re.compile(rb"\S+\s*")


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each ``width`` consecutive word hashes.  Windows grow by
    joining two that overlap, so the work follows the logarithm of width."""
    size, rolled = 1, words
    while size < width:
        step = min(size, width - size)
        joined = rolled[:-step] * np.uint64(0x9E3779B97F4A7C15)
        joined += rolled[step:] ^ np.uint64(size)
        rolled = joined
        rolled ^= rolled >> np.uint64(32)
        rolled *= np.uint64(0xD6E8FEB86659FD93)
        rolled ^= rolled >> np.uint64(29)
        size += step
    return rolled


class Batch:
    """The words of several documents as hashes, one after the other.  There
    are far fewer than 2**31, so places take four bytes."""

    def __init__(self, texts: list[bytes]) -> None:
        digest = xxhash.xxh3_64_digest
        found, sizes = [], []
        for text in texts:
            words = text.split()
            sizes.append(len(words))
            found.append(b"".join(map(digest, words)))
        self.sizes = np.array(sizes, np.int64)
        self.words = np.frombuffer(b"".join(found), np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(self.words), dtype=np.int32)
        self.place -= np.repeat(self.starts.astype(np.int32), self.sizes)
        self.room = np.repeat(self.sizes.astype(np.int32), self.sizes)
        self.room -= self.place

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the windows that lie in one document, and their hashes,
        whose two lowest bits are left free for marks."""
        if len(self.words) < width:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.room >= width)
        hashes = rolling_hashes(self.words, width)[at]
        hashes &= ~np.uint64(3)
        return at, hashes


def task_of(hashes: np.ndarray, tasks: int) -> np.ndarray:
    return ((hashes * np.uint64(0xA0761D6478BD642F)) >> np.uint64(33)) % np.uint64(tasks)


def lookup_keys(hashes: np.ndarray, tasks: int, short: bool) -> np.ndarray:
    """What a lookup answers with.  Short keys are the task and 30 bits of
    the hash: enough for anchors, whose windows are looked up again."""
    if short:
        return (task_of(hashes, tasks) << np.uint64(30)) | (hashes >> np.uint64(34))
    return hashes >> np.uint64(2)


def packed(hashes: np.ndarray, marked: np.ndarray, tasks: int, short: bool) -> Iterator[tuple[int, bytes]]:
    """The distinct hashes for each lookup task, as entries whose two lowest
    bits tell whether the hash is marked and whether it occurs repeatedly."""
    if not len(hashes):
        return
    # marks are sorted along with the hashes, in place, which spares an index
    hashes = hashes | marked.astype(np.uint64)
    hashes.sort()
    first = np.flatnonzero(np.concatenate(([True], (hashes[1:] ^ hashes[:-1]) > 3)))
    flags = np.bitwise_or.reduceat(hashes, first) & np.uint64(1)
    flags |= (np.diff(np.append(first, len(hashes))) > 1).astype(np.uint64) << np.uint64(1)
    hashes = hashes[first] & ~np.uint64(3)
    del first
    task = task_of(hashes, tasks).astype(np.uint32)
    entries = (hashes >> np.uint64(34) << np.uint64(2) | flags).astype(np.uint32) if short else hashes | flags
    del hashes, flags
    order = np.argsort(task, kind="stable")
    entries = entries[order]
    bounds = np.searchsorted(task[order], np.arange(tasks + 1))
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        yield k, entries[bounds[k] : bounds[k + 1]].tobytes()


def known_elsewhere(sent: DataFrame, short: bool) -> DataFrame:
    """``batch, known``: for each batch of ``sent(task, batch, entries)`` the
    keys that occur at least twice and are marked at least once."""

    def look_up(rows: pa.Table) -> pa.Table:
        kind = np.uint32 if short else np.uint64
        parts = [np.frombuffer(x, kind) for x in rows.column("entries").to_pylist()]
        entries = np.sort(np.concatenate(parts))
        keys = entries >> 2
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        flags = np.bitwise_or.reduceat(entries, first) & 3
        often = (np.diff(np.append(first, len(entries))) > 1) | (flags >= 2)
        known = keys[first][often & (flags % 2 == 1)]
        task = np.uint64(rows.column("task")[0].as_py() << 30 if short else 0)
        answers = [(asked[found_in(asked, known)].astype(np.uint64) | task).tobytes() for asked in (p >> 2 for p in parts)]
        return pa.table({"batch": rows.column("batch"), "known": pa.array(answers, pa.binary())})

    return sent.groupBy("task").applyInArrow(look_up, "batch bigint, known binary").where("length(known) > 0")


def found_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def batch_of(row: str, text: str) -> Column:
    """The batch of a row.  Texts above a batch's fair share for one row go
    into batches of their size class; each class has half as many rows as the
    one below, and texts up to twice as long."""
    share = float(BATCH_BYTES >> BATCH_BITS)
    size = F.greatest(F.lit(share), F.coalesce(F.octet_length(text), F.lit(0)).cast("double"))
    kind = F.least(F.lit(BATCH_BITS), F.ceil(F.log2(size / share))).cast("int")
    return F.call_function("shiftright", F.col(row), F.lit(BATCH_BITS) - kind) * (BATCH_BITS + 1) + kind


def stored_batches(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``batch, row, doc_id, text, others`` (the remaining columns), stored
    with each batch in one file."""
    spark = docs.sparkSession
    name = f"rankweave_texts_{uuid.uuid4().hex}"
    row = F.monotonically_increasing_id()
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_column, text_column)] or [F.lit(0).alias("none")]
    text = F.col(text_column).cast("string")
    (
        docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.struct(*others).alias("others"), row.alias("row"))
        .withColumn("batch", batch_of("row", "text"))
        .write.bucketBy(4 * shuffle_partitions(spark), "batch")
        .sortBy("batch", "row")
        .option("path", scratch_folder(spark, "texts"))
        .option("compression", "zstd")
        .saveAsTable(name)
    )
    return spark.table(name)


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35, own_spacing: bool = False
) -> DataFrame:
    """``doc_id, kept_text, n_words, n_removed`` for every row, and ``others``
    with its remaining columns.

    A word is removed if it lies in ``window`` consecutive words that start
    anywhere else too, in the same document or another.  All windows are
    judged on the input.  Words are separated by ASCII white space and kept
    unchanged, joined by one space, or with the white space that follows them
    in the text if ``own_spacing`` is set.  A null text has no words.  Repeated rows
    repeat each other's passages, whatever their ids."""
    if window < 2:
        raise ValueError("a window has at least two words")
    block = (window + 1) // 2
    texts = stored_batches(docs, id_column, text_column)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(shuffle_partitions(texts.sparkSession), math.ceil(size / 6 / LOOKUP))
    entry = "task bigint, batch bigint, entries binary"

    def sent(batch: int, hashes: np.ndarray, marked: np.ndarray, short: bool) -> pa.Table:
        rows = list(packed(hashes, marked, tasks, short))
        return pa.table({
            "task": pa.array([k for k, _ in rows], pa.int64()),
            "batch": pa.array([batch] * len(rows), pa.int64()),
            "entries": pa.array([e for _, e in rows], pa.binary()),
        })

    def probe(rows: pa.Table) -> pa.Table:
        batch = Batch(column_bytes(rows, "text"))
        at, hashes = batch.windows(block)
        marked = batch.place[at] % block == 0
        del batch, at
        return sent(rows.column("batch")[0].as_py(), hashes, marked, True)

    def candidates(batch: Batch, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Full windows that contain an anchor in their first half."""
        at, hashes = batch.windows(block)
        hits = at[found_in(lookup_keys(hashes, tasks, True), known_keys(answers))]
        near = np.zeros(len(batch.words) + 1, np.int64)
        np.add.at(near, np.maximum(hits - (window - block), 0), 1)
        np.add.at(near, hits + 1, -1)
        at, hashes = batch.windows(window)
        chosen = np.cumsum(near)[at] > 0
        return at[chosen], hashes[chosen]

    def extend(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows or not answers.num_rows:
            return sent(0, np.zeros(0, np.uint64), np.zeros(0, bool), False)
        _, hashes = candidates(Batch(column_bytes(rows, "text")), answers)
        return sent(rows.column("batch")[0].as_py(), hashes, np.ones(len(hashes), bool), False)

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = column_bytes(rows, "text")
        batch = Batch(texts)
        at, hashes = batch.windows(window)
        at = at[found_in(lookup_keys(hashes, tasks, False), known_keys(answers))]
        cover = np.zeros(len(batch.words) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + window, -1)
        stays = np.cumsum(cover)[:-1] == 0
        kept, removed = [], []
        for text, start, words in zip(texts, batch.starts.tolist(), batch.sizes.tolist()):
            mask = stays[start : start + words]
            left = int(mask.sum())
            if left == words and own_spacing:
                kept.append(text)
            else:
                found = SPACED_WORD.findall(text) if own_spacing else text.split()
                kept.append((b"" if own_spacing else b" ").join(found[i] for i in np.flatnonzero(mask).tolist()))
            removed.append(words - left)
        return pa.table({
            "doc_id": rows.column("doc_id"),
            "others": rows.column("others"),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(batch.sizes),
            "n_removed": pa.array(removed, pa.int64()),
        })

    def together(texts: DataFrame, answers: DataFrame, function: Callable, schema: str) -> DataFrame:
        return texts.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(function, schema)

    alone = texts.select("batch", "text")
    anchors = known_elsewhere(alone.groupBy("batch").applyInArrow(probe, entry), True)
    repeats = cut(known_elsewhere(together(alone, anchors, extend, entry), False))
    types = f"doc_id {type_of(docs, id_column)}, others {type_of(texts, 'others')}"
    return together(texts, repeats, remove, f"{types}, kept_text string, n_words bigint, n_removed bigint")


def column_bytes(rows: pa.Table, name: str) -> list[bytes]:
    return [x for chunk in rows.column(name).chunks for x in text_bytes(chunk)]


def known_keys(answers: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(answers.column("known").to_pylist()), np.uint64))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts
    and a digest."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
