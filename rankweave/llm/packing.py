"""Documents packed into training sequences with the same mixture of sources
throughout.

Every source is a queue of documents, cut into segments.  Packing goes in
windows of many sequences.  In each window all queues are visited in turn
(deficit round robin): a queue's credit grows by its share of the window, it
hands over segments as long as the credit covers them, and keeps the rest of
its credit for the next window.  A segment that ends ``x`` tokens into its
queue is thus served in window ``ceil(x / share)``.  So the credits need not
be handed from window to window: every partition knows them from the segment's
place in its queue.

The target proportions are the sources' shares of all tokens, the only ones
that let every window keep its mixture until all queues are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.batches import map_batches, table, type_of
from rankweave.llm.bpe import LibraryVocabulary, read_vocabulary, tokenizer_file, vocabulary
from rankweave.operators.sequences import running_start
from rankweave.session import scratch_folder


def segments(
    docs: DataFrame, path: str, end_id: int, most: int, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    """The token ids of all documents, stored in segments of at most ``most``
    tokens: ``doc, doc_id, source, start, size, doc_tokens, ids``."""
    file = read_vocabulary(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        words = vocabulary(file, LibraryVocabulary)
        kind = np.uint16 if words.size <= 1 << 16 else np.uint32
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [np.frombuffer(words.encode(t or "") + end, "<u4").astype(kind) for t in rows.column(3).to_pylist()]
                row = np.repeat(np.arange(len(ids)), [-(-len(i) // most) for i in ids])
                starts = [s for i in ids for s in range(0, len(i), most)]
                parts = [i[s : s + most] for i in ids for s in range(0, len(i), most)]
                sizes = np.array([len(i) for i in ids], np.int64)
                yield (
                    *(rows.column(k).take(pa.array(row)) for k in range(3)),
                    starts, [len(p) for p in parts], sizes[row], [p.tobytes() for p in parts],
                )

    rows = docs.select(
        F.monotonically_increasing_id(), id_column, F.col(source_column).cast("string"), F.col(text_column).cast("string")
    )
    schema = f"doc bigint, doc_id {type_of(docs, id_column)}, source string, start bigint, size bigint, doc_tokens bigint, ids binary"
    folder = scratch_folder(docs.sparkSession, "tokens")
    map_batches(rows, schema, encode).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def packed(
    docs: DataFrame, path: str, length: int = 1024, window: int = 64, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens:
    ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``window`` sequences share one mixture of sources.  Every document ends
    with ``end_id``, so that a null or empty text has one token.  All
    sequences are full except the last.  A piece starts ``start`` tokens into
    its document and ``offset`` tokens into its sequence; ``ids`` are
    little-endian 32-bit numbers.  A null source is a source of its own.
    Repeated rows are packed as often as they occur."""
    stored = segments(docs, path, end_id, length, id_column, text_column, source_column)
    queued = running_start(stored.select("doc", "source", "start", "size"), ["source", "doc", "start"], "size", "place")
    queues = queued.groupBy(F.col("source").alias("queue")).agg(
        F.min("place").alias("first"), F.sum("size").alias("tokens")
    )
    total = queues.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") * (min(1.0, window * length / total))
    served = queued.join(queues, F.col("source").eqNullSafe(F.col("queue"))).select(
        "doc", "start", "size", "source", F.ceil((F.col("place") - F.col("first") + F.col("size")) / share).alias("window")
    )
    placed = running_start(served, ["window", "source", "doc", "start"], "size", "place").select("doc", "start", "place")

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            doc, start, tokens, place, size, ids = (batch.column(i) for i in range(6))
            start, place, size = (c.to_numpy().astype(np.int64) for c in (start, place, size))
            room = length - place % length
            row = np.concatenate((np.arange(len(size)), np.flatnonzero(size > room)))
            skip = np.concatenate((np.zeros(len(size), np.int64), room[size > room]))
            taken = np.where(skip > 0, size[row] - skip, np.minimum(size, room)[row])
            wide = [np.frombuffer(i, np.uint16 if len(i) == 2 * n else np.uint32).astype("<u4")
                    for i, n in zip(ids.to_pylist(), size.tolist())]
            pieces = [wide[r][s : s + t].tobytes() for r, s, t in zip(row.tolist(), skip.tolist(), taken.tolist())]
            at = place[row] + skip
            yield (
                doc.take(pa.array(row)), start[row] + skip, taken, tokens.take(pa.array(row)),
                at // length, at % length, pieces,
            )

    joined = stored.join(placed, ["doc", "start"]).select("doc_id", "start", "doc_tokens", "place", "size", "ids")
    return map_batches(
        joined,
        f"doc_id {type_of(docs, id_column)}, start bigint, length bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, ids binary",
        cut_pieces,
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return piece_digests(table(spark, folder, "documents"))


def piece_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with a checksum in place of their ids."""
    pieces = packed(docs, path or tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
