"""Token ids of documents in ORC files.

Documents are range-partitioned and sorted by id, so each file and each
stripe covers a narrow range of ids.  Ids are written as integer lists, which
ORC run-length encodes.  Row indexes and a Bloom filter on the document id let
readers skip stripes and row groups from metadata alone, and stripes can be
read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.batches import map_batches, table, type_of
from rankweave.llm.bpe import LibraryVocabulary, read_vocabulary, tokenizer_file, vocabulary
from rankweave.operators.sequences import running_start
from rankweave.session import cut, scratch_folder

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1000


def write_tokens(
    docs: DataFrame, folder: str, path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write ``doc_id, ids`` of every row to ORC files in ``folder``, which
    must not exist yet, in ascending order of the id (null first).  Every
    document ends with ``end_id``; a null text is an empty one."""
    file = read_vocabulary(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        words = vocabulary(file, LibraryVocabulary)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [words.encode(text or "") + end for text in rows.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield rows.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        map_batches(ordered, f"doc_id {type_of(docs, id_column)}, ids array<int>", encode)
        .write.option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("compression", "zstd")
        .orc(folder)
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, ids`` of written files.  A filter on ``doc_id`` skips the
    stripes that cannot hold it."""
    return spark.read.orc(folder)


def token_spans(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of ``tokens(doc_id, ids)``:
    where a document starts when all are laid end to end in order of their
    ids.  Rows that repeat an id follow each other in any order."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            lists = batch.column(1)
            ends = lists.offsets.to_numpy().tolist()
            values = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            yield batch.column(0), np.diff(ends), sums

    doc = type_of(tokens, "doc_id")
    # stored, since putting rows in order looks at them twice
    counted = cut(map_batches(tokens, f"doc_id {doc}, n_tokens bigint, ids_crc32 bigint", checked))
    return running_start(counted, ["doc_id"], "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and describe what the files
    hold."""
    written = scratch_folder(spark, "token-files")
    write_tokens(table(spark, folder, "documents"), written, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_spans(read_tokens(spark, written))
