"""Arrow batches in and out of tasks, and the white space that separates
words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: The bytes 0x20 and 0x09 to 0x0D, which separate words.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: A word, as a pattern.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def draw(column: str, seed: int) -> Column:
    """A number from 0 to 1 that depends on the value alone, so that a sample
    stays the same however the rows are partitioned."""
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null is empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def map_batches(
    df: DataFrame, schema: str, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict | list]]
) -> DataFrame:
    """``df`` through ``function``, which yields columns (lists or arrays) in
    the order of ``schema``."""
    from pyspark.sql.types import _parse_datatype_string

    fields = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [
                (c.cast(f.type) if c.type != f.type else c) if isinstance(c, pa.Array) else pa.array(c, f.type)
                for c, f in zip(columns, fields)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return df.mapInArrow(run, schema)
