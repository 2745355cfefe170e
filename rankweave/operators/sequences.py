"""Values that depend on a row's place in an order: the next row of a key,
running totals, and the last event before a row.

A window keyed by a hot key, or by nothing at all, sends its rows to one
task.  Here the rows are range-partitioned on the order instead, so that
every partition (slice) holds one stretch of it.  The slices are stored once
in the checkpoint folder.  Whatever reads them afterwards sees the same
bounds, also when an executor is lost or Spark runs a branch twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankweave.session import cut, shuffle_partitions


def ordered_slices(df: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` stored in ``order``: ``_slice`` numbers its stretches, and
    ``_row`` increases within and across them."""
    parts = partitions or shuffle_partitions(df.sparkSession)
    return cut(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_slice"), F.monotonically_increasing_id().alias("_row"))
    )


def running_start(
    df: DataFrame, order: list[str | Column], amount: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before this one in
    ``order``.  Rows that tie keep one stored order among themselves."""
    rows = ordered_slices(df, order, partitions)
    before = Window.partitionBy("_slice").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    slices = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_slice").agg(F.sum(amount).alias("_sum")).select(
        "_slice", F.coalesce(F.sum("_sum").over(slices), F.lit(0)).alias("_offset")
    )
    started = rows.withColumn("_before", F.coalesce(F.sum(amount).over(before), F.lit(0)))
    # offsets has one row per partition, whatever the data size
    return started.join(F.broadcast(offsets), "_slice").select(
        *df.columns, (F.col("_offset") + F.col("_before")).alias(name)
    )


def following_value(df: DataFrame, key: str, order: list[str], value: str, partitions: int) -> DataFrame:
    """Add ``next_value``: ``value`` of the row that follows in ``order``
    within the same ``key`` (null for each key's last row).  ``order`` must
    be a total order within a key (ties give an arbitrary successor)."""
    sliced = ordered_slices(df, [key, *order], partitions)
    in_slice = Window.partitionBy("_slice", key).orderBy("_row")
    led = sliced.withColumn("_lead", F.lead(value).over(in_slice)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(in_slice).isNull()
    )
    firsts = sliced.groupBy("_slice", key).agg(F.min(F.struct("_row", F.col(value).alias("_v"))).alias("_first"))
    # one row per (slice, key): the next slice's first value of the same key
    across = Window.partitionBy(key).orderBy("_slice")
    carry = firsts.select(
        "_slice", key, F.lead(F.col("_first._v")).over(across).alias("_carry"),
        F.lead(F.lit(1)).over(across).isNotNull().alias("_has_carry"),
    )
    joined = led.join(carry, ["_slice", key], "left")
    nxt: Column = F.when(F.col("_is_last"), F.when(F.col("_has_carry"), F.col("_carry"))).otherwise(F.col("_lead"))
    return joined.select(*df.columns, nxt.alias("next_value"))


def latest_event(
    rows: DataFrame, events: DataFrame, key: str, time: str, event: str, partitions: int | None = None
) -> DataFrame:
    """Add ``event`` to ``rows(key, time, ...)``: of the ``events(key, time,
    event)`` with the same key, the last one up to the row's time, and the
    greatest of several at that time.  Null if there is none, or if the row has
    no key or time."""
    timed = F.col(key).isNotNull() & F.col(time).isNotNull()
    kind = F.lit(True).alias("_is_event")
    both = events.where(timed).select(key, time, event, kind).unionByName(
        rows.where(timed).withColumn("_is_event", F.lit(False)), allowMissingColumns=True
    )
    sliced = ordered_slices(both, [key, time, F.desc("_is_event"), event], partitions)
    found = F.last(event, ignorenulls=True).over(Window.partitionBy("_slice", key).orderBy("_row"))
    ends = sliced.groupBy("_slice", key).agg(F.max(F.when(F.col("_is_event"), F.struct("_row", event))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_slice", key, F.last(f"_last.{event}", ignorenulls=True).over(earlier).alias("_carried")).where(
        "_carried IS NOT NULL"
    )
    # only the first key of a slice can go on from an earlier one
    joined = sliced.withColumn("_found", found).where("NOT _is_event").join(F.broadcast(carried), ["_slice", key], "left")
    return joined.select(*rows.columns, F.coalesce("_found", "_carried").alias(event)).union(
        rows.where(~timed).select("*", F.lit(None).alias(event))
    )
