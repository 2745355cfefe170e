"""The next row of a sequence, checked against a plain sort, with one key
holding most rows (spread over several partitions)."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankweave.operators.sequences import following_value, running_start
from rankweave.session import cut
from rankweave.sources.ranking_text import order_by_rank


def test_following_value_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 40)  # made-up sequence data with one hot key
        rows.append((key, rng.randint(0, 500), i, f"v{rng.randint(0, 9)}"))
    df = spark.createDataFrame(rows, "k int, t int, i int, v string")
    got = {(r.k, r.t, r.i): r.next_value for r in following_value(df, "k", ["t", "i"], "v", 8).collect()}
    want = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2]))
        for a, b in zip(items, items[1:] + [None]):
            want[(a[0], a[1], a[2])] = b[3] if b else None
    assert got == want


def many_rows(spark):
    """200,000 rows, nearly half of them of one key, with a further column."""
    return spark.range(200_000).selectExpr(
        "CASE WHEN id % 7 < 3 THEN 0 ELSE id % 1000 END AS k", "id * 7919 % 200003 AS t", "id AS v", "id % 3 AS other"
    )


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("stored", [True, False])
def test_next_and_position_hold_without_shuffle_reuse(spark, reuse, stored):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = cut(many_rows(spark)) if stored else many_rows(spark)
        led = Window.partitionBy("k").orderBy("t")
        want = rows.withColumn("next_value", F.lead("v").over(led))
        got = following_value(rows, "k", ["t"], "v", 8)
        assert got.exceptAll(want).count() == 0 and got.count() == 200_000
        ranks = rows.select(F.col("t").cast("double").alias("rank"), F.col("v").cast("string").alias("id"), "other")
        placed = order_by_rank(ranks, 8)
        assert placed.agg(F.count_distinct("position"), F.max("position")).first()[:] == (200_000, 200_000)
        assert placed.exceptAll(
            ranks.select(F.row_number().over(Window.orderBy(F.desc("rank"), "id")).cast("long"), "rank", "id")
        ).isEmpty()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_running_start_with_ties(spark):
    rows = spark.createDataFrame([("b", 4), ("a", 1), ("b", 4), (None, 2)], "k string, n int")
    got = sorted((r.start, r.n) for r in running_start(rows, ["k"], "n", "start", 3).collect())
    assert got == [(0, 2), (2, 1), (3, 4), (7, 4)]
