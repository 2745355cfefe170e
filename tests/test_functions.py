"""Column functions: number text, fixed-point truncation, line parsing."""

import pytest

from rankweave.functions import double_text, neighbour_list, scale_for_count, split_first_tab, truncated


@pytest.mark.parametrize("value,text", [
    (0.3246220255528827, "0.3246220255528827"),
    (0.02907545454545455, "0.02907545454545455"),
    (0.00095, "9.5E-4"),
    (0.001, "0.001"),
    (1.0, "1.0"),
    (1e7, "1.0E7"),
    (12345678.9, "1.23456789E7"),
    (1234567.0, "1234567.0"),
    (2.82879384806159e17, "2.82879384806159E17"),
    (0.0, "0.0"),
    (-2.5, "-2.5"),
    (1e-10, "1.0E-10"),
])
def test_double_text(spark, value, text):
    from pyspark.sql import functions as F

    got = spark.createDataFrame([(value,)], "x double").select(double_text(F.col("x"))).first()[0]
    assert got == text
    assert float(got) == value


def test_scale_and_truncation(spark):
    from pyspark.sql import functions as F

    assert [scale_for_count(n) for n in (0, 1, 9, 10, 11, 99, 100, 10**7)] == [0, 1000, 1000, 10000, 10000, 10000, 100000, 10**10]
    row = spark.range(1).select(
        truncated(F.lit(1.0 / 11), 10000).alias("a"),
        truncated(F.lit(0.5), 10**10).alias("b"),
        truncated(F.lit(1e300), 10).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (909, 2147483647, 2147483647)


def test_split_rules(spark):
    from pyspark.sql import functions as F

    cases = ["a\tb c", "a", "a\t", "a\t  ", "a\t b", "a\tb  c ", "a b\tc\td", ""]
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    node, rest = split_first_tab(F.col("line"))
    rows = df.select(node.alias("id"), rest.alias("rest"), neighbour_list(rest).alias("n")).collect()
    got = [(r.id, r.rest, list(r.n)) for r in rows]
    assert got == [
        ("a", "b c", ["b", "c"]),
        ("a", "", []),
        ("a", "", []),
        ("a", "  ", []),
        ("a", " b", ["", "b"]),
        ("a", "b  c ", ["b", "", "c"]),
        ("a b", "c\td", ["c\td"]),
        ("", "", []),
    ]
