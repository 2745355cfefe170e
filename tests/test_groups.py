"""Rows joined with their groups, large and small."""

from rankweave.operators.groups import join_groups


def test_every_row_meets_its_group(spark):
    """One group holds a third of the rows, and 2,000 hold one each."""
    rows = spark.range(3000).selectExpr("id", "IF(id < 1000, 'hot', CAST(id AS STRING)) AS name").where("id <> 2999")
    groups = rows.groupBy("name").count()
    got = join_groups(rows, groups, "name", "count")
    assert got.columns == ["name", "id", "count"]
    assert sorted(got.collect()) == sorted(rows.join(groups, "name").collect())
    none = rows.where("false")
    assert join_groups(none, none.groupBy("name").count(), "name", "count").count() == 0
