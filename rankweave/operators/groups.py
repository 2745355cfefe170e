"""Joins of rows with what is known about their group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more than one in this many of all rows count as large, so there
#: are always fewer large groups than this.
LARGE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined by ``key`` with ``groups``, which has one row for each
    group and its number of rows as ``size``.

    An ordinary join sends all rows of a group to one task.  Here the few large
    groups go to their rows instead, which stay where they are.  Both tables are
    read more than once, so they should be stored."""
    limit = (groups.agg(F.sum(size)).first()[0] or 0) / LARGE
    large = groups.where(F.col(size) > limit)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(groups.where(F.col(size) <= limit), key)
    return rows.join(F.broadcast(large), key).unionByName(rest)
