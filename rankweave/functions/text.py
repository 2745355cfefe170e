"""Parsing of one adjacency line: ``id<TAB>neighbour neighbour ...``.

The rules are those of a key/value text input split at the first tab: the
id is the text before the first tab (the whole line when there is none), the rest is
split at every single space and trailing empty tokens are dropped, so a
trailing space vanishes while a leading or doubled space yields an
empty-string neighbour.  Nothing is trimmed or normalised otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return (CR LF exports)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_first_tab(line: Column) -> tuple[Column, Column]:
    """Return ``(id, rest)``: text before the first tab and text after it
    (empty when the line has no tab)."""
    pos = F.instr(line, "\t")
    node_id = F.substring_index(line, "\t", 1)
    rest = F.when(pos > 0, line.substr(pos + 1, F.length(line))).otherwise(F.lit(""))
    return node_id, rest


def neighbour_list(rest: Column) -> Column:
    """Split the neighbour text at single spaces, dropping trailing empty
    tokens only.  A rest of only spaces gives an empty list."""
    trimmed = F.rtrim(rest)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))
