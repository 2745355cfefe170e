"""Column expressions shared by the operators: line parsing, fixed-point
truncation, URL hosts and number formatting.  All are built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation."""

from rankweave.functions.formatting import double_text
from rankweave.functions.numeric import scale_for_count, scale_for_count_col, truncated
from rankweave.functions.text import neighbour_list, split_first_tab, strip_trailing_cr
from rankweave.functions.urls import host_of

__all__ = [
    "double_text",
    "host_of",
    "neighbour_list",
    "scale_for_count",
    "scale_for_count_col",
    "split_first_tab",
    "strip_trailing_cr",
    "truncated",
]
