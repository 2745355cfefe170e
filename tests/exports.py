"""Adjacency exports built in the tests."""


def lines_frame(spark, text_lines):
    """An export table built from Python strings, one row per line."""
    rows = [(i, "test.txt", i + 1, line) for i, line in enumerate(text_lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
