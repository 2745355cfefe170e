"""Comparison of Spark results with DuckDB SQL results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "adj_lines", "web_links", "link_changes", "page_meta", "crawls", "nation", "region", "customer",
    "supplier", "part", "orders", "lineitem", "events", "pages",
)


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if isinstance(v, float) else (1, repr(v)) for v in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-15) -> str | None:
    """``None`` when the row multisets agree (floats within tolerance),
    else a description of the first difference."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(sa, sb):
        if len(x) != len(y):
            return f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"{x} vs {y}"
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                    return f"{x} vs {y}"
            elif u != v:
                return f"{x} vs {y}"
    return None
