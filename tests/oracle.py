"""Compare a Spark result with DuckDB SQL over the same input tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("retail_lines", "line_feed", "export_text", "service_codes", "segment_actions")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return [c for c in rel.columns], [tuple(r) for r in rel.fetchall()]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    return x == y


def assert_same(df, con, sql: str, digits: int = 4, ordered: bool = False, rel: float = 1e-9) -> None:
    """Equal column names and equal row multisets (floats compared with a tolerance)."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = [tuple(_norm(v, 12) for v in r) for r in s_rows]
    b = [tuple(_norm(v, 12) for v in r) for r in d_rows]
    if not ordered:
        a = sorted(a, key=lambda r: _sort_key(tuple(_norm(v, digits) for v in r)))
        b = sorted(b, key=lambda r: _sort_key(tuple(_norm(v, digits) for v in r)))
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), (x, y)
