"""Comparison of query results with expected rows and with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("schedules", "plays", "play_drives", "teams", "feature_sets")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append("")
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append(f"{float(x):+.6e}")
        else:
            out.append(str(x))
    return tuple(out)


def same_rows(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-9) -> None:
    """Assert equal column names and equal rows (as multisets unless ``ordered``), doubles within ``tol``."""
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and u is not None and v is not None:
                assert math.isclose(float(u), float(v), rel_tol=tol, abs_tol=tol), (i, got.columns[j], u, v)
            else:
                assert str(u) == str(v), (i, got.columns[j], u, v)


def check_sql(spark_df, sql: str, source_dir: str, ordered: bool = False) -> None:
    """Compare a DataFrame with DuckDB SQL over the raw tables of ``source_dir``."""
    expected = duck(source_dir).execute(sql).df()
    same_rows(spark_df.toPandas(), expected, ordered=ordered)
