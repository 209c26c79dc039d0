"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["metric_messages", "component_changes", "entity_messages", "accounts", "account_grants", "subscription_requests"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, bytes):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, duck_df: pd.DataFrame, float_tol: float = 1e-9):
    pdf = spark_df.toPandas()
    cols = list(pdf.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    a = sorted(rows(pdf, cols), key=_key)
    b = sorted(rows(duck_df, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _equal(x, y, float_tol), (c, ra, rb)


_MISSING = (None, "NaT")


def _equal(x, y, tol: float) -> bool:
    # pandas turns NULL integers into NaN and NULL timestamps into NaT
    if x in _MISSING or y in _MISSING:
        return (x in _MISSING or x == "NaN") and (y in _MISSING or y == "NaN")
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=tol, abs_tol=1e-9)
    return x == y
