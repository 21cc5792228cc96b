"""Comparison of a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm_value(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, np.generic):
        return _norm_value(v.item(), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        seq = v.tolist() if isinstance(v, np.ndarray) else v
        return tuple(_norm_value(x, digits) for x in seq)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9) -> None:
    """Both results hold the same multiset of rows (floats to ``digits`` significant digits)."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, data_dir)
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    a, b = normalise(left, cols, digits), normalise(right, cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
