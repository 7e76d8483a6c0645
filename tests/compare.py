"""Helpers that compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-9) -> None:
    """Same columns (Spark order), same rows; order compared only when ``ordered``."""
    cols = list(actual.columns)
    assert cols == [c for c in expected.columns], (cols, list(expected.columns))
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
