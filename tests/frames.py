"""Helpers to compare a Spark result with an independent DuckDB result.

Rows are compared as multisets: each value is put in a canonical form
(arrays as sorted tuples, NaN as None, timestamps as naive UTC) and floats
are compared with a tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["games", "release_dates", "popularity_primitives", "language_supports",
               "involved_companies", "companies", "game_time_to_beats", "multiplayer_modes",
               "age_ratings", "franchises", "platforms", "lookups", "nation", "customer", "orders"]


def data_dir(scale: str) -> str:
    """The folder of one scale (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        items = [_canon(x) for x in list(v)]
        return tuple(sorted(items, key=lambda x: (x is None, str(type(x)), x if x is not None else 0)))
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if isinstance(v, dt.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def canonical_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_canon(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9,
                     columns: list[str] | None = None) -> None:
    """Assert two frames hold the same multiset of rows (column order free)."""
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_rows = canonical_rows(actual, columns)
    e_rows = canonical_rows(expected, columns)
    bad = [(x, y) for x, y in zip(a_rows, e_rows) if not all(
        _close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def mismatch_count(actual: pd.DataFrame, expected: pd.DataFrame, tol: float,
                   columns: list[str]) -> int:
    a_rows = canonical_rows(actual, columns)
    e_rows = canonical_rows(expected, columns)
    return sum(1 for x, y in zip(a_rows, e_rows)
               if not all(_close(p, q, tol) for p, q in zip(x, y)))
