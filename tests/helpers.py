"""Comparison helpers for tests: rows of two engines, equal up to float tolerance."""

from __future__ import annotations

import math
import os

import pandas as pd

TABLES = ("quote_sheets", "stat_sheets", "league_settings", "trade_offers", "trade_legs",
          "offer_updates")


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in row)


def same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Assert two frames hold the same multiset of rows (columns by name)."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    lrows = sorted((tuple(_norm(v) for v in r) for r in left.itertuples(index=False)), key=_key)
    rrows = sorted((tuple(_norm(v) for v in r) for r in right.itertuples(index=False)), key=_key)
    for a, b in zip(lrows, rrows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if math.isinf(x) or math.isinf(y):
                    assert x == y, (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, b)
            elif isinstance(x, int) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
