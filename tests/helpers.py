"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pandas as pd


def _norm(x):
    if x is None or x is pd.NaT or x is pd.NA:
        return None
    if isinstance(x, float) and pd.isna(x):
        return None
    if isinstance(x, (float, Decimal)):
        return f"{float(x):.6f}"
    if isinstance(x, (pd.Timestamp, datetime.datetime)):
        x = pd.Timestamp(x)
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return str(x.date()) if x == x.normalize() else str(x)[:26]
    if isinstance(x, datetime.date):
        return str(x)
    if hasattr(x, "tolist"):
        return str(list(x.tolist()))
    if isinstance(x, list):
        return str(x)
    return str(x)


def normalized(df: pd.DataFrame, ordered: bool = False) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(_norm).astype(object)
    if not ordered:
        out = out.sort_values(list(out.columns), na_position="first")
    return out.reset_index(drop=True)


def same_rows(expected: pd.DataFrame, got: pd.DataFrame, ordered: bool = False) -> bool:
    got = got[list(expected.columns)]
    if len(expected) != len(got):
        return False
    if len(expected) == 0:
        return True
    return normalized(expected, ordered).equals(normalized(got, ordered))


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for t in ("client_feed_a", "client_feed_b", "client_feed_c", "invoice_feed_a",
              "invoice_feed_b", "landing_files", "landing_lines", "item_feed",
              "product_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
