"""Helpers to compare a Spark result with a DuckDB reference statement.

Rows are matched as multisets (order never matters).  Text, dates and
booleans must be equal; numbers are compared with a small tolerance, since
unrounded means and sums depend on summation order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb
import pandas as pd

TABLES = (
    "channel_pages",
    "upload_pages",
    "video_items",
    "thread_pages",
    "video_exports",
    "daily_exports",
    "country_exports",
    "source_exports",
    "video_daily_views",
    "lexicon_terms",
)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    """(kind, value): kind 'n' for numbers (compared with tolerance), 'k' otherwise."""
    if v is None:
        return ("k", None)
    if isinstance(v, bool):
        return ("k", v)
    if isinstance(v, float) and math.isnan(v):
        return ("k", None)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return ("k", v.date().isoformat())
        return ("k", v.isoformat())
    if isinstance(v, dt.date):
        return ("k", v.isoformat())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    try:
        if pd.isna(v):
            return ("k", None)
    except (TypeError, ValueError):
        pass
    if isinstance(v, (list, tuple)) or hasattr(v, "__array__"):
        return ("k", repr([_norm(x) for x in list(v)]))
    if isinstance(v, dict):
        return ("k", repr(sorted((k, _norm(x)) for k, x in v.items())))
    return ("k", v)


def _split(df: pd.DataFrame):
    groups = defaultdict(list)
    for rec in df.astype(object).itertuples(index=False):
        parts = [_norm(v) for v in rec]
        key = tuple(p[1] if p[0] == "k" else "#" for p in parts)
        nums = tuple(p[1] for p in parts if p[0] == "n")
        groups[key].append(nums)
    return groups


def _close(a: tuple, b: tuple, rel: float, abs_tol: float) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(a, b))


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """(rows only in the reference, rows only in the Spark result)."""
    a, b = _split(spark_pdf), _split(ref_pdf)
    missing, extra = [], []
    for key in set(a) | set(b):
        xs, ys = sorted(a.get(key, [])), sorted(b.get(key, []))
        unmatched = list(xs)
        for y in ys:
            hit = next((i for i, x in enumerate(unmatched) if _close(x, y, rel, abs_tol)), None)
            if hit is None:
                missing.append((key, y))
            else:
                unmatched.pop(hit)
        extra.extend((key, x) for x in unmatched)
    return missing, extra
