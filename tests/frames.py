"""Helpers to compare a Spark result with an expected table, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bool,)):
        return int(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            return v
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame, columns, digits: int = 6):
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return [tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def diff_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, digits: int = 6,
              limit: int = 5):
    """Return a description of differences, or '' when both hold the same rows."""
    columns = list(expected.columns) if columns is None else list(columns)
    missing_cols = [c for c in columns if c not in actual.columns]
    if missing_cols:
        return f"missing columns {missing_cols}"
    a = sorted(rows_of(actual, columns, digits), key=_key)
    e = sorted(rows_of(expected, columns, digits), key=_key)
    if a == e:
        return ""
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    only_a = list((ca - ce).elements())[:limit]
    only_e = list((ce - ca).elements())[:limit]
    return (f"{len(a)} vs {len(e)} rows; columns {columns}\n"
            f"only in actual: {only_a}\nonly in expected: {only_e}")
