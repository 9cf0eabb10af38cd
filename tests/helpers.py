"""Comparison helpers for tests."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, cols=None):
    """Collected rows as a sorted list of tuples (floats rounded)."""
    cols = cols or df.columns
    picked = df.select(*[df[f"`{c}`"] for c in cols])
    out = [tuple(_norm(v) for v in r) for r in picked.collect()]
    return sorted(out, key=repr)


def dict_rows(rows, cols):
    out = [tuple(_norm(r[c]) for c in cols) for r in rows]
    return sorted(out, key=repr)
