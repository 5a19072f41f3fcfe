"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def canonical(rows, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, digits: int = 6) -> None:
    a, b = canonical(actual, digits), canonical(expected, digits)
    if a != b:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {only_a}; only expected: {only_b}"
        )
