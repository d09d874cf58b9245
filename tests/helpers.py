"""Comparison helpers for tests."""

from __future__ import annotations

import math


def normalise(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records, digits: int = 9) -> list[tuple]:
    out = [tuple(normalise(v, digits) for v in r) for r in records]
    return sorted(out, key=repr)
