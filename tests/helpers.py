"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(actual_rows, expected_rows) -> None:
    a, b = bag(actual_rows), bag(expected_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(b.values())}\nonly actual: {only_a}\nonly expected: {only_b}"
        )
