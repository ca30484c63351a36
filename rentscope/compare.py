"""Row-set comparison of a Spark result with rows from another engine (used by the tests)."""

from __future__ import annotations

import datetime as dt
import math
from typing import Iterable, Sequence


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def normalise(rows: Iterable[Sequence], digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def diff_rows(left: Iterable[Sequence], right: Iterable[Sequence], digits: int = 6, limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    a, b = normalise(left, digits), normalise(right, digits)
    if a == b:
        return []
    problems = [f"row counts {len(a)} vs {len(b)}"] if len(a) != len(b) else []
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    problems += [f"only left: {r}" for r in only_a] + [f"only right: {r}" for r in only_b]
    return problems or ["same rows, different multiplicities"]
