"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, float("%.6g" % x)) if isinstance(x, float) else (2, str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(left, right, rel=1e-9):
    a, b = normalized(left), normalized(right)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(p, (int, float)) and isinstance(q, (int, float)) and not isinstance(p, bool):
                assert math.isclose(p, q, rel_tol=rel, abs_tol=rel), (x, y)
            else:
                assert p == q, (x, y)
