"""Row-set comparison with numeric tolerance, shared by the registry tests."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if isinstance(x, float) else ((1, "") if x is None else (2, repr(x))) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected, rel=1e-6, abs_=1e-6) -> tuple[bool, str]:
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if len(g) != len(e):
        return False, f"row counts {len(g)} != {len(e)}"
    # Rows are sorted by their non-float fields; float fields are compared with tolerance.
    g = sorted(g, key=lambda r: tuple(repr(x) if not isinstance(x, float) else "" for x in r))
    e = sorted(e, key=lambda r: tuple(repr(x) if not isinstance(x, float) else "" for x in r))
    for a, b in zip(g, e):
        if not _close(a, b, rel, abs_):
            return False, f"first difference: {a} vs {b}"
    return True, ""
