"""Comparing Spark results with reference rows as multisets, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def _key(row):
    return tuple(("null",) if x == ("null",) else x for x in row)


def _sortable(row):
    return tuple(repr(x) if x[0] != "f" else ("f", round(x[1], 6)).__repr__() for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def normalize(rows, columns=None):
    out = []
    for r in rows:
        vals = list(r) if columns is None else [r[c] for c in columns]
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_sortable)


def assert_same_rows(spark_rows, ref_rows, columns=None, rel=1e-9, abs_=1e-6):
    """Both row lists are equal as multisets (floats within tolerance)."""
    a, b = normalize(spark_rows, columns), normalize(ref_rows, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
