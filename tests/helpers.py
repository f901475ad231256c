"""Row comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return norm(float(v))
    return v


def close(a, b):
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-3)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(close(x, y) for x, y in zip(a, b))
    return False


def assert_same_rows(got, want):
    """Multiset equality of row lists, doubles compared with a small tolerance."""
    g = Counter(tuple(norm(x) for x in r) for r in got)
    w = Counter(tuple(norm(x) for x in r) for r in want)
    if g == w:
        return
    assert sum(g.values()) == sum(w.values()), f"row counts differ: {sum(g.values())} vs {sum(w.values())}"
    gs = sorted(g.elements(), key=repr)
    ws = sorted(w.elements(), key=repr)
    bad = [(a, b) for a, b in zip(gs, ws) if not close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def duck(data_dir: str, names=("invoices", "tiers", "feed_lines", "report_runs")):
    con = duckdb.connect()
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
