"""Sketches, samples, graph groups and learned models against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import approx
from ledgerspark.sources import tables


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_counterparties_within_tolerance(spark, mid_dir):
    est = {r[0]: r[1] for r in approx.approx_distinct_counterparties(spark, mid_dir).collect()}
    inv = tables.invoices(spark, mid_dir).where(F.col("legal_entity").isNotNull())
    exact = {r[0]: r[1] for r in inv.groupBy("legal_entity").agg(F.count_distinct("counter_party")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n), (k, est[k], n)


def test_value_quantiles_rank_error(spark, mid_dir):
    inv = tables.invoices(spark, mid_dir).where(F.col("value").isNotNull() & ~F.isnan("value"))
    joined = inv.join(tables.tiers(spark, mid_dir).where(F.col("tier").isNotNull()), "counter_party")
    values = defaultdict(list)
    for tier, v in joined.select("tier", "value").collect():
        values[tier].append(v)
    for r in approx.approx_value_quantiles(spark, mid_dir).collect():
        vs = sorted(values[r.tier])
        n = len(vs)
        assert r["values"] == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(vs)
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_counterparties(spark, mid_dir):
    inv = tables.invoices(spark, mid_dir)
    n = inv.count()
    exact = Counter(r[0] for r in inv.select("counter_party").collect() if r[0] is not None)
    got = {r[0]: r[1] for r in approx.approx_heavy_counterparties(spark, mid_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_sampled_counts_within_bound(spark, mid_dir):
    """Estimates scale the sampled count; cells of 100+ rows stay within 5 standard deviations.

    For cells of a few rows the error of a 1% Bernoulli sample is dominated by
    whether one or two of their rows are drawn, so only the scaling is checked
    there.
    """
    inv = tables.invoices(spark, mid_dir)
    exact = Counter((r[0], r[1]) for r in inv.select("legal_entity", "status").collect())
    est = {(r[0], r[1]): r[2] for r in approx.sampled_status_counts(spark, mid_dir).collect()}
    assert all(abs(v / 100 - round(v / 100)) < 1e-9 and v > 0 for v in est.values())
    assert set(est) <= set(exact)
    for cell, n in exact.items():
        if n >= 100:
            assert abs(est.get(cell, 0.0) - n) <= 5 * math.sqrt(99 * n), cell
