"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import pytest

from ledgerspark.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def expected(rows: list[tuple], percent: int = 80) -> list[tuple]:
    rows = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
            if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)]
    result = []
    for anchor_id, anchor_label, anchor in (row for row in rows if row[0] % 100 == 0):
        scored = sorted((-sum(x * y for x, y in zip(anchor, vector)), i, label) for i, label, vector in rows)
        for positive, positive_id, _ in [s for s in scored if s[2] == anchor_label and s[1] != anchor_id][:5]:
            hard = [(i, score) for score, i, label in scored if label != anchor_label and -percent * positive <= -100 * score <= -100 * positive]
            result += [(anchor_id, positive_id, rank, i, -positive, -score) for rank, (i, score) in enumerate(hard[:5], 1)]
    return sorted(result)


def made_up_rows() -> list[tuple]:
    """Vectors around a few centres, some equal, some odd."""
    pick = random.Random(8)
    centres = [[pick.gauss(0, 0.3) for _ in range(12)] for _ in range(6)]
    # Quarters are exact in single precision, so scores tie often.
    near = lambda: [round(4 * (x + pick.gauss(0, 0.2))) / 4 for x in pick.choice(centres)]
    rows = [(i, pick.randrange(3), near()) for i in range(0, 3000, 4)]
    odd = [None, [], [0.0] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [None] * 12, [0.5] * 3, [0.5] * 20]
    return rows + [(10_000 + 50 * i, 1, vector) for i, vector in enumerate(odd)] + [(None, 1, near()), (20_000, None, near())]


@pytest.mark.parametrize("anchors, pairs", [(5_000, 2_000_000), (6, 50)])
def test_equals_comparing_all_pairs(spark, monkeypatch, anchors, pairs):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "PIECE_PAIRS", pairs)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as id", "1 as vector", "2 as rank").repartition(3)
    found = [tuple(row) for row in hard_negatives.mine_hard_negatives(table).collect()]
    assert len(found) > 100 and sorted(found) == expected(rows)


def test_bounds_hold_and_rule_pairs_out():
    import numpy as np
    vectors = np.floor(256 * np.random.default_rng(2).normal(0, 0.2, (300, 64)))
    summaries = hard_negatives.Summaries(vectors)
    products, width = vectors @ vectors.T, []
    for level in range(len(summaries.levels)):
        lower, upper = summaries.bounds(summaries, level)
        assert (lower <= products).all() and (products <= upper).all()
        width.append((upper - lower).mean())
    assert width[1] < width[0]  # shorter segments bound more tightly


def test_tables_without_anchors_or_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([(1, 1, [0.5])], SCHEMA)).collect() == []
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([(100, 1, [0.5]), (200, 2, [0.5])], SCHEMA)).collect() == []
