"""Hard negatives of small made-up vectors, against a plain search of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginsight.llm import hard_negatives as H

SCHEMA = "id long, label int, vector array<float>, score string, anchor_id int"


def plain(rows, is_anchor, positives=5, negatives=3):
    """The rule, pair by pair."""
    usable = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[i] = min(usable.get(i, row), row)
    out = set()
    for a, (label, vector) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != a and len(v) == len(vector))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [(n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fitting, 1)}
    return out


def mined(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = H.hard_negatives(df, F.col("id") % 3 == 0)
    return [tuple(r) for r in found.collect()]


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors, many equal ones, and rows that take no part."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, i % 4, [c + rng.gauss(0, 0.6) for c in centres[i % 3]]) for i in range(400)]
    rows += [(400 + i, i % 2, centres[0]) for i in range(90)]
    rows += [(700, None, centres[0]), (None, 1, centres[0]), (702, 1, None), (705, 1, [None] * 8), (708, 1, [float("nan")] * 8), (711, 1, [float("inf")] * 8)]
    rows += [(714, 1, []), (717, 1, [0.5]), (718, 1, [0.5]), (719, 2, [0.4]), (720, 1, [0.0] * 8), rows[3], rows[3], (6, 0, centres[1])]
    return rows


def test_negatives_equal_a_search_of_all_pairs(spark, rows):
    found = mined(spark, rows)
    assert len(found) == len(set(found)) > 500
    assert set(found) == plain(rows, lambda i: i % 3 == 0)


def test_small_blocks_and_slices_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 60)
    monkeypatch.setattr(H, "SLICE_ROWS", 7)
    assert set(mined(spark, rows)) == plain(rows, lambda i: i % 3 == 0)


def test_tables_without_pairs(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(3, 1, [1.0]), (4, 2, [1.0])]) == []


def test_scores_below_those_found_are_not_looked_at_again():
    rng = np.random.default_rng(2)
    scores = rng.integers(0, 50, (6, 400))
    floor, seen, handed_on = np.full(6, 10), [], []
    for k in range(0, 400, 40):
        part = scores[:, k : k + 40]
        line, score, ids = H._best(part, part >= floor[:, None], np.arange(k, k + 40), 3)
        H._raise_floor(floor, line, score, 3)
        seen += zip(line.tolist(), (-score).tolist(), ids.tolist())
        handed_on.append(len(line))
    for one in range(6):
        best = sorted((-s, i) for i, s in enumerate(scores[one].tolist()))[:3]
        assert sorted(x[1:] for x in seen if x[0] == one)[:3] == best
        assert floor[one] <= -best[-1][0]
    # Without a floor every part would hand on three scores of each line.
    assert handed_on[0] == 18 and sum(handed_on[1:]) < 9 * 18 / 2
    line, _, _ = H._best(np.zeros((6, 40), int), np.zeros((6, 40), bool), np.arange(40), 3)
    assert len(line) == 0
