"""Hard negatives against a plain search through all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_search(rows, is_anchor):
    good = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, v, label, _ in rows
        if None not in (i, v, label) and not any(x is None or not math.isfinite(x) for x in v)
    ]
    found = []
    for i, label, v in good:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in good)
        for p, j, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            near = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
            found += [(i, j, k, n, -p, -s) for k, (s, n, _) in enumerate(near, 1)]
    return found


def made_up_rows(n, dimensions, seed):
    """Clustered vectors with many equal ones, and with nulls and values that are no numbers."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(6, dimensions))
    rows = []
    for i in range(n):
        v = (centres[i % 6] + pick.normal(size=dimensions) * 0.7).astype(np.float32).tolist() if i % 5 else [0.25] * dimensions
        rows.append((i, v, int(pick.integers(3)), "old"))
    rows[3], rows[4] = (3, None, 1, "old"), (4, rows[4][1], None, "old")
    rows[6], rows[7] = (6, [None] + rows[6][1][1:], 1, "old"), (7, [float("nan")] + rows[7][1][1:], 1, "old")
    rows[8], rows[10] = (8, [float("inf")] + rows[8][1][1:], 1, "old"), (None, rows[10][1], 1, "old")
    return rows


@pytest.mark.parametrize("dimensions, rows_met, anchors_met", [(19, 50, 7), (5, 1000, 1000), (8, 90, 1)])
def test_matches_a_plain_search(spark, monkeypatch, dimensions, rows_met, anchors_met):
    monkeypatch.setattr(H, "ROWS", rows_met)
    monkeypatch.setattr(H, "ANCHORS", anchors_met)
    rows = made_up_rows(300, dimensions, dimensions)
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain_search(rows, lambda i: i % 20 == 0)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_candidates_leave_before_the_last_dimension(monkeypatch):
    columns = np.zeros((40, 1000), np.int64)
    columns[7] = np.arange(1000)
    columns[8:] = np.arange(1000) % 3
    anchor = np.ones(40, np.int64)
    anchor[7] = 1000
    rows, scores = H.scan(columns, columns.min(1), columns.max(1), anchor, np.arange(1000), [(-H.FAR, H.FAR)], 5)
    assert rows.tolist() == [995, 996, 997, 998, 999] and scores[-1] == 999_000


def test_empty_and_without_anchors(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
    assert H.hard_negatives(spark.createDataFrame(made_up_rows(20, 3, 1), SCHEMA), F.lit(False)).collect() == []
