"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math
import random

import pytest

from revlens.llm.hard_negatives import integer_vectors, mine_hard_negatives

ROW = "vec_id long, embedding array<float>, label int, positive_id string"


def search(rows, is_anchor, positives=5, negatives=5):
    rows = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label, _ in rows
            if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    anchors = {}
    for i, label, vector in rows:
        if is_anchor(i):
            anchors[i] = min(anchors.get(i, (str(label), vector)), (str(label), vector))
    for a, (label, vector) in anchors.items():
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, str(own)) for i, own, v in rows)
        for p, p_id in [(-s, i) for s, i, own in scored if own == label and i != a][:positives]:
            hard = [(-s, i) for s, i, own in scored if own != label and 80 * p <= -100 * s <= 100 * p][:negatives]
            found += [(a, p_id, rank, i, p, s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(found)


def mined(spark, rows, is_anchor, **options):
    df = integer_vectors(spark.createDataFrame(rows, ROW).repartition(3))
    return sorted(map(tuple, mine_hard_negatives(df, df.where(is_anchor), **options).collect()))


@pytest.mark.parametrize("block", [4096, 7])
def test_equals_a_search_over_all_rows(spark, block):
    random.seed(3)
    centers = [[random.gauss(0, 0.3) for _ in range(4)] for _ in range(5)]
    rows = [(i, [round((c + random.gauss(0, 0.1)) * 8) / 8 for c in centers[random.randrange(5)]], random.randrange(4), None)
            for i in range(600)]  # rounded, so that many scores are equal
    rows += [(10_000 + i, rows[0][1], i % 3, "x") for i in range(300)]  # a vector that a third of all rows have
    expected = search(rows, lambda i: i % 20 == 0)
    assert len(expected) > 100
    assert mined(spark, rows, "id % 20 = 0", block=block) == expected


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.5], 1, None), (0, [1.0, 0.5], 1, None), (1, [1.0, 0.5], 1, "a"), (2, [0.9, 0.5], 2, None),
        (2, [0.9, 0.5], 2, None), (3, [float("nan"), 1.0], 1, None), (4, [float("inf"), 1.0], 2, None),
        (5, [None, 1.0], 2, None), (6, None, 2, None), (7, [1.0, 0.4], None, None), (20, [-1.0, -1.0], 1, None),
        (40, [0.0, 0.0], 2, None), (60, [1e4, 3e4], 3, None), (80, [], 3, None),
    ]
    assert mined(spark, rows, "id % 20 = 0") == search(rows, lambda i: i % 20 == 0)
    assert mined(spark, rows[:0], "id % 20 = 0") == []
    assert mined(spark, rows, "id = 13") == []
