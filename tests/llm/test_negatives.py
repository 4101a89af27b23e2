"""Hard negatives against a comparison of all rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolens.llm import negatives as N

rng = random.Random(5)
CENTRES = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(4)]
ROWS = [(i, [c + rng.gauss(0, 0.6) for c in CENTRES[i % 4]], (i % 4 + (i % 7 == 0)) % 4) for i in range(600)]
ROWS += [(i + 600, ROWS[i][1], ROWS[i][2] if i % 2 else 9) for i in range(40)]
ROWS += [(700, None, 1), (701, [0.5] * 24, None), (702, [0.5, None], 1), (703, [float("nan")] * 24, 1), (704, [float("inf")], 2),
         (705, [], 1), (706, [1.0, 2.0], 1), (707, [3e38] * 24, 2), (720, [0.0] * 24, 3), (740, [-0.3] * 24, 77)]


def brute(rows, anchor):
    whole = [(i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, vector, label in whole:
        if not anchor(a):
            continue
        found = sorted((-max(min(sum(p * q for p, q in zip(vector, v)), 2**63 - 1), -(2**63)), i, other) for i, v, other in whole if i != a)
        for p, positive in [(-s, i) for s, i, other in found if other == label][:5]:
            near = [(-s, i) for s, i, other in found if other != label and 80 * p <= -100 * s <= 100 * p]
            out.update((a, positive, rank + 1, i, p, s) for rank, (s, i) in enumerate(near[:5]))
    return out


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*r, "x") for r in ROWS], "vec_id long, embedding array<float>, label int, rank string")


@pytest.mark.parametrize("rows,anchors", [(N.ROWS, N.ANCHORS), (100, 7)])
def test_equals_comparison_of_all_rows(vectors, monkeypatch, rows, anchors):
    monkeypatch.setattr(N, "ROWS", rows)
    monkeypatch.setattr(N, "ANCHORS", anchors)
    found = [tuple(r) for r in N.mine_negatives(vectors, F.col("vec_id") % 20 == 0).collect()]
    wanted = brute(ROWS, lambda i: i % 20 == 0)
    assert len(found) == len(set(found)) and len(wanted) > 300
    assert set(found) == wanted


def test_repeated_rows_change_nothing(vectors):
    once = N.mine_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    assert sorted(N.mine_negatives(vectors.union(vectors), F.col("vec_id") % 20 == 0).collect()) == sorted(once)


def test_bounds_hold_and_exclude():
    data = np.floor(np.random.default_rng(1).standard_normal((3000, 64)) * 40)
    codes = N.Codes(data)
    excluded = 0
    for anchor in data[:50]:
        low, high = codes.bounds(anchor)
        exact = N.scores(data, anchor)
        assert ((low <= exact) & (exact <= high)).all()
        excluded += (high < np.partition(exact, -6)[-6]).mean()
    assert excluded / 50 > 0.5


def test_no_rows(vectors):
    assert N.mine_negatives(vectors.limit(0), F.col("vec_id") % 20 == 0).collect() == []
    assert N.mine_negatives(vectors, F.lit(False)).collect() == []
