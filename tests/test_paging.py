"""Pages by selection against a full sort."""

import random

import pytest

from repolens.operators import paging

rng = random.Random(9)
KEYS = [None] * 15 + [0] * 120 + [rng.choice([rng.randint(-50, 50), rng.randint(0, 10**9), -(2**63), 2**63 - 1]) for _ in range(600)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(k, i) for i, k in enumerate(KEYS)], "k bigint, i int").repartition(4).cache()


@pytest.mark.parametrize("few", [100_000, 20, 3])
def test_any_depth(rows, monkeypatch, few):
    monkeypatch.setattr(paging, "FEW", few)
    monkeypatch.setattr(paging, "RANGES", 8)
    wanted = sorted(((k, i) for i, k in enumerate(KEYS)), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for start, count in [(0, 5), (3, 4), (10, 10), (14, 1), (90, 7), (400, 3), (len(KEYS) - 2, 10), (len(KEYS), 5), (0, 10**6)]:
        assert [tuple(r) for r in paging.window_of(rows, ["k", "i"], start, count).collect()] == wanted[start : start + count]


def test_plan_sorts_only_the_page(rows, monkeypatch):
    monkeypatch.setattr(paging, "FEW", 50)
    plan = paging.window_of(rows, ["k", "i"], 480, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan and "LogicalRDD" not in plan
