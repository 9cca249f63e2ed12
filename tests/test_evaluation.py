"""Metric jobs: reference SQL, hand-worked examples and bootstrap tolerances."""

from __future__ import annotations

import pytest
from wardgrid.operators import metrics
from wardgrid.plans import evaluation_sql as sql


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, label int, score double")


def test_worked_example(spark):
    df = _scored(spark, [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)])
    assert metrics.auroc(df, ["model"]).first()["auc"] == pytest.approx(0.75)
    assert metrics.average_precision(df, ["model"]).first()["ap"] == pytest.approx(0.8333333, rel=1e-6)
    bounded = metrics.auroc(df, ["model"], bounded=True).first()["auc"]
    assert bounded == pytest.approx(0.75)


def test_auc_matches_pairs_with_many_ties(spark):
    import random

    rng = random.Random(3)
    rows = [("m", rng.randint(0, 1), round(rng.random(), 1)) for _ in range(400)]
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    got = metrics.auroc(_scored(spark, rows), ["model"]).first()["auc"]
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_single_class_gives_null(spark):
    df = _scored(spark, [("m", 0, 0.1), ("m", 0, 0.4)])
    assert metrics.auroc(df, ["model"]).first()["auc"] is None
    assert metrics.average_precision(df, ["model"]).first()["ap"] is None


def test_bunched_scores_spread_over_slices(spark):
    from wardgrid.operators.ranking import value_slices

    # 99 of 100 scores lie within 0.001 of each other.
    scores = [0.5 + i * 1e-8 if i % 100 else i / 50_000 for i in range(50_000)]
    df = spark.createDataFrame([("m", s) for s in scores], "model string, score double")
    rows = value_slices(df, ["model"], "score").select("score", "_slice").collect()
    sizes: dict[int, int] = {}
    for r in rows:
        sizes[r["_slice"]] = sizes.get(r["_slice"], 0) + 1
    assert len(rows) == 50_000 and max(sizes.values()) < 50_000 / 50
    order = [s for _, s in sorted((r["score"], r["_slice"]) for r in rows)]
    assert order == sorted(order)
