"""Splits, folds, labels, weights, resampling and fitted models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardgrid.operators import learning, metrics


def _ids(spark, n, parts=3):
    return spark.range(1000, 1000 + n).withColumnRenamed("id", "stay_id").repartition(parts)


def test_split_sizes_and_repeatability(spark):
    got = learning.split_by_hash(_ids(spark, 25), "stay_id", 41)
    sizes = {r["split"]: r["count"] for r in got.groupBy("split").count().collect()}
    assert sizes == {"train": 17, "dev": 2, "test": 6}
    again = learning.split_by_hash(_ids(spark, 25, parts=7), "stay_id", 41)
    assert sorted(got.collect()) == sorted(again.collect())
    other = learning.split_by_hash(_ids(spark, 25), "stay_id", 7)
    assert sorted(got.collect()) != sorted(other.collect())


def test_split_exact_for_many_sizes(spark):
    for n in (1, 2, 9, 10, 33, 1000):
        got = learning.split_by_hash(_ids(spark, n), "stay_id", 41)
        sizes = {r["split"]: r["count"] for r in got.groupBy("split").count().collect()}
        assert sizes.get("train", 0) == int(0.7 * n)
        assert sizes.get("dev", 0) == int(0.1 * n)
        assert sum(sizes.values()) == n


def test_folds_near_equal(spark):
    rows = _ids(spark, 103).withColumn("task", F.lit("t")).withColumn("label", (F.col("stay_id") % 3 == 0).cast("int"))
    folds = learning.assign_folds(rows, ["task"], "stay_id", 5, 42)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert sorted(sizes) == [20, 20, 21, 21, 21]
    strat = learning.assign_folds(rows, ["task", "label"], "stay_id", 5, 42)
    for label in (0, 1):
        s = [r["count"] for r in strat.filter(F.col("label") == label).groupBy("fold").count().collect()]
        assert max(s) - min(s) <= 1


def test_onset_label_example(spark):
    stays = spark.createDataFrame([(1, 30), (2, 30), (3, 30), (4, 1)], "stay_id long, n_hours long")
    onsets = spark.createDataFrame([(1, 5), (2, 6)], "stay_id long, onset_hour long")
    got = {r["stay_id"]: r["label"] for r in learning.onset_label(onsets, stays, "stay_id", 2, 4).collect()}
    assert got == {2: 1, 3: 0}


def test_class_weights_law(spark):
    rows = spark.createDataFrame([("t", 0)] * 9 + [("t", 1)] * 3, "task string, label int")
    w = learning.class_weights(rows, ["task"]).collect()
    assert sum(r["weight"] * r["n_class"] for r in w) == pytest.approx(12)


def test_balanced_draws(spark):
    rows = spark.createDataFrame([(i, 1 if i < 40 else 0) for i in range(400)], "stay_id long, label int")
    n = 400
    draws = learning.balanced_draws(spark, rows, "stay_id", n, 3)
    got = draws.collect()
    assert len(got) == n and sorted(r["draw"] for r in got) == list(range(n))
    share = sum(r["label"] for r in got) / n
    assert abs(share - 0.5) <= 4 / math.sqrt(n)


def _planted(spark, n=300, d=6, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.7, size=n) > 0.8).astype(int)
    rows = [("t", i, "train", int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "task string, stay_id long, split string, label int, features array<double>")
    return df, x, y


def test_logistic_reaches_the_weighted_optimum(spark):
    df, x, y = _planted(spark)
    w = learning.class_weights(df, ["task"])
    data = df.join(w.select("task", "label", "weight"), ["task", "label"]).select("label", "weight",
                                                                                 learning.to_vector())
    model = learning.logistic("weight", len(y)).fit(data)
    coef, b = model.coefficients.toArray(), model.intercept
    n_pos = y.sum()
    s = np.where(y == 1, len(y) / (2 * n_pos), len(y) / (2 * (len(y) - n_pos)))
    ys = np.where(y == 1, 1.0, -1.0)

    def objective(wv, bv):
        return 0.5 * wv @ wv + np.sum(s * np.logaddexp(0, -ys * (x @ wv + bv)))

    best = objective(coef, b)
    z = -ys * (x @ coef + b)
    sig = 1 / (1 + np.exp(-z))
    grad_w = coef + x.T @ (s * sig * -ys)
    grad_b = np.sum(s * sig * -ys)
    assert np.linalg.norm(np.append(grad_w, grad_b)) / max(1.0, abs(best)) < 1e-3
    for _ in range(20):
        step = np.random.default_rng(1).normal(scale=1e-3, size=len(coef))
        assert objective(coef + step, b) >= best * (1 - 1e-6)


def test_models_find_planted_signal(spark):
    df, _, _ = _planted(spark, n=400, seed=2)
    train = df.filter(F.col("stay_id") < 300)
    test = df.filter(F.col("stay_id") >= 300)
    w = learning.class_weights(train, ["task"]).select("task", "label", "weight")
    data = train.join(w, ["task", "label"]).select("label", "weight", learning.to_vector())
    for est in (learning.logistic("weight", 300), learning.forest("weight", n_trees=30, max_depth=10)):
        pred = est.fit(data).transform(test.select("task", "stay_id", "label", learning.to_vector()))
        scored = pred.select("task", "label", learning.positive_probability(pred).alias("score"))
        assert metrics.auroc(scored, ["task"]).first()["auc"] > 0.75


def test_sequence_laws(spark, sf_small):
    from wardgrid.plans.benchmark import SEQ_FEATURES, Benchmark

    b = Benchmark(spark, sf_small)
    for r in b.sequences.collect():
        assert len(r["seq"]) == len(SEQ_FEATURES)
        assert all(len(a) == r["n_hours"] for a in r["seq"])
        assert all(v is not None for a in r["seq"] for v in a)
    for r in b.flat.collect():
        thresh = int(r["task"].split("_")[1])
        assert len(r["features"]) == len(SEQ_FEATURES) * thresh
    pad = b.pad().collect()
    longest = max(len(r["pad_mask"]) for r in pad)
    assert all(len(r["pad_mask"]) == longest for r in pad)
