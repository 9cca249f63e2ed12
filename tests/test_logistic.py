"""Logistic regression against the conditions of its optimum, and the number of jobs it takes."""

from __future__ import annotations

import numpy as np
import pytest

from wardgrid.operators import learning


@pytest.fixture(scope="module")
def series():
    """300 made-up rows of 40 values that drift by the hour, so that neighbours are nearly equal; one value is always 0."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 1)) * 3 + rng.normal(scale=0.1, size=(300, 40)).cumsum(1)
    x[:, 5] = 0
    y = (x[:, 0] + 4 * (x[:, 39] - x[:, 0]) + rng.normal(size=300) > 0).astype(int)
    return x, y, rng.uniform(0.5, 2, size=300)


@pytest.mark.parametrize("l1_ratio", [0.0, 0.3, 1.0])
def test_optimum_takes_few_jobs(spark, series, scratch, l1_ratio):
    x, y, s = series
    rows = spark.createDataFrame([(int(b), float(w), a.tolist()) for a, b, w in zip(x, y, s)],
                                 "label int, weight double, features array<double>")
    rows = rows.select("label", "weight", learning.to_vector()).repartition(3).persist()
    context, group = spark.sparkContext, f"logistic-{l1_ratio}"
    context.setJobGroup(group, "fit")
    model = learning.logistic("weight", 300, c=2.0, l1_ratio=l1_ratio).fit(rows)
    jobs = context.statusTracker().getJobIdsForGroup(group)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 60

    w, b = model.coefficients.toArray(), model.intercept
    pull = s * (1 / (1 + np.exp(-(x @ w + b))) - y) / s.sum()
    slope = x.T @ pull + (1 - l1_ratio) / 600 * w
    edge = l1_ratio / 600
    assert abs(pull.sum()) < 1e-6
    assert np.abs(slope + edge * np.sign(w))[w != 0].max() < 1e-6 and np.abs(slope[w == 0]).max(initial=0) <= edge + 1e-6

    model.write().overwrite().save(scratch)
    loaded = type(model).load(scratch)
    scored = [r.p for r in loaded.transform(rows).select(learning.positive_probability(rows).alias("p")).collect()]
    assert loaded.coefficients == model.coefficients and sorted(scored) == pytest.approx(sorted(1 / (1 + np.exp(-(x @ w + b)))))
