"""Model jobs on a small made-up training table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardgrid.operators import learning
from wardgrid.plans import benchmark
from wardgrid.plans.benchmark import MODELS, SEQ_FEATURES, Benchmark, Fitted

N = 60
TASKS = [task for task in benchmark.TASKS if task[0] in ("mortality_24", "arf_2", "shock_6")]


@pytest.fixture()
def made_up(spark, monkeypatch):
    """Tasks of 60 stays whose first feature tells the label; shock_6 has one class, and stays 50 to 59 only join mortality."""
    rng = np.random.default_rng(5)
    rows = []
    for task, _, thresh in TASKS:
        for stay in range(N if task == "mortality_24" else 50):
            x = rng.normal(size=len(SEQ_FEATURES) * thresh)
            label = 0 if task == "shock_6" else int(x[0] + rng.normal(scale=0.3) > 0)
            split = ("train", "train", "train", "dev", "test")[stay % 5]
            rows.append((task, stay, split, label, [float(v) for v in x]))
    flat = spark.createDataFrame(
        rows, "task string, stay_id long, split string, label int, features array<double>").persist()
    monkeypatch.setattr(benchmark, "TASKS", TASKS)
    monkeypatch.setattr(Benchmark, "flat", flat)
    monkeypatch.setattr(Benchmark, "task_rows", lambda self: flat.drop("features"))
    monkeypatch.setattr(Benchmark, "split", flat.select("stay_id", "split").distinct())
    monkeypatch.setattr(learning, "forest", lambda weight, n_trees=100, **kw: _forest(weight, n_trees=5, **kw))
    return {(r.task, r.stay_id): r for r in flat.collect()}


_forest = learning.forest


def test_logistic_models_are_optimal_and_reports_reuse_them(spark, made_up, scratch, monkeypatch):
    got = benchmark.train_logistic(spark, "unused", scratch).collect()
    assert len(got) == sum(len(SEQ_FEATURES) * t for _, _, t in TASKS) + len(TASKS)
    for task, _, thresh in TASKS:
        coef = {r.position: r.coef for r in got if r.task == task}
        if task == "shock_6":
            assert coef.pop(-1) is None and set(coef.values()) == {0.0}
            continue
        b, w = coef.pop(-1), np.array([coef[i] for i in range(len(SEQ_FEATURES) * thresh)])
        rows = [r for r in made_up.values() if r.task == task and r.split != "test"]
        x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
        s = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
        sign = 2 * y - 1
        pull = -s * sign / (1 + np.exp(sign * (x @ w + b)))
        value = 0.5 * w @ w + np.sum(s * np.logaddexp(0, -sign * (x @ w + b)))
        # The penalty makes the objective 1-strongly convex in w: the gradient bounds the distance to the minimum.
        assert abs(pull.sum()) < 1e-3 and np.sum((w + x.T @ pull) ** 2) / 2 < 1e-6 * value

    benchmark.train_forest(spark, "unused", scratch)
    fits = []
    fit = Benchmark.fit_task
    monkeypatch.setattr(Benchmark, "fit_task", lambda self, task, model, *a, **k: fits.append(task) or fit(self, task, model, *a, **k))
    ranks = benchmark.feature_importance(spark, "unused", scratch).collect()
    assert set(fits) == {"shock_6"}  # no model to save
    for task, _, thresh in TASKS:
        for model in MODELS:
            mine = sorted((r for r in ranks if (r.task, r.model) == (task, model)), key=lambda r: r["rank"])
            assert [r["rank"] for r in mine] == list(range(1, len(SEQ_FEATURES) + 1))
            assert mine == sorted(mine, key=lambda r: (-r.importance, r.feature))
    size = sum(abs(r.coef) for r in got if r.task == "arf_2" and r.position in (0, 1))
    assert [r.importance for r in ranks if (r.task, r.model, r.feature) == ("arf_2", "lr", SEQ_FEATURES[0])] == [
        pytest.approx(size)]


def test_benchmark_and_predictions(spark, made_up, scratch, monkeypatch):
    stays = spark.range(N).select(F.col("id").alias("stay_id"), F.col("id").alias("subject_id"), F.lit(50.0).alias("age"),
                                  F.lit("F").alias("gender"), F.lit(" made up ").alias("race"))
    monkeypatch.setattr(benchmark.TimestampedSource, "cohort", stays)
    results = {(r.task, r.model): r for r in benchmark.run_benchmark(spark, "unused", scratch).collect()}
    assert len(results) == len(TASKS) * len(MODELS)
    assert results["arf_2", "lr"].n_test == 10 and results["arf_2", "lr"].test_auc > 0.6
    assert results["shock_6", "rf"].cv_auc_mean is None
    fit = Benchmark.fit_task
    monkeypatch.setattr(Benchmark, "fit_task", lambda self, task, *a, **k: fit(self, task, *a, **k) if task == "shock_6" else 1 / 0)
    table = benchmark.prediction_table(spark, "unused", scratch).collect()
    assert sorted(r.stay_id for r in table) == list(range(4, N, 5))
    for r in table:
        for task, _, _ in TASKS:
            row = made_up.get((task, r.stay_id))
            assert r[f"{task}_label"] == (row and row.label)
            for model in MODELS:
                p = r[f"{task}_{model}"]
                assert p is None if row is None else 0 <= p <= 1
    written = spark.read.option("header", True).csv(f"{scratch}/prediction_table").collect()
    assert len(written) == len(table) and {r.race for r in written} == {" made up "}


def test_tuning_keeps_the_untuned_model(spark, made_up, scratch, monkeypatch):
    monkeypatch.setattr(benchmark, "TUNE_TRIALS", 2)
    b = Benchmark(spark, "unused", output_dir=scratch)
    before = b.fit_task("mortality_24", "lr").model.coefficients
    trials = benchmark.tune_model(spark, "unused", output_dir=scratch).collect()
    assert len(trials) == 4
    for model in MODELS:
        mine = [r for r in trials if r.model == model]
        assert [r.trial for r in mine if r.chosen] == [max(mine, key=lambda r: (r.cv_auc, -r.trial)).trial]
    assert np.allclose(b.saved_or_fitted("mortality_24", "lr").model.coefficients, before)


def test_cross_validation_uses_the_assigned_folds(spark, made_up, monkeypatch):
    seen = []

    def fit(self, model, train, **params):
        seen.append((train.first().task, frozenset(r.stay_id for r in train.collect())))
        return Fitted(None, 0.5)

    monkeypatch.setattr(Benchmark, "fit", fit)
    rows = benchmark.cross_validate(spark, "unused").collect()
    assert len(rows) == len(TASKS) * len(MODELS) and all(len(r.fold_auc) == 5 for r in rows)
    assert {r.cv_auc_mean for r in rows if r.task != "shock_6"} == {0.5}
    folds = benchmark.kfold_assign(spark, "unused").collect()
    for task, _, _ in TASKS:
        want = {frozenset(r.stay_id for r in folds if r.task == task and r.fold != k) for k in range(5)}
        assert {ids for t, ids in seen if t == task} == want


def test_reports_of_two_data_folders_are_kept_apart(spark):
    one, two = (Benchmark(spark, root) for root in ("/data/a", "/data/b"))
    assert one.output_dir != two.output_dir and one.model_dir != two.model_dir


def test_sequences_hold_the_grid_values(spark, sf_tiny):
    b = Benchmark(spark, sf_tiny)
    hourly = {(r.stay_id, r.hours_in): r for r in b.hourly_features.collect()}
    sequences = {r.stay_id: r.seq for r in b.sequences.collect()}
    assert sequences
    for (stay, hour), row in hourly.items():
        assert [series[hour] for series in sequences[stay]] == [row[f] for f in SEQ_FEATURES]
    for r in b.flat.collect():
        hours = int(r.task.split("_")[1])
        assert r.features == [v for series in sequences[r.stay_id] for v in series[:hours]]


def test_other_source_is_scored_on_every_split(spark, sf_small, monkeypatch):
    fits = []
    fit = Benchmark.fit
    monkeypatch.setattr(Benchmark, "fit", lambda self, model, train: fits.append(model) or fit(self, model, train))
    rows = benchmark.cross_source_eval(spark, sf_small).collect()
    assert sorted(fits) == sorted(MODELS)
    for model in MODELS:
        sizes = {r.scored_split: r.n for r in rows if r.model == model}
        assert sizes["all"] == sizes["train"] + sizes["dev"] + sizes["test"] > 0
    for r in rows:
        known = r.other_source_auc is not None and r.source_test_auc is not None
        assert r.auc_change == (r.other_source_auc - r.source_test_auc if known else None)


def test_test_and_fold_rows_are_scored_once(spark, made_up, scratch, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    class Counting(Fitted):
        def score(self, rows):
            @F.udf("double")
            def prob(stay_id):
                scored.add(1)
                return stay_id / N
            return rows.select("task", "stay_id", "split", "label", prob("stay_id").alias("prob"))

    monkeypatch.setattr(Benchmark, "fit", lambda self, model, train, **params: Counting(None))
    results = benchmark.run_benchmark(spark, "unused", scratch).collect()
    assert len(results) == len(TASKS) * len(MODELS)
    # Every row once: test rows under the task's model, the others in their fold.
    assert scored.value == len(made_up) * len(MODELS)
