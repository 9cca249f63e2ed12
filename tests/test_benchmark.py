"""Task labels and class balance against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wardgrid.plans import benchmark as bm
from wardgrid.plans import benchmark_sql as sql


CASES = [
    (bm.label_mortality, sql.LABEL_MORTALITY_ROWS_SQL, ["stay_id", "label"]),
    (bm.label_onset_arf, sql.LABEL_ONSET_ARF_SQL, None),
    (bm.label_onset_shock, sql.LABEL_ONSET_SHOCK_SQL, None),
    (bm.class_balance, sql.CLASS_BALANCE_SQL, None),
]
IDS = ["label_mortality", "label_onset_arf", "label_onset_shock", "class_balance"]


@pytest.mark.parametrize("job,query,cols", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_small, job, query, cols):
    assert_same(job(spark, sf_small), duck(sf_small), query, cols)


@pytest.mark.parametrize("job,query,cols", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, query, cols):
    assert_same(job(spark, odd_root), duck(odd_root), query, cols)


def test_split_of_cohort(spark, sf_small):
    split = bm.split_stays(spark, sf_small)
    n = split.count()
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sizes.get("train", 0) == int(0.7 * n) and sizes.get("dev", 0) == int(0.1 * n)
    assert split.select("stay_id").distinct().count() == n


def test_resample_and_folds_jobs(spark, sf_small):
    import math

    from pyspark.sql import functions as F

    b = bm.Benchmark(spark, sf_small)
    train = b.task_rows().filter((F.col("task") == "mortality_24") & (F.col("split") == "train"))
    ids = {r["stay_id"] for r in train.collect()}
    draws = bm.balanced_resample(spark, sf_small).collect()
    n = len(ids)
    assert len(draws) == n and sorted(r["draw"] for r in draws) == list(range(n))
    assert {r["stay_id"] for r in draws} <= ids
    if len({r["label"] for r in train.collect()}) == 2:
        assert abs(sum(r["label"] for r in draws) / n - 0.5) <= 4 / math.sqrt(n)
    folds = bm.kfold_assign(spark, sf_small)
    sizes = {}
    for r in folds.groupBy("task", "fold").count().collect():
        sizes.setdefault(r["task"], []).append(r["count"])
    for task, s in sizes.items():
        total = sum(s)
        assert all(x in (total // 5, -(-total // 5)) for x in s), task


def test_run_benchmark_laws(spark, sf_small):
    rows = bm.run_benchmark(spark, sf_small).collect()
    assert len(rows) == 10
    assert {(r["task"], r["model"]) for r in rows} == {(t, m) for t, _, _ in bm.TASKS for m in bm.MODELS}
    for r in rows:
        assert r["n_pos_test"] <= r["n_test"]
        for c in ("test_auc", "test_ap", "cv_auc_mean"):
            assert r[c] is None or 0.0 <= r[c] <= 1.0
