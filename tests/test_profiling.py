"""Profiling reports against reference SQL and brute-force checks."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wardgrid.plans import profiling as pr
from wardgrid.plans import profiling_sql as sql

CASES = [
    (pr.stay_summary_timestamped, sql.STAY_SUMMARY_TIMESTAMPED_SQL, None),
    (pr.group_size_summary, sql.GROUP_SIZE_SUMMARY_SQL, None),
    (pr.rate_by_group, sql.RATE_BY_GROUP_SQL, None),
    (pr.histogram, sql.HISTOGRAM_SQL, None),
    (pr.flag_burden, sql.FLAG_BURDEN_SQL, None),
    (pr.age_bands, sql.AGE_BANDS_SQL, None),
    (pr.date_features, sql.DATE_FEATURES_SQL, None),
    (pr.top_k_values, sql.TOP_K_VALUES_SQL, None),
    (pr.numeric_summary, sql.NUMERIC_SUMMARY_SQL, None),
    (pr.categorical_summary, sql.CATEGORICAL_SUMMARY_SQL, None),
    (pr.correlation_matrix, sql.CORRELATION_MATRIX_SQL, None),
    (pr.outcome_prevalence, sql.OUTCOME_PREVALENCE_SQL, None),
    (pr.source_comparison, sql.SOURCE_COMPARISON_SQL, None),
    (pr.intervention_coverage, sql.INTERVENTION_COVERAGE_SQL, None),
    (pr.variable_coverage, sql.VARIABLE_COVERAGE_SQL, None),
]


@pytest.mark.parametrize("job,query,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, query, cols):
    assert_same(job(spark, sf_small), duck(sf_small), query, cols)


@pytest.mark.parametrize("job,query,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, query, cols):
    assert_same(job(spark, odd_root), duck(odd_root), query, cols)


def test_grain_check_subset(spark, sf_small):
    got = {(r["table_name"], r["key_columns"]): (r["n_rows"], r["n_keys"]) for r in pr.grain_check(spark, sf_small).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck(sf_small).sql(sql.GRAIN_CHECK_SQL).fetchall()}
    for k, v in want.items():
        assert got[k] == v, k


def test_missingness_brute_force(spark, sf_small):
    import pyarrow.parquet as pq

    rows = pr.missingness(spark, sf_small).collect()
    got = {(r["table_name"], r["column_name"]): r["n_null"] for r in rows}
    table = pq.read_table(f"{sf_small}/chartevents.parquet")
    for name in table.column_names:
        assert got[("chartevents", name)] == table.column(name).null_count
    assert {r["data_type"] for r in rows if r["table_name"] == "chartevents" and r["column_name"] == "charttime"} == {
        "timestamp_ntz"}


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from wardgrid.operators.profile import exact_quantiles

    rng = np.random.default_rng(1)
    vals = [float(x) for x in rng.integers(0, 50, 333)] + [None]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    got = {r["q"]: r["quantile"] for r in exact_quantiles(df, ["g"], "v", (0.1, 0.25, 0.5, 0.9)).collect()}
    clean = np.array([v for v in vals if v is not None])
    for q, v in got.items():
        assert v == pytest.approx(float(np.quantile(clean, q)))


def test_approx_quantiles_within_rank_error(spark, sf_small):
    from wardgrid.plans.timestamped import TimestampedSource

    stats = TimestampedSource(spark, sf_small).bucket_stats
    for r in pr.approx_variable_quantiles(spark, sf_small).collect():
        vals = sorted(x["mean"] for x in stats.filter(stats.variable == r["variable"]).select("mean").collect())
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            import math
            target = math.ceil(q * n)
            lo = sum(1 for v in vals if v < got) + 1
            hi = sum(1 for v in vals if v <= got)
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n
