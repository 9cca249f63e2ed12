"""Timestamped-source jobs against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wardgrid.plans import timestamped as ts
from wardgrid.plans import timestamped_sql as sql

CASES = [
    (ts.readmission_flag, sql.READMISSION_FLAG_SQL),
    (ts.cohort_timestamped, sql.COHORT_TIMESTAMPED_SQL),
    (ts.time_grid, sql.TIME_GRID_SQL),
    (ts.static_table_timestamped, sql.STATIC_TABLE_TIMESTAMPED_SQL),
    (ts.vitals_per_charttime, sql.VITALS_PER_CHARTTIME_SQL),
    (ts.bucket_stats, sql.BUCKET_STATS_SQL),
    (ts.hourly_vital_grid, sql.HOURLY_VITAL_GRID_SQL),
    (ts.mask_outliers, sql.MASK_OUTLIERS_SQL),
    (ts.observation_mask, sql.OBSERVATION_MASK_SQL),
    (ts.fit_scaler, sql.FIT_SCALER_SQL),
    (ts.ventilation_hours, sql.VENTILATION_HOURS_SQL),
    (ts.vasoactive_hours, sql.VASOACTIVE_HOURS_SQL),
    (ts.transfusion_hours, sql.TRANSFUSION_HOURS_SQL),
    (ts.heparin_hours, sql.HEPARIN_HOURS_SQL),
    (ts.bolus_fluid_hours, sql.BOLUS_FLUID_HOURS_SQL),
    (ts.chemistry_per_specimen, sql.CHEMISTRY_PER_SPECIMEN_SQL),
    (ts.culture_features, sql.CULTURE_FEATURES_SQL),
    (ts.patient_group_ids, sql.PATIENT_GROUP_IDS_SQL),
    (ts.stays_without_events, sql.STAYS_WITHOUT_EVENTS_SQL),
    (ts.item_lookup, sql.ITEM_LOOKUP_SQL),
    (ts.blood_count_per_specimen, sql.BLOOD_COUNT_PER_SPECIMEN_SQL),
    (ts.chart_lab_extra, sql.CHART_LAB_EXTRA_SQL),
    (ts.pool_variables, sql.POOL_VARIABLES_SQL),
    (ts.culture_grid, sql.CULTURE_GRID_SQL),
    (ts.intervention_matrix, sql.INTERVENTION_MATRIX_SQL),
    (ts.zscore, sql.ZSCORE_SQL),
    (ts.impute, sql.IMPUTE_SQL),
    (ts.key_set_check, sql.KEY_SET_CHECK_SQL),
    (ts.hourly_lab_grid, sql.HOURLY_LAB_GRID_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, query):
    assert_same(job(spark, sf_small), duck(sf_small), query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, query):
    assert_same(job(spark, odd_root), duck(odd_root), query)


def test_grid_laws(spark, sf_small):
    src = ts.TimestampedSource(spark, sf_small)
    grid = src.hourly_vital_grid
    static = src.static_table
    expected = static.selectExpr("sum(max_hours + 1) AS n").first()["n"]
    assert grid.count() == expected
    assert grid.select("stay_id", "hours_in").distinct().count() == expected
    for v in ts.VITALS:
        bad = grid.filter(f"({v}_mean IS NULL) <> ({v}_count = 0) OR {v}_count < 0").count()
        assert bad == 0, v
    assert src.key_set_check().count() == 0
    assert static.filter("max_hours < 24 OR max_hours > 240").count() == 0


def test_lab_grid_laws(spark, sf_small):
    src = ts.TimestampedSource(spark, sf_small)
    labs = src.lab_grid
    assert labs.count() == src.time_grid.count()
    pooled = {(r["stay_id"], r["hours_in"], r["variable"]): r["count"] for r in src.pooled_variables.collect()}
    for r in labs.collect():
        for v in ts.POOLED_LABS:
            mean, count = r[f"{v}_mean"], r[f"{v}_count"]
            assert (mean is None) == (count == 0)
            if count:
                assert pooled[(r["stay_id"], r["hours_in"], v)] == count


def test_readmission_across_slices_matches_pairs(spark):
    import datetime as dt

    from wardgrid.plans.timestamped import readmission_flags

    # Made-up stays: one subject with many stays over two years, gaps that
    # cross slice edges, equal times and an open stay.
    base = dt.datetime(2130, 1, 1)
    rows, sid = [], 1
    for k in range(40):
        start = base + dt.timedelta(days=17 * k + (k % 3))
        end = start + dt.timedelta(days=2 + k % 4)
        rows.append((sid, 7, start, end if k != 5 else None))
        sid += 1
    rows.append((sid, 7, rows[3][3], rows[3][3] + dt.timedelta(days=1)))
    rows.append((sid + 1, 8, base, base + dt.timedelta(days=1)))
    df = spark.createDataFrame(rows, "stay_id long, subject_id long, icu_intime timestamp_ntz, "
                                     "icu_outtime timestamp_ntz")
    got = {r["stay_id"]: (r["next_stay_id"], r["readmission_30"]) for r in readmission_flags(df).collect()}
    for s, subj, i, o in rows:
        cands = [(o2, i2, s2) for s2, j, i2, o2 in rows if j == subj and o2 is not None and o is not None and i2 > o]
        best = min(cands) if cands else None
        flag = int(best is not None and (best[1] - o) <= dt.timedelta(days=30))
        assert got[s] == ((best[2] if best else None), flag), s
