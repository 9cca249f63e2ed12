"""Specimen, coma, culture, treatment and comorbidity panels against their reference SQL, and the options and reports around them."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wardgrid.config import ExtractConfig
from wardgrid.plans import bedside, bedside_sql, diagnoses, profiling
from wardgrid.plans.offsets import OffsetSource
from wardgrid.sources.sinks import write_panel
from wardgrid.sources.tables import table_exists

CASES = [
    (bedside.specimen_panels, bedside_sql.SPECIMEN_PANELS_SQL),
    (bedside.coma_scores, bedside_sql.COMA_SCORES_SQL),
    (bedside.culture_grid_offsets, bedside_sql.CULTURE_GRID_OFFSETS_SQL),
    (bedside.intervention_matrix_offsets, bedside_sql.INTERVENTION_MATRIX_OFFSETS_SQL),
    (diagnoses.comorbidity_flags, bedside_sql.COMORBIDITY_FLAGS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, odd_root, job, query):
    for root in (sf_small, odd_root):
        assert_same(job(spark, root), duck(root), query)


def test_offset_cohort_keeps_to_its_group_and_ids(spark, sf_small):
    every = OffsetSource(spark, sf_small).cohort.select("patientunitstayid")
    groups = diagnoses.patient_groups_both_sources(spark, sf_small).where("source = 'offset'")
    for group in ("arf", "shock", "chf", "copd"):
        kept = {r[0] for r in OffsetSource(spark, sf_small, ExtractConfig(patient_group=group)).cohort.select("patientunitstayid").collect()}
        named = {r[0] for r in groups.where(groups.patient_group == group).select("stay_id").collect()}
        assert kept == named & {r[0] for r in every.collect()}
    one = every.first()[0]
    assert OffsetSource(spark, sf_small, ExtractConfig(custom_ids=(one,))).cohort.count() == 1


def test_reports_leave_out_missing_values(spark, scratch):
    # Made up for the test: a stay without length, and one outcome that never varies.
    rows = [(1, 0.5), (2, None), (3, 45.0)]
    spark.createDataFrame(rows, "stay_id long, los_icu double").write.parquet(f"{scratch}/icustay_detail.parquet")
    bins = {r.bin: r.n for r in profiling.histogram(spark, scratch).collect()}
    assert sum(bins.values()) == 2 and bins[0] == bins[19] == 1
    assert table_exists(spark, scratch, "icustay_detail") and not table_exists(spark, scratch, "absent")


def test_constant_outcomes_have_no_correlation(spark, monkeypatch):
    flags = profiling.TIMESTAMPED_OUTCOMES
    rows = [tuple(int(k == 0 and n % 2 == 0) for k in range(len(flags))) for n in range(6)]
    monkeypatch.setattr(profiling, "stay_summary_timestamped", lambda *_: spark.createDataFrame(rows, list(flags)))
    found = {(r.var_a, r.var_b): r["corr"] for r in profiling.correlation_matrix(spark, "").collect()}
    assert found.pop((flags[0], flags[0])) == pytest.approx(1.0)
    assert set(found.values()) == {None}


def test_split_panels_are_written_in_hour_order(spark, scratch):
    rows = [(s, h, "train" if s % 3 else "test") for s in range(9) for h in range(30)]
    write_panel(spark.createDataFrame(rows, "stay_id long, hours_in long, split string").repartition(5), f"{scratch}/panel", "stay_id", "split")
    parts = spark.read.parquet(f"{scratch}/panel").selectExpr("_metadata.file_path as f", "_metadata.row_index as i", "stay_id", "hours_in")
    files: dict[str, list] = {}
    for r in parts.orderBy("f", "i").collect():
        files.setdefault(r.f, []).append((r.stay_id, r.hours_in))
    assert all(rows == sorted(rows) for rows in files.values())
