"""Offset-source jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wardgrid.plans import offsets as off
from wardgrid.plans import offsets_sql as sql

CASES = [
    (off.cohort_offsets, sql.COHORT_OFFSETS_SQL),
    (off.stay_summary_offsets, sql.STAY_SUMMARY_OFFSETS_SQL),
    (off.parse_chart_text, sql.PARSE_CHART_TEXT_SQL),
    (off.vitals_offsets, sql.VITALS_OFFSETS_SQL),
    (off.labs_offsets, sql.LABS_OFFSETS_SQL),
    (off.blood_gas_offsets, sql.BLOOD_GAS_OFFSETS_SQL),
    (off.antibiotic_hours_offsets, sql.ANTIBIOTIC_HOURS_OFFSETS_SQL),
    (off.interval_attributes, sql.INTERVAL_ATTRIBUTES_SQL),
    (off.order_span_offsets, sql.ORDER_SPAN_OFFSETS_SQL),
    (off.zscore_transfer, sql.ZSCORE_TRANSFER_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, query):
    assert_same(job(spark, sf_small), duck(sf_small), query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, query):
    assert_same(job(spark, odd_root), duck(odd_root), query)


def test_strict_parse_examples(spark):
    from wardgrid.functions.parse import parse_strict

    # Made-up chart text covering the accepted and rejected forms.
    texts = ["98.6", "12.", "-3", ".5", "-", "", " 88", "88 bpm", "８８", "Unable to obtain", "7\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_strict("t")).collect()]
    assert got == [98.6, 12.0, -3.0, None, None, None, None, None, None, None, None, None]


def test_zscore_transfer_shape(spark, sf_small):
    df = off.zscore_transfer(spark, sf_small)
    grid = off.OffsetSource(spark, sf_small).time_grid
    assert df.count() == grid.count()
    assert df.columns[:4] == ["patientunitstayid", "hours_in", "heart_rate_mean", "heart_rate_count"]
    bad = df.filter("(spo2_mean IS NOT NULL) AND spo2_count = 0").count()
    assert bad == 0
