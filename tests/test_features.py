"""Hourly lab and bedside grids against reference SQL, and the laws of the whole feature table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wardgrid.plans import features, features_sql
from wardgrid.plans.offsets import OffsetSource
from wardgrid.plans.timestamped import TimestampedSource

CASES = [
    (features.lab_grid_full, features_sql.LAB_GRID_FULL_SQL),
    (features.lab_grid_offsets, features_sql.LAB_GRID_OFFSETS_SQL),
    (features.bedside_grid, features_sql.BEDSIDE_GRID_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_grids_match_reference_sql(spark, sf_tiny, odd_root, job, query):
    for root in (sf_tiny, odd_root):
        assert_same(job(spark, root), duck(root), query)


def test_feature_table_holds_every_variable_of_both_sources(spark, sf_tiny, scratch):
    table = features.hourly_feature_table(spark, sf_tiny, f"{scratch}/features").persist()
    hours = table.select("source", "stay_id", "hours_in").distinct().count()
    assert len(set(features.VARIABLES)) == 116
    assert table.count() == hours * 116 == table.select("source", "stay_id", "hours_in", "variable").distinct().count()
    assert table.where((F.col("mask") == 0) != F.col("value").isNull()).count() == 0
    recorded = table.where(~F.col("variable").isin(list(features.MEASURED)))
    assert_same(recorded, duck(sf_tiny), features_sql.RECORDED_FEATURES_SQL)


def test_feature_rows_come_in_order_of_stay_and_hour(spark, sf_tiny):
    for rows in features.feature_rows(TimestampedSource(spark, sf_tiny), OffsetSource(spark, sf_tiny)).values():
        placed = rows.where("variable in ('heart_rate', 'sodium', 'vent')").select(
            F.spark_partition_id().alias("part"), "variable", "stay_id", "hours_in").collect()
        by_part, homes = {}, {}
        for r in placed:
            by_part.setdefault((r.part, r.variable), []).append((r.stay_id, r.hours_in))
            homes.setdefault((r.stay_id, r.variable), set()).add(r.part)
        assert all(hours == sorted(hours) for hours in by_part.values()) and all(len(parts) == 1 for parts in homes.values())


def test_gaps_are_filled_before_an_hour_becomes_a_row_for_each_variable(spark):
    rows = []
    for part, names in features.PARTS.items():
        for hour, value in enumerate((None, 3.0, None)):
            values = [None] * (len(names) - 1) + [value]
            rows.append((1, hour, part, values, [int(v is not None) for v in values]))
    hours = spark.createDataFrame(rows, "stay_id long, hours_in long, part string, values array<double>, masks array<int>")
    stats = {v: (1.0, 2.0) for v in features.MEASURED}
    filled = features.without_gaps(hours, stats)
    found = {}
    for r in filled.orderBy("hours_in").collect():
        found.setdefault(r.variable, []).append((r.value, r["mask"]))
    assert found.keys() == set(features.VARIABLES)
    for names in features.PARTS.values():
        seen = [(1.0, 0), (1.0, 1), (1.0, 0)] if names[-1] in features.MEASURED else [(0.0, 0), (3.0, 1), (0.0, 0)]
        assert found[names[-1]] == seen and found[names[0]] == [(0.0, 0)] * 3
    steps = filled._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for i, line in enumerate(steps):
        if line.lstrip(" :+-").startswith(("Window", "Sort", "Repartition")):
            assert not any("Generate" in below and depth(below) > depth(line) for below in steps[i + 1:i + 8])


def test_drift_follows_from_the_feature_table(spark, sf_tiny, scratch):
    rows = features.hourly_feature_table(spark, sf_tiny, f"{scratch}/features").where("variable in ('heart_rate', 'sodium')").toPandas()
    drift = {r.variable: r for r in features.feature_drift(spark, sf_tiny).collect()}
    assert set(drift) == set(features.MEASURED)
    for name, found in rows.groupby("variable"):
        ts, off = (found[found.source == s].value for s in ("timestamped", "offset"))
        want = (off.mean() - ts.mean()) / math.sqrt((ts.var() + off.var()) / 2)
        assert drift[name].std_diff == pytest.approx(want)
        assert drift[name].off_measured_pct == pytest.approx(100 * off.notna().mean())
    assert drift["plateau_pressure"].off_measured_pct == 0 and drift["plateau_pressure"].std_diff is None
