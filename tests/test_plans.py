"""Physical plans of the batch queries: no Python UDFs on rows, no cartesian
products, no window that gathers a whole table into one partition, and scans
that read only the needed columns."""

from __future__ import annotations

import pytest

from wardgrid.plans import offsets, timestamped
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf_tiny):
    plan = _plan(timestamped.vitals_per_charttime(spark, sf_tiny))
    scans = [line for line in plan.splitlines() if "chartevents" in line and "FileScan" in line]
    assert scans
    for line in scans:
        assert "caregiver_id" not in line and "storetime" not in line
        assert "PushedFilters: [IsNotNull(stay_id)" in line
