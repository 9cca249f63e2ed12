"""Model-ready tables, training sequences, task labels and transfer between sources, and the timeline of stays."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from wardgrid.plans import features, timeline
from wardgrid.plans.benchmark import split_stays
from wardgrid.plans.timestamped import TimestampedSource, impute


def test_timeline_matches_reference_sql(spark, sf_tiny, odd_root):
    for root in (sf_tiny, odd_root):
        assert_same(timeline.stay_timeline(spark, root), duck(root), timeline.STAY_TIMELINE_SQL)


def test_treatments_need_their_tables(spark, sf_tiny, scratch):
    import os

    for name in os.listdir(sf_tiny):
        if name != "inputevents.parquet":
            os.symlink(f"{sf_tiny}/{name}", f"{scratch}/{name}")
    with pytest.raises(Exception, match="inputevents"):
        TimestampedSource(spark, scratch).intervention_matrix.count()
