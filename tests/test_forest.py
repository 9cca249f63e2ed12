"""Random forests grown partly over all partitions, and the small tables that training reads often."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardgrid.operators import learning
from wardgrid.operators.forest import Forest, ForestModel
from wardgrid.session import keep_small


@pytest.fixture(scope="module")
def rows(spark):
    """400 made-up rows whose label is told by features 0 and 3."""
    x = np.random.default_rng(3).normal(size=(400, 6))
    data = [(k, int(v[0] + v[3] > 0.3), 1.0 + k % 2, [float(a) for a in v]) for k, v in enumerate(x)]
    frame = spark.createDataFrame(data, "stay_id long, label int, weight double, features array<double>")
    return frame.select("stay_id", "label", "weight", learning.to_vector()).repartition(4, "stay_id").persist()


@pytest.mark.parametrize("node_bytes", [64 << 20, 6 * 60])
def test_trees_grow_out_whether_or_not_a_node_fits_one_task(spark, rows, scratch, node_bytes):
    forest = Forest("weight", n_trees=20, node_bytes=node_bytes)
    model = forest.fit(rows)
    scored = model.transform(rows)
    found = scored.select("stay_id", "label", learning.positive_probability(scored).alias("p")).toPandas().sort_values("stay_id")
    assert ((found.p > 0.5) == (found.label == 1)).mean() > 0.98
    for tree in model.trees:
        leaves = tree.feature < 0
        assert len(tree.feature) > 15 and leaves.sum() == (~leaves).sum() + 1
        assert np.isin(tree.value[leaves], (0, 1)).mean() > 0.9
        assert sorted([*tree.left[~leaves], *tree.left[~leaves] + 1]) == list(range(1, len(tree.feature)))
    assert set(np.argsort(-model.importances)[:2]) == {0, 3} and model.importances.sum() == pytest.approx(1)

    model.save(spark, scratch)
    loaded = ForestModel.load(spark, scratch)
    again = forest.fit(rows.repartition(3))
    for other in (loaded, again):
        assert all(np.array_equal(a, b) for one, two in zip(model.trees, other.trees) for a, b in zip(one, two))


def test_kept_tables_do_not_start_a_task_for_each_shuffle_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        kept = keep_small(spark.range(1000).groupBy((F.col("id") % 100).alias("stay_id")).count())
        assert kept.count() == 100 and kept.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        # A coalesce would make one task hold the memory of many shuffle partitions at once.
        assert "Coalesce " not in kept._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
