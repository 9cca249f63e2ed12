"""The per-stay time grid and moving data onto it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_grid(stays: DataFrame, keys: Sequence[str], max_bucket: str,
              bucket: str = "hours_in") -> DataFrame:
    """One row per stay and bucket 0..max_bucket inclusive.

    A stay with a negative or NULL last bucket gets no rows (``sequence``
    would otherwise count down).  The grid is bounded per stay by the
    length-of-stay limit, so the explode never fans out without bound.
    """
    last = F.col(max_bucket).cast("long")
    return (stays.filter(last >= 0)
            .select(*keys, F.explode(F.sequence(F.lit(0).cast("long"), last)).alias(bucket)))


def align_to_grid(grid: DataFrame, values: DataFrame, keys: Sequence[str],
                  fill: Mapping[str, object] | None = None) -> DataFrame:
    """Left-join values onto the grid: empty buckets appear, off-grid ones drop.

    ``fill`` gives the value of a column in an empty bucket (counts and flags
    become 0; means stay NULL).
    """
    joined = grid.join(values, list(keys), "left")
    if not fill:
        return joined
    cols = []
    for name in joined.columns:
        if name in fill:
            cols.append(F.coalesce(F.col(name), F.lit(fill[name])).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def bucket_pivot(long_stats: DataFrame, keys: Sequence[str], variable: str,
                 variables: Sequence[str], stats: Sequence[str] = ("mean", "count")) -> DataFrame:
    """Long (keys, variable, stat...) rows to wide ``<var>_<stat>`` columns.

    The variable list is explicit, so no job runs to discover pivot values,
    and the result is built in one aggregation.
    """
    aggs: list[Column] = []
    for v in variables:
        for s in stats:
            aggs.append(F.max(F.when(F.col(variable) == F.lit(v), F.col(s))).alias(f"{v}_{s}"))
    return long_stats.groupBy(*keys).agg(*aggs)
