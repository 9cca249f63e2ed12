"""Exact, repeatable ranks without a single-partition window.

A global ``row_number`` over all rows would pull everything into one task.
Instead each row gets a 64-bit hash; rows are ranked inside coarse slices of
the hash range (the top bits, so slices are ordered and near-equal in size),
and each slice's offset comes from a small table of slice counts.  The rank
depends only on the seed and the ids, never on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLICE_BITS = 10
VALUE_SLICES = 1 << SLICE_BITS


def seeded_hash(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def exact_rank(df: DataFrame, groups: Sequence[str], order: Column, tiebreak: Sequence[str],
               rank: str = "rank", total: str | None = None, slice_bits: int = SLICE_BITS) -> DataFrame:
    """Add a 0-based rank by (order, tiebreak) within ``groups``.

    ``order`` must be a long spread evenly over its range (a hash); the slice
    is its top ``slice_bits`` bits, which keeps the order.  With ``total``,
    also add the group's row count.
    """
    x = df.withColumn("_ord", order).withColumn("_slice", F.shiftright(F.col("_ord"), 64 - slice_bits))
    counts = x.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"))
    local = Window.partitionBy(*groups, "_slice").orderBy("_ord", *tiebreak)
    ranked = (x.join(offsets, [*groups, "_slice"])
              .withColumn(rank, (F.row_number().over(local) - 1 + F.col("_offset")).cast("long")))
    if total:
        ranked = ranked.withColumn(total, F.col("_total").cast("long"))
    return ranked.drop("_ord", "_slice", "_offset", "_total")


def value_slices(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Add ``_slice``: ordered runs of each group's distinct values, near-equal in length however they bunch.

    Up to 1,023 values picked by their hash cut a group.  The pick depends on
    the values alone, so every evaluation of the plan finds the same slices.
    """
    h = F.xxhash64(value)
    picks = df.groupBy(*groups, F.pmod(h, F.lit(VALUE_SLICES - 1)).alias("_h")).agg(
        F.min(F.struct(h.alias("h"), F.col(value).alias("v"))).alias("_pick"))
    cuts = picks.groupBy(*groups).agg(F.sort_array(F.collect_list("_pick.v")).alias("_cuts"))
    # Binary search for the number of cuts below the value; places past the last cut give NULL, thus no step.
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(SLICE_BITS))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(F.col("_cuts"), at + step - 1) < F.col(value), step).otherwise(0))
    return df.join(cuts, list(groups)).withColumn("_slice", below).drop("_cuts")
