"""Profiling operators: null counts, grain checks, summaries and exact quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardgrid.operators.ranking import value_slices

TOP_SLICES = 64


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, data_type, n_rows, n_null, pct_null) in one pass."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.sum(F.col(c).isNull().cast("long")).alias(f"_null_{i}") for i, c in enumerate(cols)])
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                              F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(cols)])
    return one.select(F.col("_n").alias("n_rows"), F.explode(rows).alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", "r.data_type", F.col("n_rows").cast("long"),
        F.coalesce(F.col("r.n_null"), F.lit(0)).cast("long").alias("n_null"),
        F.round(F.try_divide(F.col("r.n_null") * 100.0, F.col("n_rows")), 2).alias("pct_null"))


def grain(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows against exact distinct key tuples (NULL counts as a value).

    One aggregation chain: rows per key tuple, then the sum of those counts
    (all rows) and their number (distinct keys).
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    rows = per_key.agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
    return rows.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                       F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                       F.col("n_keys").cast("long"),
                       (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_keys")).cast("long").alias("n_extra"))


def exact_quantiles(values: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n - 1) q, per group.

    Values are first reduced to (value, count) pairs; cumulative counts come
    from slices of the distinct values plus a window in each slice, so no group is sorted whole in one task.  The handful of
    target ranks per group then meet the cumulative table in a join.
    Output: (groups, q, quantile).
    """
    v = values.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    counts = v.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    stats = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    x = value_slices(counts, groups, value)
    totals = x.groupBy(*groups, "_slice").agg(F.sum("_c").alias("_st"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_slice", F.coalesce(F.sum("_st").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*groups, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = (x.join(offsets, [*groups, "_slice"])
           .withColumn("_incl", F.sum("_c").over(w) + F.col("_off"))
           .withColumn("_excl", F.col("_incl") - F.col("_c")))
    targets = stats.select(*groups, "_n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    targets = targets.withColumn("_pos", (F.col("_n") - 1) * F.col("q"))
    ends = targets.select(*groups, "q", "_pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.floor("_pos").cast("long").alias("r")),
        F.struct(F.lit("hi").alias("end"), F.ceil("_pos").cast("long").alias("r")))).alias("_e"))
    ends = ends.select(*groups, "q", "_pos", "_e.end", "_e.r")
    hit = ends.join(cum.select(*groups, value, "_excl", "_incl"), list(groups)).filter(
        (F.col("r") >= F.col("_excl")) & (F.col("r") < F.col("_incl")))
    piv = hit.groupBy(*groups, "q", "_pos").agg(
        F.max(F.when(F.col("end") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("end") == "hi", F.col(value))).alias("_vhi"))
    frac = F.col("_pos") - F.floor("_pos")
    return piv.select(*groups, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("quantile"))


def top_values(long: DataFrame, groups: Sequence[str], value: str, k: int) -> DataFrame:
    """(groups, rank, value, n): the k most frequent non-NULL values, ties by value."""
    counts = long.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    # Top k inside hash slices of the values first, then across the slice
    # winners, so no task ranks every distinct value of a column.
    order = [F.col("n").desc(), F.col(value).asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64(F.col(value)), F.lit(TOP_SLICES)))
    local = Window.partitionBy(*groups, "_slice").orderBy(*order)
    winners = sliced.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_r", "_slice")
    w = Window.partitionBy(*groups).orderBy(*order)
    return winners.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
