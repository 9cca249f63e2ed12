"""Cleaning the wide hourly panel: outlier masking, scaling, imputation,
observation masks and one-hot columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def mask_outliers(wide: DataFrame, high: Mapping[str, float], low: Mapping[str, float],
                  variables: Sequence[str]) -> DataFrame:
    """Where ``<var>_mean`` is strictly outside its bound, NULL the mean, 0 the count.

    Rows stay; a value equal to a bound is kept.
    """
    replace = {}
    for v in variables:
        m = F.col(f"{v}_mean")
        bad = F.lit(False)
        if v in high:
            bad = bad | (m > F.lit(float(high[v])))
        if v in low:
            bad = bad | (m < F.lit(float(low[v])))
        bad = F.coalesce(bad, F.lit(False))
        replace[f"{v}_mean"] = F.when(bad, F.lit(None).cast("double")).otherwise(m)
        replace[f"{v}_count"] = F.when(bad, F.lit(0).cast("long")).otherwise(F.col(f"{v}_count"))
    return wide.select(*[replace[c].alias(c) if c in replace else F.col(c) for c in wide.columns])


def fit_scaler(wide: DataFrame, variables: Sequence[str]) -> DataFrame:
    """(variable, n, mean, std): count, mean and sample std of non-NULL ``<var>_mean``.

    One pass with partial aggregation; the result has one row per variable.
    """
    aggs = []
    for v in variables:
        m = F.col(f"{v}_mean")
        aggs += [F.count(m).alias(f"{v}__n"), F.avg(m).alias(f"{v}__mean"),
                 F.stddev_samp(m).alias(f"{v}__std")]
    one = wide.agg(*aggs)
    rows = [F.struct(F.lit(v).alias("variable"), F.col(f"{v}__n").alias("n"),
                     F.col(f"{v}__mean").alias("mean"),
                     F.when(F.col(f"{v}__n") >= 2, F.col(f"{v}__std")).alias("std"))
            for v in variables]
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def collect_stats(stats: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Bring the fitted statistics to the driver: one row per catalogue
    variable, so the size is fixed by the catalogue, not by the data."""
    return {r["variable"]: (r["mean"], r["std"]) for r in stats.select("variable", "mean", "std").collect()}


def zscore(wide: DataFrame, stats: Mapping[str, tuple[float | None, float | None]],
           variables: Sequence[str], names: Mapping[str, str] | None = None) -> DataFrame:
    """``(x - mean) / std`` on each ``<var>_mean``; NULL or zero std gives NULL.

    ``names`` maps a column variable to the statistics' variable name (used to
    scale one source with another source's statistics).  The statistics are
    literals, so the projection stays inside generated code.
    """
    replace = {}
    for v in variables:
        mean, std = stats.get((names or {}).get(v, v), (None, None))
        col = F.col(f"{v}_mean")
        if mean is None or std is None or std == 0:
            replace[f"{v}_mean"] = F.lit(None).cast("double")
        else:
            replace[f"{v}_mean"] = (col - F.lit(float(mean))) / F.lit(float(std))
    return wide.select(*[replace[c].alias(c) if c in replace else F.col(c) for c in wide.columns])


def impute(wide: DataFrame, stay: str, order: str, variables: Sequence[str],
           stay_mean_fill: bool = True, suffix: str = "_mean", masks: bool = False) -> DataFrame:
    """Forward fill within the stay, then the stay's mean of observed values,
    then 0.  All variables share one window sort per stay; stays are bounded
    by the length-of-stay limit, so no window partition grows with the data.
    ``masks`` adds the columns of ``observation_mask``.
    """
    ordered = Window.partitionBy(stay).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(stay)
    cols = [F.col(stay), F.col(order)]
    for v in variables:
        x = F.col(f"{v}{suffix}")
        filled = [x, F.last(x, ignorenulls=True).over(ordered)]
        if stay_mean_fill:
            filled.append(F.avg(x).over(whole))
        filled.append(F.lit(0.0))
        cols.append(F.coalesce(*filled).alias(v))
    return wide.select(*cols, *(_mask_columns(variables) if masks else []))


def _mask_columns(variables: Sequence[str]) -> list:
    return [F.when(F.col(f"{v}_count") > 0, 1).otherwise(0).cast("int").alias(f"{v}_mask") for v in variables]


def observation_mask(wide: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """``<var>_mask`` = 1 where ``<var>_count`` > 0, else 0."""
    return wide.select(*keys, *_mask_columns(variables))


def one_hot(col: str, values: Sequence[str]) -> list:
    """One 0/1 column per fixed value; NULL gives all zeros; unseen values still get a column."""
    return [F.when(F.col(col) == F.lit(v), 1).otherwise(0).cast("int").alias(v) for v in values]


def fit_long(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, n, mean, std) of the non-NULL ``value`` of long rows."""
    return rows.groupBy(*keys).agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
