"""Measurements: validity rules, per-time pivots, bucket statistics, pooling,
revision handling and last values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One source of a variable: which rows, which value, which valid range.

    ``match`` builds the row predicate, ``value`` the transformed value.
    ``low``/``high`` bound the raw value; ``*_closed`` says whether the bound
    itself is valid.  A variable may have several rules (several items).
    """

    variable: str
    match: Callable[[], Column]
    low: float | None = None
    high: float | None = None
    low_closed: bool = False
    high_closed: bool = False
    raw: str = "valuenum"
    value: Callable[[Column], Column] | None = None

    def valid(self) -> Column:
        v = F.col(self.raw)
        cond = self.match() & v.isNotNull()
        if self.low is not None:
            cond = cond & ((v >= F.lit(self.low)) if self.low_closed else (v > F.lit(self.low)))
        if self.high is not None:
            cond = cond & ((v <= F.lit(self.high)) if self.high_closed else (v < F.lit(self.high)))
        return cond

    def output(self) -> Column:
        v = F.col(self.raw)
        return self.value(v) if self.value else v


class items:
    """Predicate factory: the row's item code is one of ``codes``."""

    def __init__(self, *codes: int, column: str = "itemid"):
        self.codes = tuple(codes)
        self.column = column

    def __call__(self) -> Column:
        return F.col(self.column).isin(list(self.codes))


def rule_predicate(rules: Sequence[Rule]) -> Column:
    """Any rule's match (without range checks): used to push a filter to the scan."""
    cond = None
    for r in rules:
        cond = r.match() if cond is None else (cond | r.match())
    return cond


def pivot_valid(df: DataFrame, keys: Sequence[str], rules: Sequence[Rule],
                agg: str = "avg", round_to: dict[str, int] | None = None,
                extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key, one column per variable: agg of valid values.

    A key with only invalid values still gets a row (all NULL), as the
    grouping happens before the validity test.  Several rules of one variable
    feed one aggregate.
    """
    fn = {"avg": F.avg, "max": F.max, "min": F.min}[agg]
    by_var: dict[str, Column] = {}
    order: list[str] = []
    for r in rules:
        if r.variable not in by_var:
            by_var[r.variable] = F.when(r.valid(), r.output())
            order.append(r.variable)
        else:
            by_var[r.variable] = by_var[r.variable].when(r.valid(), r.output())
    cols = []
    for name in order:
        c = fn(by_var[name])
        if round_to and name in round_to:
            c = F.round(c, round_to[name])
        cols.append(c.alias(name))
    return df.groupBy(*keys).agg(*cols, *extra)


def unpivot_values(wide: DataFrame, keys: Sequence[str], variables: Sequence[str],
                   variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide value columns to (keys, variable, value), NULL values dropped."""
    long = wide.unpivot(list(keys), list(variables), variable, value)
    return long.filter(F.col(value).isNotNull())


def bucket_stats_long(readings: DataFrame, keys: Sequence[str], variable: str = "variable",
                      value: str = "value") -> DataFrame:
    """Mean and non-NULL count per (keys, variable).

    Run on per-time values, this is a mean of per-time averages, not of raw
    readings.  Aggregation is partial on the map side, so hot keys combine
    before the shuffle.
    """
    return (readings.filter(F.col(value).isNotNull())
            .groupBy(*keys, variable)
            .agg(F.avg(value).alias("mean"), F.count(value).alias("count")))


def bucket_stats_wide(per_time: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """``<var>_mean`` and ``<var>_count`` per key straight from a wide per-time table."""
    aggs = []
    for v in variables:
        aggs += [F.avg(v).alias(f"{v}_mean"), F.count(v).alias(f"{v}_count")]
    return per_time.groupBy(*keys).agg(*aggs)


def pool_variables(long_stats: DataFrame, mapping: DataFrame, keys: Sequence[str],
                   variable: str = "variable") -> DataFrame:
    """Merge synonym variables: mean = sum(m c) / sum(c), count = sum(c).

    ``mapping`` has (``variable``, ``target``) and may send one source
    variable to several targets; it is a fixed, small configuration table, so
    it is broadcast.  Sides with count 0 add nothing.
    """
    joined = long_stats.join(F.broadcast(mapping), variable)
    pooled = (joined.filter(F.col("count") > 0)
              .groupBy(*keys, "target")
              .agg(F.try_divide(F.sum(F.col("mean") * F.col("count")), F.sum("count")).alias("mean"),
                   F.sum("count").alias("count")))
    return pooled.withColumnRenamed("target", variable).filter(F.col("count") > 0)


def pool_columns(wide_stats: DataFrame, keys: Sequence[str], sides: Mapping[str, Sequence[str]]) -> DataFrame:
    """``pool_variables`` for one row per key: ``<target>_mean`` and ``<target>_count`` from the columns of each target's sides.

    Nothing is shuffled; a target without values has count 0 and no mean.
    """
    cols = []
    for target, names in sides.items():
        count = sum((F.col(f"{n}_count") for n in names), F.lit(0))
        total = sum((F.coalesce(F.col(f"{n}_mean") * F.col(f"{n}_count"), F.lit(0.0)) for n in names), F.lit(0.0))
        cols += [F.try_divide(total, count).alias(f"{target}_mean"), count.alias(f"{target}_count")]
    return wide_stats.select(*keys, *cols)


def drop_conflicts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row for each key whose non-NULL values agree, with that value (NULL if it has none).

    A key with several different values is dropped.  The rows are read once
    and combine partially, so a hot group of re-sent copies never lands whole
    in one task.
    """
    agreed = df.groupBy(*keys).agg(F.min(value).alias(value), F.max(value).alias("_most"))
    return agreed.filter(F.coalesce(F.col(value) == F.col("_most"), F.lit(True))).drop("_most")


def latest_revision(df: DataFrame, keys: Sequence[str], revision: str,
                    values: Sequence[str]) -> DataFrame:
    """Per key, the values of the newest revision (NULL revisions rank last).

    An aggregate (``max_by``) rather than a row_number window, so the work
    combines partially before the shuffle.
    """
    order = F.struct(F.col(revision).isNotNull(), F.col(revision))
    picked = F.max_by(F.struct(F.col(revision).alias(revision), *[F.col(v) for v in values]), order)
    return (df.groupBy(*keys).agg(picked.alias("_pick"))
            .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in [revision, *values]]))


def last_non_null(field: str, order: Sequence[str]) -> Column:
    """The field's value on the latest row (by ``order``) where it is not NULL."""
    key = F.when(F.col(field).isNotNull(), F.struct(*[F.col(c) for c in order]))
    return F.max_by(F.col(field), key)
