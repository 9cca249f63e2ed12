"""Treatment intervals: overlap with the stay, clamping, bucket coverage,
spans and per-bucket attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.functions.time import hour_bucket, minute_bucket
from wardgrid.operators.grid import align_to_grid


def overlapping_stay(intervals: DataFrame, stays: DataFrame, key: str,
                     start: str = "starttime", end: str = "endtime",
                     stay_start: str = "icu_intime", stay_end: str = "icu_outtime") -> DataFrame:
    """Intervals that overlap their stay: start < stay end and end > stay start.

    Both tests are strict, and NULL times fail.  An equi-join on the key with
    a residual range predicate, never a cartesian product.
    """
    cond = (F.col(start) < F.col(stay_end)) & (F.col(end) > F.col(stay_start))
    return intervals.join(stays, key).filter(cond)


def clamp_to_buckets(df: DataFrame, start: str = "starttime", end: str = "endtime",
                     stay_start: str = "icu_intime", stay_end: str = "icu_outtime",
                     width_hours: int = 1) -> DataFrame:
    """Clamp an interval to its stay and turn both ends into buckets."""
    s = F.greatest(F.col(start), F.col(stay_start))
    e = F.least(F.col(end), F.col(stay_end))
    return (df.withColumn("start_bucket", hour_bucket(stay_start, s, width_hours))
              .withColumn("end_bucket", hour_bucket(stay_start, e, width_hours)))


def clamp_offsets_to_buckets(df: DataFrame, start: str, end: str, stay_end: str,
                             width_hours: int = 1) -> DataFrame:
    """Offset-source clamp: floor(max(start, 0) / 60w) to floor(min(end, stay end) / 60w)."""
    return (df.withColumn("start_bucket", minute_bucket(F.greatest(F.col(start), F.lit(0)), width_hours))
              .withColumn("end_bucket", minute_bucket(F.least(F.col(end), F.col(stay_end)), width_hours)))


def covered_buckets(df: DataFrame, keys: Sequence[str], extra: Sequence[str] = (),
                    bucket: str = "hours_in") -> DataFrame:
    """Explode each interval into the buckets it covers, start to end inclusive.

    Reversed intervals (start after end) cover nothing; they are filtered
    first because ``sequence`` would count down.  Identical intervals are
    collapsed before the explode, so repeated rows do not multiply work.
    """
    ok = df.filter(F.col("start_bucket").isNotNull() & F.col("end_bucket").isNotNull()
                   & (F.col("start_bucket") <= F.col("end_bucket")))
    distinct = ok.select(*keys, *extra, "start_bucket", "end_bucket").distinct()
    return distinct.select(*keys, *extra,
                           F.explode(F.sequence(F.col("start_bucket"), F.col("end_bucket"))).alias(bucket))


def flags_on_grid(covered: DataFrame, grid: DataFrame, keys: Sequence[str],
                  flag_col: str, flags: Sequence[str], bucket: str = "hours_in") -> DataFrame:
    """0/1 columns per flag value on every grid row; overlaps merge.

    ``covered`` holds (keys, bucket, flag_col) rows; buckets off the grid drop.
    """
    wide = covered.groupBy(*keys, bucket).agg(
        *[F.max(F.when(F.col(flag_col) == F.lit(f), F.lit(1))).alias(f) for f in flags])
    out = align_to_grid(grid.select(*keys, bucket), wide, [*keys, bucket], {f: 0 for f in flags})
    return out.select(*keys, bucket, *[F.col(f).cast("int").alias(f) for f in flags])


def event_span(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Collapse a stay's matching events to one span, first start to last end."""
    return df.groupBy(*keys).agg(F.min(start).alias(start), F.max(end).alias(end))


def first_covering(covered: DataFrame, keys: Sequence[str], bucket: str,
                   attributes: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per covered bucket, the attributes of the covering interval first by ``order``."""
    pick = F.min_by(F.struct(*[F.col(a) for a in attributes]), F.struct(*[F.col(o) for o in order]))
    return (covered.groupBy(*keys, bucket).agg(pick.alias("_first"))
            .select(*keys, bucket, *[F.col(f"_first.{a}").alias(a) for a in attributes]))

