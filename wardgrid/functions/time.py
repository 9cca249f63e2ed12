"""Time buckets counted from each stay's own start."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hour_bucket(start: Column | str, t: Column | str, width_hours: int = 1) -> Column:
    """floor(elapsed / w hours), one floor over the whole difference."""
    return F.floor(elapsed_micros(start, t) / F.lit(MICROS_PER_HOUR * width_hours)).cast("long")


def minute_bucket(minutes: Column | str, width_hours: int = 1) -> Column:
    """floor(minutes / (60 w)) for offset sources; negative offsets floor down."""
    return F.floor(_col(minutes) / F.lit(60 * width_hours)).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days between two timestamps."""
    return elapsed_micros(start, end) / F.lit(86_400_000_000.0)
