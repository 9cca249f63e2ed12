"""Binning values into labelled bands and equal-width histogram bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_band(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the (edge[i], edge[i+1]] band holding ``c``; NULL outside."""
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(low)) & (c <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order(c: Column, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed band holding ``c``; NULL outside."""
    expr = None
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (c > F.lit(low)) & (c <= F.lit(high))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def equal_width_bin(c: Column, low: float, high: float, n_bins: int) -> Column:
    """0-based bin of [low, high] in ``n_bins`` equal widths; the last bin is closed."""
    width = (high - low) / n_bins
    raw = F.floor((c - F.lit(low)) / F.lit(width)).cast("int")
    return F.when((c >= F.lit(low)) & (c <= F.lit(high)), F.least(raw, F.lit(n_bins - 1)))
