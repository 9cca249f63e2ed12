"""Unit conversions used by the source adapters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit_to_celsius(v: Column) -> Column:
    return (v - 32) / 1.8


def fio2_percent(v: Column) -> Column:
    """FiO2 given as a fraction (<= 1) becomes a percentage."""
    return F.when(v <= 1, v * 100).otherwise(v)


def litres_to_ml(amount: Column, unit: Column) -> Column:
    """Volumes in 'L' or 'ml' to rounded millilitres; other units give NULL."""
    return (F.when(unit == "L", F.round(amount * 1000)).when(unit == "ml", F.round(amount)))


def cvp_to_mmhg(v: Column) -> Column:
    """Central venous pressure in cmH2O to mmHg, rounded to a whole number first
    (a bare cast would truncate)."""
    return F.round(v * 0.736).cast("long")
