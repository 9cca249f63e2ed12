"""Diagnosis-code rules: prefix lists, lexical prefix ranges and per-stay flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_rule(code: Column, length: int, test: str, values: Sequence[str]) -> Column:
    """The code's first ``length`` characters are in ``values`` ('in') or in the
    inclusive lexical range values[0]..values[1] ('between')."""
    head = F.substring(code, 1, length)
    if test == "in":
        return head.isin(list(values))
    return head.between(values[0], values[1])


def code_matches(code: Column, rules) -> Column:
    cond = None
    for length, test, values in rules:
        part = code_rule(code, length, test, values)
        cond = part if cond is None else cond | part
    return F.coalesce(cond, F.lit(False))


def comorbidity_flags(diagnoses: DataFrame, key: str, code: str, flag_rules) -> DataFrame:
    """One row per key with a 0/1 column per flag: 1 when any code matches its rules.

    A grouped maximum, combined partially before the shuffle; keys without a
    diagnosis get no row (a left join later leaves their flags NULL).
    """
    c = F.col(code)
    return diagnoses.groupBy(key).agg(
        *[F.max(F.when(code_matches(c, rules), 1).otherwise(0)).cast("int").alias(flag)
          for flag, rules in flag_rules])
