"""Parsing numbers out of charted text.

Spark's ``cast`` raises on bad text under ANSI mode and ``try_cast`` accepts
forms such as 'NaN' or '1d', so every parse is guarded by a full-match
pattern anchored with ``\\z`` (``$`` would also match before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional '-', ASCII digits, an optional '.', more ASCII digits; nothing else.
STRICT_DECIMAL = r"^-?[0-9]+\.?[0-9]*\z"
# Signed decimal with optional fraction or exponent; no NaN or infinity.
LENIENT_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading or trailing white space.
EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict(text: Column | str) -> Column:
    """Plain decimals only: '98.6', '12.', '-3'; NULL for '.5', ' 88', '88 bpm'."""
    t = _col(text)
    return F.when(t.rlike(STRICT_DECIMAL), t.try_cast("double"))


def parse_lenient(text: Column | str) -> Column:
    """Trim white space, then read a decimal number; anything else is NULL."""
    t = F.regexp_replace(_col(text), EDGE_SPACE, "")
    return F.when(t.rlike(LENIENT_DECIMAL), t.try_cast("double"))


def age_from_text(text: Column | str) -> Column:
    """Age text to years: '> 89' reads as 90, plain integers as numbers."""
    t = _col(text)
    return (F.when(t == "> 89", F.lit(90.0))
            .when(t.rlike(r"^[0-9]+\z"), t.try_cast("double")))
