"""Recoding text: fixed maps, keyword vocabularies and status words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_value(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact-text lookup in a literal map; NULL when the key is absent."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def contains_any(c: Column | str, substrings: Iterable[str], ignore_case: bool = True) -> Column:
    """True when the text contains any substring; NULL text never matches."""
    words = sorted(set(substrings), key=lambda w: (-len(w), w))
    pattern = "(?:" + "|".join(re.escape(w) for w in words) + ")"
    text = F.lower(_col(c)) if ignore_case else _col(c)
    return F.coalesce(text.rlike(pattern), F.lit(False))
