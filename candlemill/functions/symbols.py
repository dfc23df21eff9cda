"""Predicates that distinguish common stock from other instruments by symbol and name."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numeric import as_column
from candlemill.settings import DEFAULTS, UniverseSettings


def is_common_symbol(
    ticker: Column | str, rules: UniverseSettings = DEFAULTS.universe
) -> Column:
    """Check that a symbol is non-empty and matches no derivative or index rule (case-sensitive)."""
    ticker = F.coalesce(as_column(ticker), F.lit(""))
    exclusions = [
        *(ticker.endswith(suffix) for suffix in rules.excluded_suffixes),
        *(ticker.contains(character) for character in rules.excluded_characters),
        *(ticker.rlike(pattern) for pattern in rules.excluded_patterns),
    ]
    return ~reduce(operator.or_, exclusions, ticker == "")


def is_common_name(
    name: Column | str, rules: UniverseSettings = DEFAULTS.universe
) -> Column:
    """Check that a name contains no excluded substring (case-insensitive). Null names pass.

    Substrings also match inside words, so ' unit' excludes 'Foo United' too.
    """
    name = F.lower(F.coalesce(as_column(name), F.lit("")))
    exclusions = (
        name.contains(substring.lower()) for substring in rules.excluded_name_parts
    )
    return ~reduce(operator.or_, exclusions, F.lit(False))
