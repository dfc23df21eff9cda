"""Numeric expressions. The library always represents missing numbers as null, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign, ASCII digits with at most one decimal point, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite (Spark sorts NaN above infinity)."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame, *col_names: str) -> DataFrame:
    """Replace NaN and infinities with null in the given columns."""
    return df.withColumns({name: finite_or_null(name) for name in col_names})


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.nanvl(value, F.lit(None))


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if the base is zero."""
    return F.try_divide(value, base) - 1


def parse_number(text: Column | str, default: float | None = None) -> Column:
    """Parse untrusted text as a finite double, falling back to ``default``.

    A plain cast is too lenient: it also accepts '12d', 'NaN' and hexadecimal numbers.
    """
    text = F.trim(text)
    parsed = finite_or_null(
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    )
    return F.coalesce(parsed, F.lit(default).cast("double"))


def round_half_away(value: Column | str, digits: int) -> Column:
    """Round half away from zero, treating values within 1e-9 of the midpoint as ties.

    The tolerance keeps a rounded mean stable regardless of the summation order across tasks.
    """
    value = as_column(value)
    return F.round(value + F.signum(value) * 1e-9, digits)


def sigmoid(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-as_column(log_odds)))


def probability_bin(probability: Column | str, num_bins: int) -> Column:
    """Return a value's equal-width bin index over [0, 1], or null if it is out of range."""
    probability = as_column(probability)
    bin_index = F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    return F.when(probability.between(0, 1), bin_index)
