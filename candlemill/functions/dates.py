"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numeric import as_column

ISO_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
FRIDAY = 4


def trading_date(date_col: Column | str) -> Column:
    """Roll weekend dates back to Friday and leave weekdays unchanged. Holidays are ignored."""
    return F.date_sub(date_col, F.greatest(F.weekday(date_col) - FRIDAY, F.lit(0)))


def parse_date_prefix(timestamp: Column | str) -> Column:
    """Parse a string's leading ISO date, ignoring any time or offset. Return null if invalid."""
    return F.regexp_extract(timestamp, ISO_DATE_PREFIX_PATTERN, 0).try_cast("date")


def in_lookback(date_col: Column | str, run_date: Column | date, days: int) -> Column:
    """Check whether a date is within the ``days`` calendar days before ``run_date`` (exclusive)."""
    date_col = as_column(date_col)
    run_date = F.lit(run_date)
    return (date_col >= F.date_sub(run_date, days)) & (date_col < run_date)
