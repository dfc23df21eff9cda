"""Sequential numbering of each ticker's bars without scanning its history.

Each ticker-month is summarised by ``days``, a bitmask with one bit set per day that has a bar.
Setting a bit is idempotent, so duplicate and out-of-order deliveries are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TICKER_MONTH_KEY = ["ticker", "month"]


def build_month_masks(bars_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the ``days`` bitmask and any extra aggregates per ticker and ``month``."""
    day_mask = F.bit_or(F.expr("shiftleft(1L, day(date))")).alias("days")
    return bars_df.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        day_mask, *extra_aggs
    )


def get_changed_ticker_months(masks_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return all months of the tickers in ``changed_df``, whose bars need not be in ``masks_df``.

    Each row has the month's ``days`` bitmask, the ticker's ``earlier_bars``, and ticker-level
    aggregates: ``bars``, ``changed_bars``, and bar numbers ``first_changed`` and ``last_changed``.
    ``row_count``, ``first_date`` and ``last_date`` describe the month's rows in ``changed_df``,
    and are null if it has none.
    """
    changed_masks_df = build_month_masks(
        changed_df, F.count("*").alias("row_count")
    ).withColumn("new", F.col("days"))
    ticker_window = Window.partitionBy("ticker")
    preceding_window = ticker_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    changed_mask = F.col("new")
    mask_through_first = changed_mask.bitwiseXOR(changed_mask - 1)
    mask_through_last = F.expr("shiftleft(1L, length(bin(new))) - 1")
    ticker_aggs = {
        "bars": F.sum(F.bit_count("days")),
        "changed_bars": F.sum(F.bit_count(changed_mask)),
        "first_changed": F.min(_cumulative_bar_count(mask_through_first)),
        "last_changed": F.max(_cumulative_bar_count(mask_through_last)),
    }
    date_bounds = {
        "first_date": _mask_end_date(mask_through_first),
        "last_date": _mask_end_date(mask_through_last),
    }
    return (
        masks_df.unionByName(changed_masks_df, allowMissingColumns=True)
        .repartition("ticker")
        .groupBy(*TICKER_MONTH_KEY)
        .agg(
            F.bit_or("days").alias("days"),
            F.bit_or(changed_mask).alias("new"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn(
            "earlier_bars",
            F.zeroifnull(F.sum(F.bit_count("days")).over(preceding_window)),
        )
        .withColumns(
            {name: agg.over(ticker_window) for name, agg in ticker_aggs.items()}
        )
        .filter(F.col("changed_bars") > 0)
        .withColumns(date_bounds)
        .drop("new")
    )


def filter_months_by_bar_range(
    months_df: DataFrame, first_bar_no: Column, last_bar_no: Column
) -> DataFrame:
    """Filter :func:`get_changed_ticker_months` output to months overlapping an inclusive bar range.

    Adds ``first_day`` and ``last_day``, the date bounds of that range within each month.
    """
    date_bounds = {
        "first_day": F.coalesce(_date_of_bar(first_bar_no), "month"),
        "last_day": F.coalesce(_date_of_bar(last_bar_no), F.last_day("month")),
    }
    overlaps_range = (F.col("earlier_bars") < last_bar_no) & (
        _cumulative_bar_count(F.col("days")) >= first_bar_no
    )
    return months_df.filter(overlaps_range).withColumns(date_bounds)


def number_bars(bars_df: DataFrame, months_df: DataFrame) -> DataFrame:
    """Return the bars in the given months, adding ``bar_no`` and the months' remaining columns.

    Ticker is the only equi-join key, so bars partitioned by it keep their partitioning and order.
    """
    month_ranges_df = months_df.withColumnRenamed("ticker", "_ticker").withColumn(
        "_end", F.last_day("month")
    )
    in_month = F.col("date").between(F.col("month"), F.col("_end"))
    return (
        bars_df.join(
            month_ranges_df.hint("shuffle_hash"),
            (F.col("ticker") == F.col("_ticker")) & in_month,
        )
        .withColumn(
            "bar_no", _cumulative_bar_count(F.expr("shiftleft(2L, day(date)) - 1"))
        )
        .drop(
            "_ticker", "month", "_end", "days", "earlier_bars", "first_day", "last_day"
        )
        .drop("row_count", "first_date", "last_date")
    )


def _date_of_bar(bar_no: Column) -> Column:
    """Return the date of the ticker's bar ``bar_no``, or null if it is outside the row's month."""
    position = (bar_no - F.col("earlier_bars")).cast("int")
    bar_days = F.filter(
        F.sequence(F.lit(1), F.lit(31)), lambda day: F.bit_get("days", day) == 1
    )
    date = F.date_add("month", F.get(bar_days, position - 1) - 1)
    return F.when(position.between(1, F.bit_count("days")), date)


def _mask_end_date(prefix_mask: Column) -> Column:
    """Return the date of day N in the row's month, given a mask with bits 0 through N set."""
    return F.date_add("month", F.bit_count(prefix_mask) - 2)


def _cumulative_bar_count(day_mask: Column) -> Column:
    return F.col("earlier_bars") + F.bit_count(F.col("days").bitwiseAND(day_mask))
