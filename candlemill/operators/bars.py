"""Deduplication, point-in-time snapshots and data quality checks for versioned daily bars.

Deliveries can be arbitrarily skewed, so every transform here starts with an aggregation. This
leaves at most one row per ticker and calendar day, making windows partitioned by ticker safe.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import FRIDAY, in_lookback
from candlemill.functions.numeric import nullify_non_finite
from candlemill.operators.versions import latest, thinned
from candlemill.schemas import OHLCV
from candlemill.settings import DEFAULTS, Settings

BAR_KEY = ("ticker", "date")
# A task can sort about this many bars without spilling.
BARS_PER_TASK = 2_000_000


def get_latest_bars(deliveries: DataFrame, version: str = "bar_id") -> DataFrame:
    """Return the latest bar version per ticker and date, replacing NaN and infinity with null."""
    versions = deliveries.select(*BAR_KEY, version, *OHLCV)
    return nullify_non_finite(
        latest(versions, BAR_KEY, [version]).drop(version), *OHLCV
    )


def runs_since(delivery_col: str, run_dates: Iterable[date]) -> Column:
    """Return an ascending array of the run dates on or after the delivery date."""
    return F.filter(
        F.lit(sorted(run_dates)), lambda run_date: run_date >= F.col(delivery_col)
    )


def current_in_runs(
    versions: DataFrame, keys: Sequence[str], version: str, run_dates: Sequence[date]
) -> DataFrame:
    """Explode each version into one row per run date ``dt`` on which it was the latest known.

    The explode happens after the shuffle. No shuffle is needed if the input is already
    partitioned by one of the keys.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.desc(version))
    newer_rows = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    valid_to = F.col("_until")
    runs = F.filter(
        runs_since("dt", set(run_dates)), lambda dt: valid_to.isNull() | (dt < valid_to)
    )
    intervals = versions.withColumn("_until", F.min("dt").over(newer_rows))
    return intervals.withColumn("dt", F.explode(runs)).drop("_until")


def first_run_since(delivery_col: str, run_dates: Iterable[date]) -> Column:
    """Return the first run date on or after the delivery date, or null if there is none."""
    return F.coalesce(
        *(F.when(F.col(delivery_col) <= day, day) for day in sorted(run_dates))
    )


def bars_as_of_runs(
    deliveries: DataFrame, run_dates: Sequence[date], lookback_days: int
) -> DataFrame:
    """Return a point-in-time snapshot of the bars in the lookback window of each run date ``dt``.

    All runs share one shuffle by ticker, which downstream windows and joins reuse.
    """
    first_run = min(run_dates)
    last_run = max(run_dates)
    in_date_range = in_lookback(
        "date", last_run, lookback_days + (last_run - first_run).days
    )
    versions = (
        deliveries.filter(in_date_range & (F.col("dt") <= last_run))
        .select(
            *BAR_KEY, "bar_id", *OHLCV, first_run_since("dt", run_dates).alias("dt")
        )
        .transform(thinned, "ticker", ["dt", *BAR_KEY], ["bar_id"])
    )
    # Spark would size partitions by shuffle volume, which ignores the explode that follows.
    num_partitions = math.ceil(versions.count() * len(run_dates) / BARS_PER_TASK)
    num_partitions = max(
        num_partitions, deliveries.sparkSession.sparkContext.defaultParallelism
    )
    snapshots = (
        versions.repartition(num_partitions, "ticker")
        .transform(current_in_runs, BAR_KEY, "bar_id", run_dates)
        .filter(in_lookback("date", F.col("dt"), lookback_days))
    )
    return nullify_non_finite(snapshots.drop("bar_id"), *OHLCV)


def history_in_lookback(
    deliveries: DataFrame, run_date: Column | date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ticker's bar count, date range and feature eligibility in a run's lookback."""
    bar_date = F.when(
        in_lookback("date", run_date, settings.download.lookback_days), F.col("date")
    )
    return (
        deliveries.select("ticker", bar_date.alias("date"))
        .distinct()
        .groupBy("ticker")
        .agg(
            F.count("date").alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("eligible", F.col("bars") >= settings.features.min_bars)
    )


def find_revised_bars(deliveries: DataFrame) -> DataFrame:
    """Find bars whose values changed between deliveries, with their first and last close.

    A ``close_ratio`` near 1 suggests a correction; a value such as 0.5 suggests a stock split.
    """
    versions = nullify_non_finite(
        deliveries.select("bar_id", *BAR_KEY, *OHLCV, "dt"), *OHLCV
    )
    # Use NaN as a null sentinel: in Spark it equals itself and is not ignored by max().
    fields = (F.coalesce(field, F.lit(math.nan)) for field in OHLCV)
    field_changed = [F.min(field) < F.max(field) for field in fields]
    return (
        versions.dropDuplicates([*BAR_KEY, "bar_id"])
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min_by("dt", "bar_id").alias("first_dt"),
            F.max_by("dt", "bar_id").alias("last_dt"),
            F.min_by("close", "bar_id").alias("first_close"),
            F.max_by("close", "bar_id").alias("last_close"),
            F.greatest(*field_changed).alias("revised"),
        )
        .filter("revised")
        .drop("revised")
        .withColumn("close_ratio", F.try_divide("last_close", "first_close"))
    )


def build_market_calendar(deliveries: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Return the weekdays on which at least ``min_share`` of the active tickers have a bar.

    A ticker is active from its first bar to its last.
    """
    ticker_window = Window.partitionBy("ticker")
    prior_days = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    already_active = F.zeroifnull(
        F.sum(F.col("starts") - F.col("ends")).over(prior_days)
    )
    return (
        deliveries.select(*BAR_KEY)
        .distinct()
        .withColumn("starts", F.col("date") == F.min("date").over(ticker_window))
        .withColumn("ends", F.col("date") == F.max("date").over(ticker_window))
        .groupBy("date")
        .agg(
            F.count("*").alias("bars"),
            *(F.count_if(c).alias(c) for c in ("starts", "ends")),
        )
        # The unpartitioned window is safe because only one row per date remains.
        .withColumn("active", already_active + F.col("starts"))
        .filter(
            (F.weekday("date") <= FRIDAY)
            & (F.col("bars") >= min_share * F.col("active"))
        )
        .select("date")
    )


def find_history_gaps(
    deliveries: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Find gaps of one or more trading days between consecutive bars of each ticker.

    Indicator windows are row-based, so they silently span these gaps. Trading days are the
    ``date`` values of ``calendar``, which defaults to :func:`build_market_calendar`.
    """
    calendar = build_market_calendar(deliveries) if calendar is None else calendar
    ticker_dates = deliveries.select(*BAR_KEY).distinct()
    # One row per date is small enough for an unpartitioned window and a broadcast.
    date_index = (
        ticker_dates.select("date", F.lit(0).alias("open"))
        .unionByName(calendar.select("date", F.lit(1).alias("open")))
        .groupBy("date")
        .agg(F.max("open").alias("open"))
        .withColumn("day_no", F.sum("open").over(Window.orderBy("date")))
    )
    window = Window.partitionBy("ticker").orderBy("date")
    intervals = ticker_dates.join(F.broadcast(date_index), "date").select(
        "ticker",
        F.lag("date").over(window).alias("last_seen"),
        F.col("date").alias("resumed"),
        (F.col("day_no") - F.col("open") - F.lag("day_no").over(window)).alias(
            "missing_days"
        ),
    )
    return intervals.filter(F.col("missing_days") > 0)
