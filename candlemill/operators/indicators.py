"""Technical indicators and the next-day label, as window expressions over daily bars.

The input has one row per series and date, with null for missing values. Windows count bars,
not calendar days. They share the same partitioning and ordering, so together they cost one shuffle
and one sort, and Spark prunes those whose columns are not selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numeric import relative_change
from candlemill.operators.bar_numbers import filter_months_by_bar_range
from candlemill.operators.rolling import with_rolling
from candlemill.settings import DEFAULTS, FeatureSettings

TICKER_KEY = ("ticker",)

# A bar is only used for training or scoring if all of these are non-null.
CORE_INDICATORS = ("rsi_14d", "atr_14d", "sma_20d", "vol_avg_20d")


def row_level_indicators() -> dict[str, Column]:
    """Return expressions for the indicators derived from a single row, without a window."""
    close = F.col("close")
    day_range = F.col("high") - F.col("low")
    return {
        "return_1d": F.col("daily_return"),
        "intraday_range": day_range,
        "vol_spike_ratio": F.try_divide("volume", "vol_avg_20d"),
        "atr_pct": F.try_divide("atr_14d", close),
        "intraday_range_pct": F.try_divide(day_range, "open"),
        **{
            f"price_vs_sma{n}": relative_change(close, f"sma_{n}d") for n in (5, 20, 50)
        },
    }


def with_indicators(
    bars: DataFrame,
    settings: FeatureSettings = DEFAULTS.features,
    keys: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add the silver layer's indicators and ``true_range``, without look-ahead.

    Rolling statistics require a full window of non-null values, and division by zero gives null.
    RSI uses simple moving averages and is null if its window contains no losses.
    """
    window = Window.partitionBy(*keys).orderBy("date")
    high = F.col("high")
    low = F.col("low")
    close = F.col("close")
    prev_close = F.col("_previous_close")
    zero = F.lit(0.0)

    lag_cols = {
        "_previous_close": F.lag(close).over(window),
        "return_3d": relative_change(close, F.lag(close, 3).over(window)),
        "return_5d": relative_change(
            close, F.lag(close, settings.short_window).over(window)
        ),
    }
    per_bar_cols = {
        "daily_return": relative_change(close, prev_close),
        "gap": F.try_divide(F.col("open") - prev_close, prev_close),
        "true_range": F.greatest(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        ),
        "_gain": F.greatest(close - prev_close, zero),
        "_loss": F.greatest(prev_close - close, zero),
    }
    rolling_means = {
        "vol_avg_5d": ("volume", settings.short_window),
        "vol_avg_20d": ("volume", settings.long_window),
        "sma_5d": ("close", settings.short_window),
        "sma_10d": ("close", settings.medium_window),
        "sma_20d": ("close", settings.long_window),
        "sma_50d": ("close", settings.extra_long_window),
        "atr_14d": ("true_range", settings.atr_window),
        "_mean_gain": ("_gain", settings.rsi_window),
        "_mean_loss": ("_loss", settings.rsi_window),
    }
    rolling_stddevs = {"volatility_20d": ("daily_return", settings.long_window)}
    ratio_cols = {
        "rsi_14d": 100 - 100 / (1 + F.try_divide("_mean_gain", "_mean_loss")),
        **row_level_indicators(),
    }
    return (
        bars.withColumns(lag_cols)
        .withColumns(per_bar_cols)
        .transform(with_rolling, keys, rolling_means, rolling_stddevs)
        .withColumns(ratio_cols)
        .drop("_previous_close", "_gain", "_loss", "_mean_gain", "_mean_loss")
    )


def move_label(next_date: Column, move: Column, threshold: float) -> Column:
    """Return 1.0 if the next bar's move meets the threshold, else 0.0; null without a next bar."""
    return F.when(next_date.isNotNull(), F.when(move >= threshold, 1.0).otherwise(0.0))


def with_label(
    bars: DataFrame,
    settings: FeatureSettings = DEFAULTS.features,
    keys: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add the next bar's date and prices, its open-to-high move, and ``target``."""
    window = Window.partitionBy(*keys).orderBy("date")
    next_bar_cols = {
        f"next_{name}": F.lead(name).over(window)
        for name in ("date", "open", "high", "close")
    }
    return label_next_bar(bars.withColumns(next_bar_cols), settings)


def label_next_bar(
    df: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Add ``next_move`` and ``target`` to rows that already have the next bar's date and prices."""
    move = F.col("next_high") - F.col("next_open")
    target = move_label(F.col("next_date"), move, settings.target_move)
    return df.withColumns({"next_move": move, "target": target})


def with_history_length(bars: DataFrame, keys: Sequence[str] = TICKER_KEY) -> DataFrame:
    """Add each bar's 1-based row number (``bar_no``) and its series' row count (``bars``)."""
    window = Window.partitionBy(*keys).orderBy("date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bars.withColumns(
        {"bar_no": F.row_number().over(window), "bars": F.count("*").over(full_window)}
    )


def with_features(
    bars: DataFrame,
    settings: FeatureSettings = DEFAULTS.features,
    keys: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add the row number, series length, label and indicators to every bar."""
    labelled = with_label(with_history_length(bars, keys), settings, keys)
    return with_indicators(labelled, settings, keys)


def filter_usable_rows(
    features: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Keep the rows from :func:`with_features` that have enough history and all core indicators.

    Filtering happens after feature computation, so that windows and labels include every bar.
    """
    return features.filter(F.col("bars") >= settings.min_bars).dropna(
        subset=CORE_INDICATORS
    )


def labelled_features(
    bars: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Return indicators and labels for all bars usable for training or scoring."""
    return filter_usable_rows(with_features(bars, settings), settings)


def get_months_to_recompute(
    months: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Filter the months of changed tickers to those required by :func:`recompute_features`.

    The recomputed range starts one bar before a ticker's earliest change, since labels look ahead,
    and ends at the last bar whose windows include a change. Tickers that may have just reached the
    minimum history are recomputed in full, and those still below it are skipped.
    """
    lookback = settings.longest_window
    num_bars = F.col("bars")
    needs_backfill = num_bars - F.col("changed_bars") < settings.min_bars
    bounds = {
        "first_revised": F.when(needs_backfill, 1).otherwise(
            F.col("first_changed") - 1
        ),
        "last_revised": F.when(needs_backfill, num_bars).otherwise(
            F.col("last_changed") + lookback
        ),
    }
    eligible = months.filter(num_bars >= settings.min_bars).withColumns(bounds)
    return filter_months_by_bar_range(
        eligible, F.col("first_revised") - lookback, F.col("last_revised") + 1
    )


def recompute_features(
    bars: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Recompute potentially stale rows from the numbered bars of :func:`get_months_to_recompute`."""
    features = with_indicators(with_label(bars, settings), settings)
    return features.filter(
        F.col("bar_no").between(F.col("first_revised"), F.col("last_revised"))
    )


def get_latest_months(
    months: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Filter each ticker's months to those required by :func:`compute_latest_indicators`."""
    return filter_months_by_bar_range(
        months, F.col("bars") - settings.longest_window, F.col("bars")
    )


def compute_latest_indicators(
    bars: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Return each ticker's latest bar with indicators. Requires columns ``bar_no`` and ``bars``."""
    offset_from_end = F.col("bars") - F.col("bar_no")
    recent_bars = bars.filter(offset_from_end <= settings.longest_window)
    return with_indicators(recent_bars, settings).filter(offset_from_end == 0)


def count_missing_indicators(
    bars: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Count bars missing a core indicator by ticker and cause: warm-up, nulls or no RSI losses."""
    has_nulls = F.isnull("atr_14d") | F.isnull("sma_20d") | F.isnull("vol_avg_20d")
    warmup_bars = max(settings.long_window, settings.rsi_window, settings.atr_window)
    status = (
        F.when(F.col("bar_no") < warmup_bars, "warmup")
        .when(has_nulls, "missing")
        .when(F.isnull("rsi_14d"), "no_loss")
        .otherwise("kept")
    )
    status_counts = (
        F.count_if(F.col("fate") == name).alias(f"{name}_rows")
        for name in ("warmup", "missing", "no_loss", "kept")
    )
    return (
        with_indicators(with_history_length(bars), settings)
        .withColumn("fate", status)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            *status_counts,
            F.max_by(F.col("fate") == "kept", "date").alias("last_bar_kept"),
        )
    )
