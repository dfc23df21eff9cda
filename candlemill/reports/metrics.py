"""Reports on backtest metrics. Each run writes up to 30 days, so dates repeat across runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numeric import finite_or_null, round_half_away
from candlemill.operators.history import LIST_DAY_KEY, get_latest_metrics

DECIMALS = 3


def get_recent_metrics(metrics: DataFrame, days: int = 30) -> DataFrame:
    """Return the latest metrics, rounded, for each watchlist's last ``days`` backtest dates."""
    recency_rank = F.row_number().over(
        Window.partitionBy("list_id").orderBy(F.desc("as_of_date"))
    )
    recent_metrics = (
        get_latest_metrics(metrics)
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= days)
    )
    return recent_metrics.select(
        *LIST_DAY_KEY,
        _round_metric("precision_at_5", "precision_at_5"),
        _round_metric("hit_rate", "hit_rate"),
        "num_tickers_scored",
        _round_metric("positive_rate", "positive_rate"),
    )


def compute_average_metrics(metrics: DataFrame) -> DataFrame:
    """Compute rounded summary metrics per watchlist, counting each backtest date once."""
    return (
        get_latest_metrics(metrics)
        .groupBy("list_id")
        .agg(
            F.count("*").alias("unique_days_evaluated"),
            _round_metric(F.avg("precision_at_5"), "avg_precision_at_5"),
            _round_metric(F.avg("hit_rate"), "avg_hit_rate"),
            _round_metric(F.min("precision_at_5"), "min_precision"),
            _round_metric(F.max("precision_at_5"), "max_precision"),
            round_half_away(F.avg("num_tickers_scored"), 0).alias("avg_tickers_scored"),
        )
    )


def drift(metrics: DataFrame, today: Column | date) -> DataFrame:
    """Compare each watchlist's precision since a week before ``today`` with its overall precision.

    Rows are not deduplicated, so each date is weighted by how often it was written. Pass the
    result of ``get_latest_metrics`` to weight all dates equally.
    """
    is_recent = F.col("as_of_date") >= F.date_sub(F.lit(today), 7)
    precision = finite_or_null("precision_at_5")
    return (
        metrics.withColumn("recent_precision", F.when(is_recent, precision))
        .groupBy("list_id")
        .agg(
            F.avg("recent_precision").alias("last_7d_precision"),
            F.avg(precision).alias("overall_precision"),
        )
        .withColumn("drift", F.col("last_7d_precision") - F.col("overall_precision"))
    )


def compute_metric_trend(metrics: DataFrame) -> DataFrame:
    """Return daily metrics with 5-day moving averages (null for watchlists with fewer dates)."""
    list_window = Window.partitionBy("list_id")
    has_min_history = F.count("*").over(list_window) >= 5
    rolling_window = list_window.orderBy("as_of_date").rowsBetween(-4, 0)
    return get_latest_metrics(metrics).select(
        *LIST_DAY_KEY,
        "precision_at_5",
        "hit_rate",
        "num_tickers_scored",
        F.when(has_min_history, F.avg("precision_at_5").over(rolling_window)).alias(
            "precision_5d_avg"
        ),
        F.when(has_min_history, F.avg("hit_rate").over(rolling_window)).alias(
            "hit_rate_5d_avg"
        ),
    )


def _round_metric(column: Column | str, alias: str) -> Column:
    return round_half_away(column, DECIMALS).alias(alias)
