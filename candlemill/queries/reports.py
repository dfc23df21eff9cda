"""Queries for the standard reports and dashboard datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.history import LIST_DAY_TICKER_KEY, get_latest_picks
from candlemill.operators.versions import latest_run_date_subquery
from candlemill.reports import features, metrics, picks, scores
from candlemill.sources.tables import read_table

REPORT_DATE = date(2024, 6, 13)
PICK_DETAIL_COLUMNS = ("sector", "industry", "predicted_probability", "last_close")


def report_picks_on_date(
    spark: SparkSession, tables: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the picks for a given run date, exactly as published."""
    top_picks = picks.get_picks_for_run(
        read_table(spark, tables, "pick_history"), run_date
    )
    return top_picks.select(
        "list_id", "rank", "ticker", *PICK_DETAIL_COLUMNS, "top_features", "as_of_date"
    )


def report_latest_picks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the picks from each list's latest run."""
    top_picks = picks.get_latest_run_picks(read_table(spark, tables, "pick_history"))
    return top_picks.select(
        "list_id", "rank", "ticker", *PICK_DETAIL_COLUMNS, "as_of_date", "dt"
    )


def report_sector_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pick counts and predicted probability statistics by sector."""
    return picks.sector_performance(read_table(spark, tables, "pick_history"))


def report_most_picked(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequently picked tickers.

    A short, unchanging list suggests the model only tracks price level.
    """
    return picks.most_picked(read_table(spark, tables, "pick_history"))


def report_daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute recent daily row counts and probability statistics, to help detect anomalies."""
    pick_stats, score_stats = (
        picks.daily_statistics(read_table(spark, tables, table)).select(
            F.lit(dataset).alias("dataset"), "*"
        )
        for dataset, table in [("picks", "pick_history"), ("scores", "score_history")]
    )
    return pick_stats.unionByName(score_stats)


def report_metrics_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each list's recent daily metrics, deduplicated across reruns."""
    return metrics.get_recent_metrics(read_table(spark, tables, "metric_history"))


def report_metrics_average(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the full metric history into one row per list."""
    return metrics.compute_average_metrics(read_table(spark, tables, "metric_history"))


def report_model_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each list's precision in the week before the latest run with its overall average."""
    history = read_table(spark, tables, "metric_history")
    return metrics.drift(history, today=latest_run_date_subquery(history))


def report_feature_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the latest silver partition's indicators by sector."""
    return features.compute_sector_statistics(
        read_table(spark, tables, "feature_archive")
    )


def approx_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate feature quantiles for each stored run, to detect distribution drift."""
    return features.estimate_input_quantiles(
        read_table(spark, tables, "feature_archive")
    )


def approx_probability_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily predicted probability quantiles as an early indicator of drift."""
    return scores.estimate_probability_quantiles(
        read_table(spark, tables, "score_history")
    )


def dash_available_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the available prediction dates for each list, newest first."""
    return picks.available_dates(read_table(spark, tables, "pick_history"))


def dash_pick_table(spark: SparkSession, tables: str) -> DataFrame:
    """Return the picks per list and day, deduplicated across reruns."""
    latest_picks = get_latest_picks(
        read_table(spark, tables, "pick_history").drop("name")
    )
    return latest_picks.select(
        *LIST_DAY_TICKER_KEY, "rank", *PICK_DETAIL_COLUMNS, "top_features"
    )


def dash_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the dashboard KPIs per list and day."""
    return scores.headline_figures(
        read_table(spark, tables, "pick_history"),
        read_table(spark, tables, "score_history"),
        read_table(spark, tables, "metric_history"),
    )


def dash_probability_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Build a 30-bin histogram of predicted probabilities per list and day."""
    return scores.probability_histogram(read_table(spark, tables, "score_history"))


def dash_pick_sectors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sector's share of the picks per list and day."""
    return picks.compute_sector_shares(read_table(spark, tables, "pick_history"))


def dash_sector_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate daily predicted probabilities by sector, using all scores, not just the picks."""
    return scores.sector_probabilities(read_table(spark, tables, "score_history"))


def dash_metrics_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return metric time series with moving averages, because five picks a day are noisy."""
    return metrics.compute_metric_trend(read_table(spark, tables, "metric_history"))
