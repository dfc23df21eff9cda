"""Queries that run data quality checks on all data stored by previous runs.

A failed check returns a row with ``passed`` set to false and never raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import quality
from candlemill.plans.silver import write_short_histories
from candlemill.sources import datasets
from candlemill.sources.lake import Lake
from candlemill.sources.tables import read_table, read_table_with_inferred_schema

RUN, LIST_RUN = ("dt",), ("list_id", "dt")


def dq_bronze_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the bronze price bars for each run."""
    return quality.check_prices(
        read_table_with_inferred_schema(spark, tables, "price_bars"), RUN
    )


def dq_silver_features(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each run's silver features and log where the short-history report is written."""
    features = read_table_with_inferred_schema(spark, tables, "feature_archive")
    write_short_histories(Lake.scratch(spark), features)
    return quality.check_features(features, RUN).drop("null_counts")


def dq_short_histories(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tickers that fail the ``sufficient_lookback`` check, with their row counts."""
    return quality.short_histories(read_table(spark, tables, "feature_archive"))


def dq_gold_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the picks for each list and run."""
    picks = read_table_with_inferred_schema(spark, tables, "pick_history")
    return quality.check_picks(picks, LIST_RUN).drop("null_counts")


def dq_gold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the backtest metrics for each list and run."""
    metrics = read_table_with_inferred_schema(spark, tables, "metric_history")
    return quality.check_metrics(metrics, LIST_RUN).drop("null_counts")


def dq_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the data quality results for every stored partition in the lake."""
    features = read_table_with_inferred_schema(spark, tables, "feature_archive")
    reports = {
        datasets.PRICES.key: dq_bronze_prices(spark, tables),
        datasets.FEATURES.key: quality.check_features(features, RUN),
        datasets.PICKS.key: dq_gold_predictions(spark, tables),
        datasets.MODEL_METRICS.key: dq_gold_metrics(spark, tables),
    }
    return quality.summarize_checks(quality.combine_reports(reports), RUN)


def dq_bad_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Return invalid price bars for remediation, with a flag for each failed check."""
    return quality.find_invalid_bars(read_table(spark, tables, "price_bars"))
