"""Queries on downloads and feed deliveries, upstream of feature computation."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.bars import find_history_gaps, find_revised_bars
from candlemill.operators.versions import collect_run_dates
from candlemill.operators.watchlists import build_download_plan, build_retry_plan
from candlemill.plans.bronze import run_bronze
from candlemill.plans.running import EmptyRun
from candlemill.reports import coverage
from candlemill.schemas import OHLCV
from candlemill.sources.datasets import PRICES
from candlemill.sources.lake import Lake
from candlemill.sources.quotes import compute_download_outcomes
from candlemill.sources.tables import read_table


def bronze_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the bronze job for every downloaded run date, and return the stored bars."""
    lake = Lake.scratch(spark)
    responses = read_table(spark, tables, "quote_responses")
    profiles = read_table(spark, tables, "ticker_profiles")
    with suppress(EmptyRun):
        run_bronze(lake, responses, profiles, collect_run_dates(responses))
    return lake.read(PRICES).select("dt", "ticker", "date", *OHLCV)


def download_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Return each requested ticker's download outcome per run, to expose silent data loss."""
    return compute_download_outcomes(read_table(spark, tables, "quote_responses"))


def download_retry_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Batch each run's undelivered tickers into retry requests."""
    return build_retry_plan(download_coverage(spark, tables))


def watchlist_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Build the download requests for each watchlist, with tickers deduplicated."""
    return build_download_plan(read_table(spark, tables, "watchlist_entries"))


def bar_revision_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find bars revised after delivery, which make previously computed features stale."""
    return find_revised_bars(read_table(spark, tables, "price_bars"))


def missing_trading_days(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in each ticker's history, measured in market trading days."""
    return find_history_gaps(read_table(spark, tables, "price_bars"))


def run_trading_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Count deliveries by trading date, assigning weekend deliveries to the preceding Friday."""
    return coverage.count_deliveries_by_trading_date(
        read_table(spark, tables, "price_bars")
    )


def approx_distinct_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate market coverage per run and month using approximate distinct counts."""
    return coverage.estimate_coverage(read_table(spark, tables, "price_bars"))
