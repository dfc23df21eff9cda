"""Queries on company profiles and on which tickers qualify for scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.functions.numeric import parse_number
from candlemill.operators import universe
from candlemill.operators.bars import get_latest_bars, history_in_lookback
from candlemill.operators.versions import latest_run_date_subquery, get_latest_run_date
from candlemill.operators.watchlists import compute_watchlist_funnel
from candlemill.plans.tickers import run_enrichment
from candlemill.sources.lake import Lake
from candlemill.sources.tables import read_table


def ticker_enrich_job(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich all tickers with price data for the latest run date and return the universe."""
    run_date = get_latest_run_date(read_table(spark, tables, "price_bars"))
    return enrich_priced_tickers(Lake.scratch(spark), tables, run_date)


def market_cap_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each profile's market cap, with null and zero fallbacks for non-numeric values."""
    return (
        read_table(spark, tables, "ticker_profiles")
        .select(
            "profile_id",
            "ticker",
            parse_number("market_cap").alias("market_cap_value"),
            parse_number("market_cap", default=0.0).alias("market_cap_or_zero"),
        )
        .distinct()
    )


def universe_screen(spark: SparkSession, tables: str) -> DataFrame:
    """Return each ticker's screening results, showing why it is included or excluded."""
    profiles = universe.get_latest_profiles(
        read_table(spark, tables, "ticker_profiles")
    )
    flag_columns = (f"{check}_ok" for check in universe.SCREENING_CHECKS)
    return universe.screen_profiles(profiles).select(
        "ticker", *flag_columns, "in_universe"
    )


def universe_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count tickers removed per check and snapshot. A spike suggests upstream codes changed."""
    return universe.compute_screening_funnel(
        universe.get_latest_profiles_per_snapshot(
            read_table(spark, tables, "ticker_profiles")
        )
    )


def universe_sector_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the universe tickers available to the pick quotas, per snapshot and sector."""
    snapshots = universe.get_latest_profiles_per_snapshot(
        read_table(spark, tables, "ticker_profiles")
    )
    return universe.sector_counts(universe.members(snapshots))


def universe_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return universe membership and sector changes between consecutive snapshots."""
    return universe.detect_membership_changes(
        read_table(spark, tables, "ticker_profiles")
    )


def universe_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Return deduplicated bars for universe tickers, enriched with name, sector and industry."""
    bars = get_latest_bars(read_table(spark, tables, "price_bars"))
    return universe.join_bars_to_universe(bars, get_priced_universe(spark, tables))


def tickers_without_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Find tickers with price data whose latest profile lookup failed and needs a retry."""
    return universe.find_tickers_without_profile(
        read_table(spark, tables, "price_bars"),
        read_table(spark, tables, "ticker_profiles"),
    )


def lookback_eligibility(spark: SparkSession, tables: str) -> DataFrame:
    """Flag tickers with enough bars in the latest run's lookback window to compute features."""
    raw_bars = read_table(spark, tables, "price_bars")
    return history_in_lookback(raw_bars, latest_run_date_subquery(raw_bars))


def watchlist_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count each watchlist's tickers remaining after download, screening and history checks."""
    profiles = universe.get_latest_profiles(
        read_table(spark, tables, "ticker_profiles")
    )
    entries = read_table(spark, tables, "watchlist_entries")
    return compute_watchlist_funnel(
        entries, lookback_eligibility(spark, tables), universe.members(profiles)
    )


def get_priced_universe(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest profiles of tickers that pass screening and have price data."""
    profiles = universe.get_latest_profiles(
        read_table(spark, tables, "ticker_profiles")
    )
    priced_tickers = read_table(spark, tables, "price_bars").select("ticker").distinct()
    return materialize(universe.members(profiles).join(priced_tickers, "ticker"))


def enrich_priced_tickers(lake: Lake, tables: str, run_date: date) -> DataFrame:
    """Enrich all tickers with price data, then write and return the universe for ``run_date``."""
    bars = read_table(lake.spark, tables, "price_bars").withColumn(
        "dt", F.lit(run_date)
    )
    profiles = read_table(lake.spark, tables, "ticker_profiles")
    return run_enrichment(lake, bars, profiles, [run_date])
