"""Queries for individual indicator groups, labels and the full silver jobs."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import indicators, silver
from candlemill.operators.bars import BAR_KEY, get_latest_bars
from candlemill.operators.outcomes import label_rates_by_price
from candlemill.operators.versions import get_latest_run_date, collect_run_dates
from candlemill.plans.running import EmptyRun
from candlemill.plans.silver import run_backfill, run_silver
from candlemill.queries.universe import enrich_priced_tickers, get_priced_universe
from candlemill.reports.features import summarize_tickers
from candlemill.settings import Settings
from candlemill.sources.datasets import FEATURES
from candlemill.sources.lake import Lake
from candlemill.sources.tables import read_table

BACKFILL_RUNS = 5

SHORT_WINDOW_CONFIG = {
    "features": {
        "min_bars": 40,
        "short_window": 3,
        "medium_window": 7,
        "long_window": 15,
        "extra_long_window": 30,
        "rsi_window": 9,
        "atr_window": 10,
        "target_move": 0.5,
    }
}

# Aliases that omit the window length, for columns whose windows are overridden above.
GENERIC_COLUMN_NAMES = {
    "sma_5d": "sma_short",
    "sma_10d": "sma_medium",
    "sma_20d": "sma_long",
    "sma_50d": "sma_extra_long",
    "vol_avg_20d": "vol_avg_long",
    "volatility_20d": "volatility",
    "return_5d": "return_short",
    "rsi_14d": "rsi",
    "atr_14d": "atr",
}


def feat_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 5- and 20-day average volume and the volume spike ratio."""
    return _select_indicators(
        spark, tables, "vol_avg_5d", "vol_avg_20d", "vol_spike_ratio"
    )


def feat_atr(spark: SparkSession, tables: str) -> DataFrame:
    """Return the true range and average true range (ATR), which include overnight gaps."""
    return _select_indicators(spark, tables, "true_range", "atr_14d", "atr_pct")


def feat_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute close-to-close returns over 1, 3 and 5 bars."""
    return _select_indicators(
        spark, tables, "daily_return", "return_1d", "return_3d", "return_5d"
    )


def feat_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Compute volatility as the sample standard deviation of a ticker's last 20 returns."""
    return _select_indicators(spark, tables, "volatility_20d")


def feat_rsi(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 14-day relative strength index (RSI), on a scale of 0 to 100."""
    return _select_indicators(spark, tables, "rsi_14d")


def feat_sma(spark: SparkSession, tables: str) -> DataFrame:
    """Return four simple moving averages (SMA) and the close-to-SMA distances."""
    sma_cols = ("sma_5d", "sma_10d", "sma_20d", "sma_50d")
    distance_cols = ("price_vs_sma5", "price_vs_sma20", "price_vs_sma50")
    return _select_indicators(spark, tables, *sma_cols, *distance_cols)


def feat_gap_range(spark: SparkSession, tables: str) -> DataFrame:
    """Return the overnight gap and intraday range."""
    return _select_indicators(
        spark, tables, "gap", "intraday_range", "intraday_range_pct"
    )


def label_next_day_move(spark: SparkSession, tables: str) -> DataFrame:
    """Return the target label and the next-day price move it is derived from."""
    labelled = indicators.with_label(_read_current_bars(spark, tables))
    return labelled.select(*BAR_KEY, "next_date", "next_move", "target")


def feat_custom_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Build features with shorter windows, a lower label threshold and less required history."""
    settings = Settings.from_mapping(SHORT_WINDOW_CONFIG)
    features = indicators.labelled_features(
        _read_current_bars(spark, tables), settings.features
    )
    return features.select(
        *BAR_KEY, *GENERIC_COLUMN_NAMES, "target"
    ).withColumnsRenamed(GENERIC_COLUMN_NAMES)


def core_feature_dropout(spark: SparkSession, tables: str) -> DataFrame:
    """Count the bars dropped for a missing core indicator, by ticker and reason."""
    return indicators.count_missing_indicators(_read_current_bars(spark, tables))


def label_rate_by_price_band(spark: SparkSession, tables: str) -> DataFrame:
    """Compare $1 and 2% label rates by price band to show the $1 label's bias to high prices."""
    return label_rates_by_price(_read_current_bars(spark, tables))


def silver_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the enrichment and silver jobs for the latest run, and return the stored features."""
    lake = Lake.scratch(spark)
    deliveries = read_table(spark, tables, "price_bars")
    run_date = get_latest_run_date(deliveries)
    enrich_priced_tickers(lake, tables, run_date)
    with suppress(EmptyRun):
        run_silver(lake, run_date, deliveries=deliveries)
    return lake.read(FEATURES)


def silver_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill silver as of each of the last five runs, and summarize it by run and ticker."""
    lake = Lake.scratch(spark)
    deliveries = read_table(spark, tables, "price_bars")
    profiles = read_table(spark, tables, "ticker_profiles")
    with suppress(EmptyRun):
        run_backfill(
            lake, deliveries, profiles, collect_run_dates(deliveries)[-BACKFILL_RUNS:]
        )
    return summarize_tickers(lake.read(FEATURES))


def build_latest_silver_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build the :func:`silver_features_job` rows plus next-bar prices, without using a lake."""
    deliveries = read_table(spark, tables, "price_bars")
    run_date = get_latest_run_date(deliveries)
    universe = get_priced_universe(spark, tables).withColumn("dt", F.lit(run_date))
    to_bars = partial(silver.bars_of_run, run_date=run_date)
    bars = silver.filter_bars_by_run_universe(deliveries, to_bars, universe, [run_date])
    return silver.build_silver_features(bars, universe)


def _read_current_bars(spark: SparkSession, tables: str) -> DataFrame:
    return get_latest_bars(read_table(spark, tables, "price_bars"))


def _select_indicators(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return indicators.with_indicators(_read_current_bars(spark, tables)).select(
        *BAR_KEY, *columns
    )
