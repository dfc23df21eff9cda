"""Silver job and backfill: transform bronze bars into labelled features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation

from candlemill.frames import materialize
from candlemill.operators import silver
from candlemill.operators.bars import bars_as_of_runs
from candlemill.operators.quality import check_features, short_histories
from candlemill.operators.universe import members, get_profiles_as_of_runs
from candlemill.plans.running import (
    log_checks,
    log_tickers,
    require_written_partitions,
    run_concurrently,
)
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.datasets import FEATURES, PRICES, SHORT_HISTORIES, TICKERS
from candlemill.sources.lake import Lake

log = logging.getLogger(__name__)


def run_silver(
    lake: Lake,
    run_date: date,
    settings: Settings = DEFAULTS,
    deliveries: DataFrame | None = None,
) -> None:
    """Write and check one run's features, or raise ``EmptyRun`` if there are none.

    Bars come from the run's ``bronze/prices`` partition, unless ``deliveries`` supplies
    versioned bars from a feed. The universe is the run's ``bronze/tickers`` partition.
    """
    version_col = "row_no" if deliveries is None else "bar_id"
    bar_versions = lake.read(PRICES, [run_date]) if deliveries is None else deliveries
    to_bars = partial(
        silver.bars_of_run, run_date=run_date, settings=settings, version=version_col
    )
    universe = lake.read(TICKERS, [run_date])
    bars = silver.filter_bars_by_run_universe(
        bar_versions, to_bars, universe, [run_date]
    )
    _publish(lake, bars, universe, [run_date], settings)


def run_backfill(
    lake: Lake,
    deliveries: DataFrame,
    profiles: DataFrame,
    run_dates: Sequence[date],
    settings: Settings = DEFAULTS,
) -> None:
    """Rebuild features for past runs from the bars and profiles available as of each run date.

    All runs are built in one query plan. No other bronze, silver or gold partition is modified.
    """
    run_dates = sorted(set(run_dates))
    if run_dates:
        lookback = settings.download.lookback_days
        to_bars = partial(bars_as_of_runs, run_dates=run_dates, lookback_days=lookback)
        run_profiles = get_profiles_as_of_runs(deliveries, profiles, run_dates)
        universe = materialize(members(run_profiles, settings.universe))
        bars = silver.filter_bars_by_run_universe(
            deliveries, to_bars, universe, run_dates
        )
        _publish(lake, bars, universe, run_dates, settings)


def check_silver(
    lake: Lake, run_dates: Sequence[date], settings: Settings = DEFAULTS
) -> None:
    """Log quality checks on stored features and record tickers with insufficient history."""
    features = lake.read(FEATURES, run_dates)
    run_concurrently(
        lake.spark,
        lambda: log_checks(
            FEATURES, check_features(features, ["dt"], settings.features.min_bars)
        ),
        lambda: write_short_histories(lake, features, run_dates, settings),
    )


def write_short_histories(
    lake: Lake,
    features: DataFrame,
    run_dates: Sequence[date] = (),
    settings: Settings = DEFAULTS,
) -> None:
    """Write the tickers with too few feature rows to ``audit/short_histories``."""
    audit_df = short_histories(features, settings.features.min_bars)
    written_dates = lake.replace(SHORT_HISTORIES, audit_df, run_dates)
    log_tickers(
        lake.read(SHORT_HISTORIES, written_dates),
        "short histories",
        lake.path(SHORT_HISTORIES),
    )


def _publish(
    lake: Lake,
    bars: DataFrame,
    universe: DataFrame,
    run_dates: list[date],
    settings: Settings,
) -> None:
    observation = Observation()
    written_dates = lake.write(
        FEATURES, silver.build_silver_features(bars, universe, settings, observation)
    )
    # Spark discards the observations of a plan that turns out to be empty.
    counts = (
        observation.get
        if written_dates
        else silver.compute_ticker_counts(bars, settings).first().asDict()
    )
    log.info("%(too_short)d of %(tickers)d tickers skipped as too short", counts)
    if written_dates:
        check_silver(lake, written_dates, settings)
    require_written_partitions(FEATURES, run_dates, written_dates)
