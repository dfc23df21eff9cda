"""Enrichment job: look up each run's company profiles and filter them to the ticker universe."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from candlemill.frames import create_literal_df
from candlemill.operators import universe
from candlemill.operators.versions import collect_run_dates
from candlemill.plans.running import run_concurrently
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.datasets import (
    RAW_TICKERS,
    SECTOR_COUNTS,
    TICKERS,
    UNIVERSE_FUNNEL,
)
from candlemill.sources.lake import Lake

log = logging.getLogger(__name__)


def run_enrichment(
    lake: Lake,
    priced_tickers: DataFrame,
    profiles: DataFrame,
    run_dates: Sequence[date],
    settings: Settings = DEFAULTS,
    rebuild: bool = False,
) -> DataFrame:
    """Write and return each run's universe, given the tickers with prices for each ``dt``.

    Unless ``rebuild`` is set, an existing non-empty universe is reused so that a restarted run
    processes the same tickers even if profiles have changed. Counts after each screening step
    and per sector are written to ``audit/universe_funnel`` and ``audit/sector_counts``.
    """
    existing_dates = [] if rebuild else collect_run_dates(lake.read(TICKERS, run_dates))
    missing_dates = sorted(set(run_dates) - set(existing_dates))
    if missing_dates:
        run_profiles = universe.get_profiles_for_runs(
            priced_tickers.filter(F.col("dt").isin(missing_dates)), profiles
        )
        lake.replace(RAW_TICKERS, run_profiles, missing_dates)
        raw_tickers = lake.read(RAW_TICKERS, missing_dates)
        members = universe.members(raw_tickers, settings.universe)
        run_concurrently(
            lake.spark,
            lambda: _write_universe(lake, members, missing_dates),
            lambda: _write_universe_funnel(
                lake,
                universe.compute_screening_funnel(raw_tickers, settings.universe),
                missing_dates,
            ),
            lambda: _write_sector_counts(
                lake, universe.sector_counts(members), missing_dates
            ),
        )
    return lake.read(TICKERS, run_dates)


def _write_universe(lake: Lake, members: DataFrame, run_dates: Sequence[date]) -> None:
    for run_date in sorted(
        set(run_dates) - set(lake.replace(TICKERS, members, run_dates))
    ):
        log.warning(
            "%s the universe is empty, so all priced tickers will be used", run_date
        )


def _write_universe_funnel(
    lake: Lake, funnel: DataFrame, run_dates: Sequence[date]
) -> None:
    # Safe to collect: the funnel has only five rows per run.
    steps = sorted(funnel.collect())
    for step in steps:
        log.info(
            "%s %d tickers remain after step '%s'", step.dt, step.remaining, step.step
        )
    df = create_literal_df(
        lake.spark, [step.asDict() for step in steps], UNIVERSE_FUNNEL.schema
    )
    lake.replace(UNIVERSE_FUNNEL, df.coalesce(1), run_dates)


def _write_sector_counts(
    lake: Lake, counts: DataFrame, run_dates: Sequence[date]
) -> None:
    totals = Observation()
    counts = counts.observe(
        totals, F.sum("tickers").alias("tickers"), F.count("*").alias("rows")
    )
    if lake.replace(SECTOR_COUNTS, counts, run_dates):
        log_args = totals.get["tickers"], totals.get["rows"], lake.path(SECTOR_COUNTS)
        log.info("%d tickers counted in sectors; all %d are in %s", *log_args)
