"""The bronze job: convert downloaded quotes into long-format daily bars and a ticker universe."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.operators.quality import check_prices
from candlemill.plans.running import (
    raise_empty_run,
    log_checks,
    log_tickers,
    run_concurrently,
)
from candlemill.plans.tickers import run_enrichment
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.datasets import FAILED_DOWNLOADS, PRICES
from candlemill.sources.lake import Lake
from candlemill.sources.quotes import (
    compute_download_outcomes,
    flatten_quotes,
    parse_headers,
)


class ReusePolicy(Enum):
    """Controls which existing partitions a rerun reuses."""

    NOTHING = auto()
    UNIVERSE = auto()
    PRICES_AND_UNIVERSE = auto()


def run_bronze(
    lake: Lake,
    responses: DataFrame,
    profiles: DataFrame,
    run_dates: Sequence[date],
    settings: Settings = DEFAULTS,
    reuse: ReusePolicy = ReusePolicy.UNIVERSE,
) -> None:
    """Write, enrich and validate bars, processing all the given run dates in the same passes.

    Tickers that were requested but not returned are recorded in ``audit/failed_downloads``.
    Runs with no bars write nothing. After the other runs finish, they raise ``EmptyRun``,
    which includes their failed downloads.
    """
    headers = materialize(parse_headers(_filter_run_dates(responses, run_dates)))
    written_dates = (
        lake.partitions(PRICES, run_dates)
        if reuse is ReusePolicy.PRICES_AND_UNIVERSE
        else []
    )
    if pending_dates := sorted(set(run_dates) - set(written_dates)):
        bars = flatten_quotes(
            _filter_run_dates(responses, pending_dates),
            _filter_run_dates(headers, pending_dates),
        )
        written_dates += lake.write(PRICES, bars)
    failed_downloads = compute_download_outcomes(responses, headers).filter(
        F.col("outcome") != "delivered"
    )
    if written_dates:
        prices = lake.read(PRICES, written_dates)
        rebuild = reuse is ReusePolicy.NOTHING
        run_concurrently(
            lake.spark,
            lambda: run_enrichment(
                lake, prices, profiles, written_dates, settings, rebuild
            ),
            lambda: log_checks(PRICES, check_prices(prices, ["dt"])),
            lambda: _write_failed_downloads(lake, failed_downloads, written_dates),
        )
    if empty_dates := sorted(set(run_dates) - set(written_dates)):
        log_tickers(
            _filter_run_dates(failed_downloads, empty_dates),
            "undelivered tickers",
            "the run's error",
        )
        raise_empty_run(
            PRICES, empty_dates, _filter_run_dates(failed_downloads, empty_dates)
        )


def _filter_run_dates(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    return df.filter(F.col("dt").isin(list(run_dates)))


def _write_failed_downloads(
    lake: Lake, failed_downloads: DataFrame, run_dates: list[date]
) -> None:
    written_dates = lake.replace(
        FAILED_DOWNLOADS, _filter_run_dates(failed_downloads, run_dates), run_dates
    )
    stored = lake.read(FAILED_DOWNLOADS, written_dates)
    log_tickers(stored, "undelivered tickers", lake.path(FAILED_DOWNLOADS))
