"""Shared job utilities for error handling, quality check logging and concurrent execution."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import groupby
from operator import attrgetter
from typing import NoReturn

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from candlemill.operators.quality import format_summary_line
from candlemill.sources.datasets import Dataset

log = logging.getLogger(__name__)

MAX_LOGGED_TICKERS = 20


class EmptyRun(RuntimeError):
    """Raised when a step has no rows to write. The failed step leaves the lake unchanged.

    After a failed download, ``undelivered`` lists every requested ticker and its outcome.
    """

    def __init__(
        self,
        dataset: Dataset,
        run_dates: Iterable[date],
        undelivered: DataFrame | None = None,
    ) -> None:
        self.dataset = dataset
        self.run_dates = sorted(run_dates)
        self.undelivered = undelivered
        super().__init__(
            f"no rows for {dataset.key} on {', '.join(map(str, self.run_dates))}"
        )


def raise_empty_run(
    dataset: Dataset, run_dates: Iterable[date], undelivered: DataFrame | None = None
) -> NoReturn:
    """Log and raise an :class:`EmptyRun` for runs that produced no rows for a dataset."""
    error = EmptyRun(dataset, run_dates, undelivered)
    log.error("run failed: %s", error)
    raise error


def require_written_partitions(
    dataset: Dataset, run_dates: Iterable[date], written_dates: Iterable[date]
) -> None:
    """Raise :class:`EmptyRun` unless a partition was written for every run date."""
    if missing_dates := set(run_dates) - set(written_dates):
        raise_empty_run(dataset, missing_dates)


def log_checks(dataset: Dataset, report: DataFrame) -> list[Row]:
    """Log a small quality report by ``dt`` and return its rows. Failed checks only log warnings."""
    results = sorted(report.collect(), key=attrgetter("dt"))
    for run_date, run_results in groupby(results, attrgetter("dt")):
        checks = list(run_results)
        failures = [check for check in checks if not check.passed]
        log.info(
            "%s %s",
            run_date,
            format_summary_line(dataset.key, len(checks), len(failures)),
        )
        for check in failures:
            log.warning(
                "%s %s %s: %s", run_date, dataset.key, check.check_name, check.message
            )
    return results


def log_tickers(df: DataFrame, issue: str, audit_path: str) -> None:
    """Log a warning with the ticker count, audit path and first tickers, unless ``df`` is empty."""
    preview = df.select("dt", "ticker").orderBy("dt", "ticker").take(MAX_LOGGED_TICKERS)
    if preview:
        total = len(preview) if len(preview) < MAX_LOGGED_TICKERS else df.count()
        names = ", ".join(f"{row.ticker} ({row.dt})" for row in preview)
        log.warning(
            "%d %s, all listed in %s, beginning with %s",
            total,
            issue,
            audit_path,
            names,
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps as concurrent Spark jobs so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
