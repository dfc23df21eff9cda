"""The daily pipeline: run bronze, silver and gold for one date, writing each layer to the lake."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.model.backtest import summarize_backtest
from candlemill.plans.bronze import ReusePolicy, run_bronze
from candlemill.plans.gold import run_gold
from candlemill.plans.publishing import GOLD_DATASETS
from candlemill.plans.running import EmptyRun
from candlemill.plans.silver import check_silver, run_silver
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources import datasets
from candlemill.sources.lake import Lake

RUN_DATASETS = (
    datasets.PRICES,
    datasets.TICKERS,
    datasets.FEATURES,
    datasets.PICKS,
    datasets.ALL_PREDICTIONS,
    datasets.MODEL_METRICS,
)

# Every dataset a run writes, ordered by layer. Each layer starts with its required dataset.
_DATASET_WRITE_ORDER = (
    datasets.PRICES,
    datasets.RAW_TICKERS,
    datasets.TICKERS,
    datasets.FAILED_DOWNLOADS,
    datasets.UNIVERSE_FUNNEL,
    datasets.SECTOR_COUNTS,
    datasets.FEATURES,
    datasets.SHORT_HISTORIES,
    *GOLD_DATASETS,
    *(dataset.csv_copy for dataset in GOLD_DATASETS),
    datasets.MODELS,
)


def run_daily_pipeline(
    lake: Lake,
    responses: DataFrame,
    profiles: DataFrame,
    run_date: date,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> None:
    """Run the pipeline for one day, from downloaded quotes to published picks.

    Empty prices, features or predictions raise ``EmptyRun``. An empty universe, an empty
    backtest and failed checks only log warnings. Each step overwrites only this run date's
    partitions, so an interrupted run can be recovered by rerunning it. With ``resume``, prices
    and features that were already written are validated but not recomputed.
    """
    resumed = resume and lake.partitions(datasets.PRICES, [run_date])
    reuse = ReusePolicy.PRICES_AND_UNIVERSE if resumed else ReusePolicy.UNIVERSE
    run_bronze(lake, responses, profiles, [run_date], settings, reuse)
    if resumed and lake.partitions(datasets.FEATURES, [run_date]):
        check_silver(lake, [run_date], settings)
    else:
        run_silver(lake, run_date, settings)
    run_gold(lake, run_date, settings)


def rebuild_runs(
    lake: Lake,
    responses: DataFrame,
    profiles: DataFrame,
    run_dates: Sequence[date],
    settings: Settings = DEFAULTS,
) -> None:
    """Rebuild the given run dates from scratch using these inputs.

    An empty layer is logged instead of raising an error. Stale output from earlier runs is
    invalidated in that layer and all downstream layers.
    """
    with _invalidate_on_empty_run(lake):
        run_bronze(lake, responses, profiles, run_dates, settings, ReusePolicy.NOTHING)
    for source, job in ((datasets.PRICES, run_silver), (datasets.FEATURES, run_gold)):
        for run_date in lake.partitions(source, run_dates):
            with _invalidate_on_empty_run(lake):
                job(lake, run_date, settings)


def summarize_run(lake: Lake, run_date: date) -> DataFrame:
    """Return one row of counts, backtest means and picks from the lake; empty if the run failed."""

    def read_run(dataset: datasets.Dataset) -> DataFrame:
        return lake.read(dataset, [run_date])

    def compute_counts(dataset: datasets.Dataset, prefix: str) -> DataFrame:
        row_count = F.count("*")
        ticker_count = F.count_distinct("ticker")
        counts = [
            row_count.alias(f"{prefix}_rows"),
            ticker_count.alias(f"{prefix}_tickers"),
        ]
        return read_run(dataset).groupBy("dt").agg(*counts)

    prediction_aggs = [
        F.max("as_of_date").alias("as_of_date"),
        F.count("*").alias("tickers_scored"),
    ]
    # Safe to collect: a run's picks are limited to top_k or the sum of the quotas.
    ranked_picks = F.sort_array(F.collect_list(F.struct("rank", "ticker")))
    universe_counts = (
        read_run(datasets.TICKERS)
        .groupBy("dt")
        .agg(F.count("*").alias("universe_tickers"))
    )
    return (
        compute_counts(datasets.PRICES, "price")
        .join(universe_counts, "dt", "left")
        .join(compute_counts(datasets.FEATURES, "feature"), "dt")
        .join(
            read_run(datasets.ALL_PREDICTIONS).groupBy("dt").agg(*prediction_aggs), "dt"
        )
        .join(
            summarize_backtest(read_run(datasets.MODEL_METRICS), ["dt"]), "dt", "left"
        )
        .join(
            read_run(datasets.PICKS)
            .groupBy("dt")
            .agg(ranked_picks["ticker"].alias("picks")),
            "dt",
        )
        .fillna(0, ["universe_tickers", "backtest_days"])
    )


def count_dataset_rows(lake: Lake) -> DataFrame:
    """Count the stored rows per run date in each dataset of the daily pipeline."""
    row_counts = (
        lake.read(dataset)
        .groupBy(F.lit(dataset.key).alias("dataset"), "dt")
        .agg(F.count("*").alias("row_count"))
        for dataset in RUN_DATASETS
    )
    return reduce(DataFrame.unionByName, row_counts)


@contextmanager
def _invalidate_on_empty_run(lake: Lake) -> Iterator[None]:
    try:
        yield
    except EmptyRun as error:
        for dataset in _DATASET_WRITE_ORDER[
            _DATASET_WRITE_ORDER.index(error.dataset) :
        ]:
            lake.withdraw(dataset, error.run_dates)
