"""Reports on published picks. Reruns and duplicate rows are included unless stated otherwise.

``top`` is the rank cutoff (five by default). Output column names do not change with it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numeric import finite_or_null
from candlemill.operators.history import LIST_DAY_KEY, get_latest_picks, with_as_of_date
from candlemill.operators.hot_keys import with_group_aggregates
from candlemill.settings import DEFAULTS

DEFAULT_TOP_K = DEFAULTS.picks.top_k


def get_picks_for_run(
    picks: DataFrame, run_date: date, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each watchlist's top-ranked picks for ``run_date``."""
    return _filter_top_ranks(picks, top).filter(F.col("dt") == run_date)


def get_latest_run_picks(picks: DataFrame, top: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top-ranked picks from each watchlist's latest run, even if it is now inactive."""
    picks_with_last_run = with_group_aggregates(
        picks, ["list_id"], ["dt", "ticker"], {"_last_run": F.max("dt")}
    )
    return (
        _filter_top_ranks(picks_with_last_run, top)
        .filter(F.col("dt") == F.col("_last_run"))
        .drop("_last_run")
    )


def sector_performance(picks: DataFrame, top: int = DEFAULT_TOP_K) -> DataFrame:
    """Summarize top-ranked picks per sector: count, probability statistics and distinct dates."""
    return (
        _filter_top_ranks(picks, top)
        .groupBy("sector")
        .agg(
            F.count("*").alias("times_in_top5"),
            *_probability_aggregates("avg", "min", "max"),
            F.count_distinct("as_of_date").alias("unique_days"),
        )
    )


def most_picked(
    picks: DataFrame, limit: int = 20, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the tickers that appear most often among the top-ranked picks."""
    return (
        _filter_top_ranks(picks, top)
        .groupBy("ticker", "sector")
        .agg(
            F.count("*").alias("times_in_top5"),
            *_probability_aggregates("avg"),
            F.avg(finite_or_null("last_close")).alias("avg_close_price"),
            F.min("as_of_date").alias("first_picked"),
            F.max("as_of_date").alias("last_picked"),
        )
        .orderBy(F.desc("times_in_top5"), "ticker", F.asc_nulls_last("sector"))
        .limit(limit)
    )


def daily_statistics(predictions: DataFrame, days: int = 30) -> DataFrame:
    """Compute counts and probability statistics of picks or scores for the most recent dates."""
    return (
        predictions.groupBy("as_of_date")
        .agg(
            F.count("*").alias("tickers_scored"),
            *_probability_aggregates("avg", "max", "min"),
        )
        .orderBy(F.desc_nulls_last("as_of_date"))
        .limit(days)
    )


def available_dates(picks: DataFrame) -> DataFrame:
    """Return each watchlist's pick dates with their run counts and recency rank (``position``)."""
    recency_window = Window.partitionBy("list_id").orderBy(F.desc("as_of_date"))
    run_counts = (
        with_as_of_date(picks)
        .groupBy(*LIST_DAY_KEY)
        .agg(F.count_distinct("dt").alias("runs"))
    )
    recency_rank = F.row_number().over(recency_window).cast("long")
    return run_counts.select(*LIST_DAY_KEY, recency_rank.alias("position"), "runs")


def compute_sector_shares(picks: DataFrame) -> DataFrame:
    """Compute sector shares of deduplicated picks per watchlist and date, ignoring null sectors."""
    latest_picks = get_latest_picks(
        picks.select(*LIST_DAY_KEY, "ticker", "sector", "dt", "pick_id")
    )
    sector_counts = (
        latest_picks.filter(F.isnotnull("sector"))
        .groupBy(*LIST_DAY_KEY, "sector")
        .agg(F.count("*").alias("picks"))
    )
    daily_total = F.sum("picks").over(Window.partitionBy(*LIST_DAY_KEY))
    return sector_counts.withColumn("share", F.col("picks") / daily_total)


def _filter_top_ranks(picks: DataFrame, top: int) -> DataFrame:
    return picks.filter(F.col("rank") <= top)


def _probability_aggregates(*agg_funcs: str) -> list[Column]:
    probability = finite_or_null("predicted_probability")
    return [
        F.call_function(name, probability).alias(f"{name}_probability")
        for name in agg_funcs
    ]
