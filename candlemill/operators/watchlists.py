"""Manually curated watchlists and their download plans. List sizes may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.symbols import is_common_symbol
from candlemill.operators.hot_keys import join_lookup
from candlemill.operators.ordering import number_rows
from candlemill.settings import DEFAULTS, Settings


def _has_ticker() -> Column:
    return F.col("ticker") != ""


def get_watchlist_members(entries: DataFrame) -> DataFrame:
    """Return the distinct (list, ticker) pairs, excluding blank entries."""
    return entries.filter(_has_ticker()).select("list_id", "ticker").distinct()


def assign_batches(
    df: DataFrame, by: str, order_by: Sequence[str], batch_size: int
) -> DataFrame:
    """Add each row's ``position`` within its group and its request batch, ``batch_no``."""
    numbered = number_rows(df, [by], order_by, {"position": []})
    return numbered.withColumn("batch_no", F.ceil(F.col("position") / batch_size))


def build_download_plan(entries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate each list's tickers and batch them into requests in order of first occurrence.

    Symbols that are not common stock keep their position, with ``is_valid`` set to false.
    """
    first_occurrences = (
        entries.filter(_has_ticker())
        .groupBy("list_id", "ticker")
        .agg(
            F.min("entry_id").alias("entry_id"),
            F.min_by("theme", "entry_id").alias("theme"),
            F.count("*").alias("occurrences"),
        )
    )
    return (
        assign_batches(
            first_occurrences, "list_id", ["entry_id"], settings.download.batch_size
        )
        .withColumn("is_valid", is_common_symbol("ticker", settings.universe))
        .drop("entry_id")
    )


def build_retry_plan(outcomes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each run's undelivered tickers cut into new requests, those tried least often first.

    A ticker that has used up its attempts is listed as ``exhausted``, without a ``batch_no``.
    """
    failed_downloads = outcomes.filter(F.col("outcome") != "delivered")
    retries = failed_downloads.select("dt", "ticker", "outcome", "attempts")
    exhausted = F.col("attempts") >= settings.download.max_attempts
    return assign_batches(
        retries, "dt", ["attempts", "ticker"], settings.download.batch_size
    ).withColumns(
        {"batch_no": F.when(~exhausted, F.col("batch_no")), "exhausted": exhausted}
    )


def compute_watchlist_funnel(
    entries: DataFrame, histories: DataFrame, universe: DataFrame
) -> DataFrame:
    """Count each list's tickers at successive stages: priced, in the universe, enough history.

    ``histories`` has one row per priced ticker with an ``eligible`` flag.
    """
    in_universe = universe.select("ticker", F.lit(True).alias("in_universe"))
    priced_tickers = histories.filter(_has_ticker()).select("ticker", "eligible")
    ticker_status = priced_tickers.join(in_universe, "ticker", "left")
    entry_counts = entries.groupBy("list_id", "ticker").agg(
        F.count("*").alias("entries")
    )
    return (
        join_lookup(entry_counts, ticker_status, ["ticker"], ["list_id"], "left")
        .groupBy("list_id")
        .agg(
            F.sum("entries").alias("entries"),
            F.count_if(_has_ticker()).alias("tickers"),
            F.count("eligible").alias("priced"),
            F.count_if("in_universe").alias("in_universe"),
            F.count_if(F.col("in_universe") & F.col("eligible")).alias("eligible"),
        )
    )
