"""Queries that rank stored scores, select picks and evaluate them against later prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import outcomes, picks
from candlemill.operators.bars import get_latest_bars
from candlemill.operators.history import (
    LIST_DAY_KEY,
    LIST_DAY_TICKER_KEY,
    get_latest_picks,
    get_latest_valid_scores,
)
from candlemill.settings import PickSettings
from candlemill.sources.tables import read_table

PROBABILITY_COLUMN = "predicted_probability"

ALTERNATIVE_PICK_SETTINGS = {
    "quota_3": PickSettings(top_k=3),
    "quota_8": PickSettings(top_k=8),
    "plain_5": PickSettings(top_k=5, quotas={}),
}


def rank_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all scored tickers per list and day, overall and within each sector."""
    ranked = picks.rank_all(_read_scores(spark, tables), LIST_DAY_KEY)
    return ranked.select(
        *LIST_DAY_TICKER_KEY, "sector", PROBABILITY_COLUMN, "rank", "sector_rank"
    )


def topk_sector_quota(spark: SparkSession, tables: str) -> DataFrame:
    """Select five picks per list and day: sector quotas first, then the top remaining scores."""
    selected = picks.select_picks(_read_scores(spark, tables), LIST_DAY_KEY)
    return selected.select(
        *LIST_DAY_TICKER_KEY, "sector", PROBABILITY_COLUMN, "by_quota", "rank"
    )


def topk_setting_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Return the picks under alternative top-k and sector quota settings."""
    selected = picks.compare_rules(
        _read_scores(spark, tables), LIST_DAY_KEY, ALTERNATIVE_PICK_SETTINGS
    )
    return selected.select("setting", *LIST_DAY_TICKER_KEY, PROBABILITY_COLUMN, "rank")


def picks_first_order(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all scores per list and day, with picks ordered first."""
    ranked = picks.rank_picks_first(
        _read_scores(spark, tables), LIST_DAY_KEY, sector_rank=False
    )
    return ranked.select(*LIST_DAY_TICKER_KEY, PROBABILITY_COLUMN, "is_pick", "rank")


def dash_top_scores_with_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 scores and the lowest pick score, to show the effect of sector quotas."""
    top_scores = picks.top_scores_with_cutoff(
        _read_scores(spark, tables), LIST_DAY_KEY, leaders=20
    )
    return top_scores.select(
        *LIST_DAY_TICKER_KEY, "position", PROBABILITY_COLUMN, "cutoff"
    )


def precision_hit_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision and hit rate per list and day. A hit is a next-day rise of $1 or more."""
    return outcomes.daily_precision(
        _read_scores(spark, tables), _read_current_bars(spark, tables)
    )


def picks_vs_random_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each list's precision with the expected precision of a random baseline."""
    return outcomes.lift_over_random(
        _read_scores(spark, tables), _read_current_bars(spark, tables)
    )


def picks_net_return(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the daily and cumulative returns of the picks, net of trading costs."""
    pick_history = read_table(spark, tables, "pick_history")
    latest_picks = get_latest_picks(
        pick_history.select(*LIST_DAY_TICKER_KEY, "rank", "dt", "pick_id")
    )
    return outcomes.net_returns(latest_picks, _read_current_bars(spark, tables))


def score_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Build a ten-bin calibration table of predicted probabilities versus observed rates."""
    return outcomes.calibration(
        _read_scores(spark, tables), _read_current_bars(spark, tables)
    )


def _read_scores(spark: SparkSession, tables: str) -> DataFrame:
    return get_latest_valid_scores(read_table(spark, tables, "score_history"))


def _read_current_bars(spark: SparkSession, tables: str) -> DataFrame:
    return get_latest_bars(read_table(spark, tables, "price_bars"))
