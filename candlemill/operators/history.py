"""Deduplicate the scores, picks and metrics of overlapping runs for each list and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import finite_or_null, nullify_non_finite
from candlemill.operators.versions import latest

LIST_DAY_KEY = ("list_id", "as_of_date")
LIST_DAY_TICKER_KEY = (*LIST_DAY_KEY, "ticker")


def with_as_of_date(df: DataFrame) -> DataFrame:
    """Fill null ``as_of_date`` values with the run date, as legacy runs did not record it."""
    return df.withColumn("as_of_date", F.coalesce("as_of_date", "dt"))


def current_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score per list, date and ticker, even if it is null or non-finite."""
    return latest(with_as_of_date(scores), LIST_DAY_TICKER_KEY, ["dt", "score_id"])


def filter_finite_scores(scores: DataFrame) -> DataFrame:
    """Keep only scores with a finite predicted probability."""
    return scores.filter(finite_or_null("predicted_probability").isNotNull())


def get_latest_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the latest scores if finite. A newer invalid score supersedes an older valid one."""
    return filter_finite_scores(current_scores(scores.drop("last_close"))).drop(
        "dt", "score_id"
    )


def get_latest_picks(picks: DataFrame) -> DataFrame:
    """Return the latest pick per list, date and ticker, retaining picks that a rerun dropped."""
    return latest(with_as_of_date(picks), LIST_DAY_TICKER_KEY, ["dt", "pick_id"])


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest metrics per list and test date, replacing NaN and infinity with null."""
    latest_metrics = latest(metrics, LIST_DAY_KEY, ["dt", "metric_id"])
    return nullify_non_finite(
        latest_metrics, "precision_at_5", "hit_rate", "positive_rate"
    )
