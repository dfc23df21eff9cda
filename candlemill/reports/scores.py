"""Reports on all scored tickers, and the dashboard's KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import finite_or_null, probability_bin
from candlemill.operators import history
from candlemill.operators.history import LIST_DAY_KEY, LIST_DAY_TICKER_KEY
from candlemill.operators.quantiles import approximate_quantiles


def probability_histogram(scores: DataFrame, bins: int = 30) -> DataFrame:
    """Count tickers per watchlist, date and equal-width bin of [0, 1], including empty bins."""
    binned_scores = history.get_latest_valid_scores(scores.drop("sector")).select(
        *LIST_DAY_KEY, probability_bin("predicted_probability", bins).alias("bin_no")
    )
    bin_counts = F.array(
        *(F.expr(f"count_if(bin_no = {bin_no})") for bin_no in range(bins))
    )
    return (
        binned_scores.filter(F.isnotnull("bin_no"))
        .groupBy(*LIST_DAY_KEY)
        .agg(bin_counts.alias("counts"))
        .select(*LIST_DAY_KEY, F.posexplode("counts").alias("bin_no", "tickers"))
        .select(
            *LIST_DAY_KEY,
            "bin_no",
            (F.col("bin_no") / bins).alias("bin_from"),
            "tickers",
        )
    )


def sector_probabilities(scores: DataFrame) -> DataFrame:
    """Compute ticker count, mean and max probability per watchlist, date and non-null sector."""
    probability = finite_or_null("predicted_probability")
    return (
        history.current_scores(scores.drop("last_close"))
        .filter(F.isnotnull("sector"))
        .groupBy(*LIST_DAY_KEY, "sector")
        .agg(
            F.count("*").alias("tickers"),
            F.avg(probability).alias("avg_prob"),
            F.max(probability).alias("max_prob"),
        )
    )


def estimate_probability_quantiles(scores: DataFrame) -> DataFrame:
    """Estimate the daily 50th, 90th and 99th probability percentiles across all watchlists."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    valid_scores = history.get_latest_valid_scores(scores.drop("sector"))
    estimates = approximate_quantiles(
        valid_scores, ["as_of_date"], ["predicted_probability"], quantiles
    )
    return estimates.select(
        "as_of_date", F.col("value_count").alias("scores"), *quantiles
    )


def headline_figures(
    picks: DataFrame, scores: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return tickers scored, top probability and backtest summary per watchlist and pick date."""
    projected_picks = picks.select(
        *LIST_DAY_TICKER_KEY, "predicted_probability", "dt", "pick_id"
    )
    top_probabilities = (
        history.get_latest_picks(projected_picks)
        .groupBy(*LIST_DAY_KEY)
        .agg(F.max(finite_or_null("predicted_probability")).alias("top_probability"))
    )
    ticker_counts = (
        history.with_as_of_date(scores)
        .groupBy(*LIST_DAY_KEY)
        .agg(F.count_distinct("ticker").alias("tickers_scored"))
    )
    backtest_summary = (
        history.get_latest_metrics(metrics)
        .groupBy("list_id")
        .agg(
            F.count("*").alias("days_evaluated"),
            F.avg("precision_at_5").alias("avg_precision"),
            F.max("precision_at_5").alias("best_precision"),
            F.avg("hit_rate").alias("avg_hit_rate"),
        )
    )
    return (
        ticker_counts.join(top_probabilities, list(LIST_DAY_KEY), "right")
        .join(backtest_summary, "list_id", "left")
        .fillna(0, ["tickers_scored", "days_evaluated"])
    )
