"""Evaluate scores and picks against the next trading day's prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.functions.numeric import probability_bin, relative_change
from candlemill.operators.history import LIST_DAY_KEY, LIST_DAY_TICKER_KEY
from candlemill.operators.indicators import label_next_bar, with_label
from candlemill.operators.next_bar import with_next_bar
from candlemill.operators.picks import select_picks, flag_picks
from candlemill.settings import DEFAULTS, Settings

PRICE_BANDS = (0, 5, 20, 50, 100)


def daily_precision(
    scores: DataFrame, bars: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the scored ticker count, precision and hit rate (any pick hit) per list and date."""
    scores = materialize(scores)
    picks = select_picks(scores, LIST_DAY_KEY, settings.picks).select(
        *LIST_DAY_TICKER_KEY
    )
    metrics = (
        label_next_bar(with_next_bar(picks, bars), settings.features)
        .groupBy(*LIST_DAY_KEY)
        .agg(F.avg("target").alias("precision_at_5"), F.max("target").alias("hit_rate"))
    )
    ticker_counts = scores.groupBy(*LIST_DAY_KEY).agg(
        F.count("*").alias("num_tickers_scored")
    )
    return ticker_counts.join(metrics, list(LIST_DAY_KEY))


def lift_over_random(
    scores: DataFrame, bars: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each list's lift in pick precision over a random baseline.

    The baseline is the positive rate of all scored tickers. This is the expected precision of
    random picks, so no sampling is needed. Only dates with at least one labelled pick are included.
    """
    flagged = flag_picks(scores, LIST_DAY_KEY, settings.picks).select(
        *LIST_DAY_TICKER_KEY, "is_pick"
    )
    precision = F.col("precision")
    random_precision = F.col("random_precision")
    return (
        label_next_bar(with_next_bar(flagged, bars), settings.features)
        .groupBy(*LIST_DAY_KEY)
        .agg(
            F.avg(F.when(F.col("is_pick"), F.col("target"))).alias("precision"),
            F.avg("target").alias("random_precision"),
        )
        .filter(precision.isNotNull())
        .groupBy("list_id")
        .agg(
            F.count("*").alias("days"),
            F.avg(precision).alias("avg_precision"),
            F.avg(random_precision).alias("avg_random_precision"),
            F.try_divide(F.avg(precision), F.avg(random_precision)).alias("lift"),
            F.count_if(precision > random_precision).alias("days_better"),
        )
    )


def net_returns(
    picks: DataFrame, bars: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the picks' next-day open-to-close return per list and date, net of trading costs."""
    trades = with_next_bar(
        picks.filter(F.col("rank") <= settings.picks.top_k), bars
    ).filter((F.col("next_open") > 0) & (F.col("next_close") > 0))
    cumulative_window = Window.partitionBy("list_id").orderBy("as_of_date")
    return (
        trades.groupBy(*LIST_DAY_KEY)
        .agg(
            F.count("*").alias("trades"),
            F.avg(relative_change("next_close", "next_open")).alias("gross_return"),
        )
        .withColumn("net_return", F.col("gross_return") - settings.picks.trading_cost)
        .withColumn("total_net_return", F.sum("net_return").over(cumulative_window))
    )


def calibration(
    scores: DataFrame,
    bars: DataFrame,
    settings: Settings = DEFAULTS,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the observed positive rate and Brier score per predicted probability bin."""
    probability = F.col("predicted_probability")
    binned = scores.select(*LIST_DAY_TICKER_KEY, probability)
    binned = binned.withColumn("bin_no", probability_bin(probability, num_bins))
    return (
        label_next_bar(with_next_bar(binned, bars), settings.features)
        .dropna(subset=["bin_no", "target"])
        .groupBy("bin_no")
        .agg(
            F.count("*").alias("scores"),
            F.avg(probability).alias("avg_probability"),
            F.avg("target").alias("observed_rate"),
            F.avg((probability - F.col("target")) ** 2).alias("brier"),
        )
    )


def label_rates_by_price(
    bars: DataFrame, settings: Settings = DEFAULTS, min_return: float = 0.02
) -> DataFrame:
    """Compare positive label rates under dollar and percentage thresholds for each price band."""
    close, move = F.col("close"), F.col("next_move")
    band = F.greatest(*(F.when(close >= edge, edge) for edge in PRICE_BANDS))
    return (
        with_label(bars, settings.features)
        .filter((close > 0) & (F.col("next_open") > 0) & move.isNotNull())
        .groupBy(band.alias("band_from"))
        .agg(
            F.count("*").alias("bars"),
            F.avg("target").alias("dollar_rate"),
            F.avg((move / F.col("next_open") >= min_return).cast("int")).alias(
                "percent_rate"
            ),
        )
    )
