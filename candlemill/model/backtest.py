"""Walk-forward evaluation: each day is scored by a model trained only on earlier days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import create_literal_df
from candlemill.functions.numeric import relative_change
from candlemill.model.fitted import Model
from candlemill.model.folds import LabelledHistory
from candlemill.model.inputs import label
from candlemill.model.scoring import score_as_of_dates
from candlemill.model.training import fit_folds
from candlemill.operators.indicators import move_label
from candlemill.operators.picks import select_picks, flag_picks
from candlemill.schemas import DATE, LONG, MODEL_INPUTS, schema
from candlemill.settings import DEFAULTS, PickSettings, Settings

DAY_KEY = ("as_of_date",)
FOLD_SCHEMA = schema(as_of_date=DATE, test_rows=LONG, train_rows=LONG, positives=LONG)


def out_of_sample_scores(
    history: LabelledHistory,
    settings: PickSettings = DEFAULTS.picks,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the probability, target and ``is_pick`` for every ticker on every backtest day."""
    scores = score_as_of_dates(history, fit_folds(history, history.backtest_folds))
    columns = [*DAY_KEY, "ticker", "sector", "target", *carry, "predicted_probability"]
    return flag_picks(scores.select(columns), DAY_KEY, settings)


def backtest_metrics(
    history: LabelledHistory,
    models: Sequence[Model],
    settings: PickSettings = DEFAULTS.picks,
) -> DataFrame:
    """Compute, per backtest day, the precision of the picks and whether any pick was a hit.

    Both are null on a day whose labels are not yet known. ``positive_rate`` refers to the
    training rows. The precision column is named ``precision_at_5`` regardless of the pick count.
    """
    spark = history.rows.sparkSession
    folds = create_literal_df(
        spark, [asdict(fold) for fold in history.backtest_folds], FOLD_SCHEMA
    )
    return (
        select_picks(score_as_of_dates(history, models), DAY_KEY, settings)
        .groupBy(*DAY_KEY)
        .agg(F.avg(label()).alias("precision_at_5"), F.max(label()).alias("hit_rate"))
        .join(F.broadcast(folds), "as_of_date")
        .select(
            "as_of_date",
            "precision_at_5",
            "hit_rate",
            F.col("test_rows").alias("num_tickers_scored"),
            (F.col("positives") / F.col("train_rows")).alias("positive_rate"),
        )
    )


def summarize_backtest(metrics: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the backtest days and average the daily metrics, ignoring nulls."""
    return metrics.groupBy(*group_cols).agg(
        F.count("*").alias("backtest_days"),
        F.avg("precision_at_5").alias("avg_precision"),
        F.avg("hit_rate").alias("avg_hit_rate"),
    )


def price_neutral_results(
    features: DataFrame, settings: Settings = DEFAULTS, take_profit: float = 0.02
) -> DataFrame:
    """Run a backtest that is net of costs and not biased by share price, with one row per day.

    The label is a rise of ``take_profit`` relative to the next open. A trade buys at that open,
    sells at the take-profit level if reached that day or else at the close, and pays the trading
    cost. The ``random_*`` baselines are the exact expected values for a random sample of the same
    size from the tickers scored that day, and ``excess_z`` is the z-score of the picks' excess
    return against such a sample. ``features`` are silver rows that still include next-bar prices.
    """
    entry_price = F.when(F.col("next_open") > 0, F.col("next_open"))
    target = move_label(
        F.col("next_date"), F.col("next_move") / entry_price, take_profit
    )
    close_return = F.when(
        F.col("next_close") > 0, relative_change("next_close", entry_price)
    )
    net = (
        F.when(target == 1, take_profit).otherwise(close_return)
        - settings.picks.trading_cost
    )
    relabelled = features.select(
        "dt",
        "ticker",
        "date",
        "sector",
        *MODEL_INPUTS,
        target.alias("target"),
        net.alias("net"),
    )
    history = LabelledHistory(relabelled, settings.model)

    def when_picked(col_name: str) -> Column:
        return F.when(F.col("is_pick"), F.col(col_name))

    trades = F.count(when_picked("net"))
    tradable = F.count("net")
    sampling_variance = F.var_pop("net") * F.try_divide(
        tradable - trades, trades * (tradable - 1)
    )
    excess_return = F.avg(when_picked("net")) - F.avg("net")
    cumulative_window = Window.partitionBy("dt").orderBy("as_of_date")
    return (
        out_of_sample_scores(history, settings.picks, carry=["dt", "net"])
        .groupBy("dt", *DAY_KEY)
        .agg(
            F.count("*").alias("tickers_scored"),
            trades.alias("trades"),
            F.avg(when_picked("target")).alias("precision"),
            F.avg("target").alias("random_precision"),
            F.avg(when_picked("net")).alias("net_return"),
            F.avg("net").alias("random_net_return"),
            excess_return.alias("excess_return"),
            F.try_divide(excess_return, F.sqrt(sampling_variance)).alias("excess_z"),
        )
        .withColumn("total_net_return", F.sum("net_return").over(cumulative_window))
        .withColumn(
            "total_random_net_return",
            F.sum("random_net_return").over(cumulative_window),
        )
        .drop("dt")
    )
