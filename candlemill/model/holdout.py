"""Holdout evaluation of a single model on all rows of the test dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.frames import create_literal_df
from candlemill.model.folds import LabelledHistory
from candlemill.model.inputs import label
from candlemill.model.scoring import apply_model
from candlemill.model.training import fit_folds
from candlemill.operators.ordering import running_totals
from candlemill.schemas import LONG, double_fields, schema

HOLDOUT_SCHEMA = schema(
    train_rows=LONG,
    test_rows=LONG,
    **double_fields("base_rate", "auc", "log_loss", "brier"),
)


def evaluate_holdout(history: LabelledHistory) -> DataFrame:
    """Train on the rows before the last ``test_days`` dates and evaluate on those dates.

    Returns one row of metrics, or no rows if the training or test set is missing a class.
    """
    holdout_folds = history.folds[-history.settings.test_days :][:1]
    models = fit_folds(history, holdout_folds)
    if not models:
        return create_literal_df(history.rows.sparkSession, [], HOLDOUT_SCHEMA)
    (model,) = models
    test_df = history.rows.filter(
        (F.col("date") >= model.as_of_date) & label().isNotNull()
    )
    metrics_df = evaluate_classifier(apply_model(test_df, model), ["dt"])
    return metrics_df.withColumn("train_rows", F.lit(model.train_rows)).to(
        HOLDOUT_SCHEMA
    )


def evaluate_classifier(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact AUC, log loss and Brier score for each group that has both classes.

    For each positive row, the AUC counts the negative rows with a lower score, with ties counting
    as half. A running total over the distinct scores avoids a pairwise comparison.
    """
    probability = F.col("predicted_probability")
    target = F.col("target")
    negative_margin = (1 - 2 * target) * F.col("log_odds")
    loss = F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
    per_score_df = scored_df.groupBy(*group_cols, "predicted_probability").agg(
        F.count_if(target == 1).alias("positives"),
        F.count_if(target == 0).alias("negatives"),
        F.sum(loss).alias("loss"),
        F.sum((probability - target) ** 2).alias("squares"),
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    row_count = positives + negatives
    u_statistic = F.sum(
        F.col("positives") * (F.col("not_above") - F.col("negatives") / 2)
    )
    return (
        running_totals(
            per_score_df,
            group_cols,
            [probability],
            F.col("negatives"),
            {"not_above": []},
        )
        .groupBy(*group_cols)
        .agg(
            row_count.alias("test_rows"),
            (positives / row_count).alias("base_rate"),
            F.try_divide(u_statistic, positives.cast("double") * negatives).alias(
                "auc"
            ),
            (F.sum("loss") / row_count).alias("log_loss"),
            (F.sum("squares") / row_count).alias("brier"),
        )
        .filter(F.isnotnull("auc"))
    )
