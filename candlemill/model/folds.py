"""Expanding-window training folds. Each day's model is trained only on the days before it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.model.inputs import available_inputs, clean_inputs, label
from candlemill.settings import DEFAULTS, ModelSettings

# Each training row is tagged with the index range of the models that train on it. Models sharing a
# last index form a sequence of expanding training sets, and different sequences share no rows.
FIRST_MODEL = "first_model"
LAST_MODEL = "last_model"


def training_windows(
    df: DataFrame, settings: ModelSettings = DEFAULTS.model
) -> DataFrame:
    """Count each date's rows and the labelled rows before it, per silver partition ``dt``.

    ``is_test_date`` marks the backtest dates: the last ``test_days``, or every date after the
    warm-up if the history is no longer than that. ``status`` says whether the fold can be fitted.
    """
    date_window = Window.partitionBy("dt").orderBy("date")
    prior_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    num_days = F.count("*").over(Window.partitionBy("dt"))
    test_offset = F.when(num_days > settings.test_days, num_days - settings.test_days)
    train_rows = F.col("train_rows")
    positives = F.col("positives")
    status = (
        F.when(train_rows < settings.min_train_rows, "too_few_rows")
        .when((positives == 0) | (positives == train_rows), "one_class")
        .otherwise("ok")
    )
    daily_counts = df.groupBy("dt", "date").agg(
        F.count("*").alias("test_rows"),
        F.count(label()).alias("labelled"),
        F.count_if(label() == 1).alias("hits"),
    )
    is_test_date = F.row_number().over(date_window) > test_offset.otherwise(
        settings.warmup_days
    )
    return daily_counts.select(
        "dt",
        "date",
        "test_rows",
        F.coalesce(F.sum("labelled").over(prior_window), F.lit(0)).alias("train_rows"),
        F.coalesce(F.sum("hits").over(prior_window), F.lit(0)).alias("positives"),
        is_test_date.alias("is_test_date"),
    ).withColumns(
        {"positive_rate": F.try_divide(positives, train_rows), "status": status}
    )


def plan_folds(df: DataFrame, settings: ModelSettings = DEFAULTS.model) -> DataFrame:
    """Return the backtest dates in each silver partition, with their training set sizes."""
    folds = training_windows(df, settings).filter("is_test_date").drop("is_test_date")
    return folds.withColumnRenamed("date", "test_date")


def split_summary(df: DataFrame, requested_date: date) -> DataFrame:
    """Return each silver partition's class balance as of ``requested_date``, else its last date."""
    priority = F.struct(F.col("date") == requested_date, "date")
    split_stats = F.struct(
        F.col("date").alias("prediction_date"),
        F.col("test_rows").alias("predict_rows"),
        "train_rows",
        "positives",
        "positive_rate",
    )
    train_rows = F.col("train_rows")
    positives = F.col("positives")
    return (
        training_windows(df)
        .groupBy("dt")
        .agg(F.max_by(split_stats, priority).alias("chosen"))
        .select("dt", "chosen.*")
        .withColumn("weight_positive", F.try_divide(train_rows, 2 * positives))
        .withColumn(
            "weight_negative", F.try_divide(train_rows, 2 * (train_rows - positives))
        )
    )


@dataclass(frozen=True, order=True)
class Fold:
    """A date to score and the size of the training set that precedes it."""

    as_of_date: date
    test_rows: int
    train_rows: int
    positives: int

    @property
    def can_be_fitted(self) -> bool:
        """Whether both classes occur among the training rows."""
        return 0 < self.positives < self.train_rows


class LabelledHistory:
    """One silver partition, cleaned and materialized once for repeated training passes.

    ``features`` has a single ``dt`` and one row per ticker and date. Only per-date summaries are
    collected to the driver. If ``stored`` is set, the features are already persisted and are
    scanned in place.
    """

    def __init__(
        self,
        features: DataFrame,
        settings: ModelSettings = DEFAULTS.model,
        stored: bool = False,
    ) -> None:
        self.settings = settings
        self.rows = (
            clean_inputs(features) if stored else materialize(clean_inputs(features))
        )
        self.inputs = available_inputs(self.rows)
        days = sorted(
            training_windows(self.rows, settings).collect(), key=lambda day: day.date
        )
        if len({day.dt for day in days}) > 1:
            raise ValueError(
                "a history is the output of one run, but several dt values occur"
            )
        self.folds = [
            Fold(day.date, day.test_rows, day.train_rows, day.positives) for day in days
        ]
        self.backtest_folds = [
            fold
            for fold, day in zip(self.folds, days)
            if day.is_test_date and day.status == "ok"
        ]

    def fold_for(self, requested_date: date | None = None) -> Fold | None:
        """Return the fold for ``requested_date``, else the latest fold, or None if none exist."""
        matches = [fold for fold in self.folds if fold.as_of_date == requested_date]
        return max(matches or self.folds, default=None)

    def training_rows(self, folds: Sequence[Fold]) -> DataFrame:
        """Return each labelled row once, tagged with the index range of the folds that train on it.

        ``folds`` must be in ascending date order.
        """
        cases = " ".join(
            f"WHEN date < DATE '{fold.as_of_date}' THEN {index}"
            for index, fold in enumerate(folds)
        )
        first_model = F.expr(f"CASE {cases} END") if folds else F.lit(None).cast("int")
        return self.rows.select(
            first_model.alias(FIRST_MODEL),
            F.lit(len(folds) - 1).alias(LAST_MODEL),
            label().alias("target"),
            *self.inputs,
        ).dropna(subset=[FIRST_MODEL, "target"])
