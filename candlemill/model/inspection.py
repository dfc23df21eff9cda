"""Training data inspection: per-fold feature statistics and the scaled input matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.frames import create_literal_df
from candlemill.model.folds import Fold, LabelledHistory
from candlemill.model.inputs import label
from candlemill.model.scaling import estimate_quantiles, fit_scaling
from candlemill.schemas import DATE, INT, LONG, TEXT, double_fields, schema

STATISTICS_SCHEMA = schema(
    model=INT,
    feature=TEXT,
    null_rows=LONG,
    **double_fields("fill_value", "center", "spread"),
)


def fold_statistics(history: LabelledHistory, folds: Sequence[Fold]) -> DataFrame:
    """Compute the exact median and post-imputation mean and stddev per fold and input."""
    records = _compute_statistics(history, folds)
    stats_df = create_literal_df(history.rows.sparkSession, records, STATISTICS_SCHEMA)
    return stats_df.select(_test_date(folds), "*").drop("model")


def approximate_fold_medians(
    history: LabelledHistory, folds: Sequence[Fold]
) -> DataFrame:
    """Estimate the median per fold and input in one scan, with a rank error of at most 0.1%."""
    train_df = history.training_rows(folds)
    medians_df = estimate_quantiles(train_df, history.inputs, {"approx_median": 0.5})
    return medians_df.select(
        _test_date(folds), "feature", "value_count", "approx_median"
    )


def input_matrix(history: LabelledHistory) -> DataFrame:
    """Return the training rows and the last day's rows, scaled with the training statistics."""
    folds = history.folds[-1:]
    scaled_cols = dict.fromkeys(history.inputs, F.lit(None).cast("double"))
    for row in _compute_statistics(history, folds):
        imputed = F.coalesce(row["feature"], F.lit(row["fill_value"]))
        scaled_cols[row["feature"]] = (imputed - row["center"]) / row["spread"]
    is_train = ~F.col("date").isin([fold.as_of_date for fold in folds])
    return history.rows.filter(~is_train | label().isNotNull()).select(
        "ticker",
        "date",
        is_train.alias("is_train"),
        F.when(is_train, label()).alias("target"),
        *(value.alias(name) for name, value in scaled_cols.items()),
    )


def _compute_statistics(history: LabelledHistory, folds: Sequence[Fold]) -> list[dict]:
    train_sizes = [fold.train_rows for fold in folds]
    return fit_scaling(
        history.training_rows(folds), history.inputs, train_sizes
    ).to_dict("records")


def _test_date(folds: Sequence[Fold]) -> Column:
    dates = F.lit([fold.as_of_date for fold in folds])
    return F.get(dates, F.col("model")).cast(DATE).alias("test_date")
