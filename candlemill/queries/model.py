"""Queries that train, apply and evaluate the classifier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.frames import materialize
from candlemill.model import backtest, folds, inspection, scoring
from candlemill.model.fitted import Model, Term
from candlemill.model.folds import LabelledHistory
from candlemill.model.holdout import evaluate_holdout
from candlemill.model.inputs import clean_inputs, get_latest_features
from candlemill.model.per_list import score_lists
from candlemill.model.training import fit_folds
from candlemill.operators.versions import filter_latest_run
from candlemill.operators.watchlists import get_watchlist_members
from candlemill.plans.gold import log_backtest
from candlemill.queries.features import build_latest_silver_features
from candlemill.sources.tables import read_table

REQUESTED_DATE = date(2022, 7, 29)

# A saved model. Missing features are imputed with their center, so their contribution is zero.
SAVED_MODEL = Model(
    terms=[
        Term(
            feature, fill_value=center, center=center, spread=spread, coefficient=weight
        )
        for feature, center, spread, weight in [
            ("atr_pct", 0.035, 0.02, 0.5),
            ("volatility_20d", 0.025, 0.015, 0.25),
            ("vol_spike_ratio", 1.0, 0.45, 0.15),
            ("rsi_14d", 50.0, 17.0, 0.1),
            ("gap", 0.0, 0.01, -0.05),
        ]
    ],
    intercept=-0.1,
)


def train_predict_split(
    spark: SparkSession, tables: str, requested_date: date = REQUESTED_DATE
) -> DataFrame:
    """Return the train/predict split sizes and balanced class weights for each stored run."""
    return folds.split_summary(_read_labels(spark, tables), requested_date)


def backtest_fold_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Return each silver partition's backtest dates, training set sizes and skip reasons."""
    return folds.plan_folds(_read_labels(spark, tables))


def feature_scaling_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's exact median, mean and standard deviation before the last date."""
    history = _load_latest_history(spark, tables)
    return inspection.fold_statistics(history, history.folds[-1:]).drop("test_date")


def backtest_fold_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's exact median, mean and standard deviation per backtest fold."""
    history = _load_latest_history(spark, tables)
    return inspection.fold_statistics(history, history.backtest_folds)


def approx_fold_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each fold's imputation medians, using one scan instead of two."""
    history = _load_latest_history(spark, tables)
    return inspection.approximate_fold_medians(history, history.backtest_folds)


def model_input_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the imputed, standardised features for the training rows and the last date."""
    return inspection.input_matrix(_load_latest_history(spark, tables))


def model_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Train a model on all data before the last date and return its coefficients."""
    history = _load_latest_history(spark, tables)
    models = scoring.models_to_df(spark, fit_folds(history, history.folds[-1:]))
    return scoring.coefficients(models).select(
        "term", "coefficient", "train_rows", "objective"
    )


def backtest_fold_models(spark: SparkSession, tables: str) -> DataFrame:
    """Return each backtest fold's model coefficients, to track how they change over time."""
    history = _load_latest_history(spark, tables)
    models = scoring.models_to_df(spark, fit_folds(history, history.backtest_folds))
    terms = scoring.coefficients(models).withColumnRenamed("as_of_date", "test_date")
    return terms.select(
        "test_date", "term", "coefficient", "train_rows", "objective", "iterations"
    )


def walk_forward_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the last 30 days' picks, training each day's model only on earlier dates."""
    history = _load_latest_history(spark, tables)
    models = fit_folds(history, history.backtest_folds)
    metrics = materialize(backtest.backtest_metrics(history, models))
    log_backtest(metrics)
    return metrics


def backtest_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the unaggregated backtest scores, for analysis beyond the five daily picks."""
    return backtest.out_of_sample_scores(_load_latest_history(spark, tables))


def model_holdout_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute AUC, log loss and Brier score for one model, holding out the last 30 dates."""
    return evaluate_holdout(_load_latest_history(spark, tables))


def score_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three features that contribute most to each ticker's latest prediction."""
    history = _load_latest_history(spark, tables)
    scored = scoring.score_as_of_dates(history, fit_folds(history, history.folds[-1:]))
    return scoring.explain_predictions(scored, history.inputs).select(
        "ticker",
        "position",
        "as_of_date",
        "feature",
        "contribution",
        "predicted_probability",
    )


def score_fixed_model(
    spark: SparkSession, tables: str, model: Model = SAVED_MODEL
) -> DataFrame:
    """Score every stored feature row with a saved model and add its top contributing feature."""
    scored = scoring.apply_model(
        clean_inputs(read_table(spark, tables, "feature_archive")), model
    )
    top_input = scoring.top_input([term.feature for term in model.terms]).alias(
        "top_input"
    )
    return scored.select(
        "feature_id", "ticker", "date", "predicted_probability", top_input
    ).distinct()


def watchlist_models(spark: SparkSession, tables: str) -> DataFrame:
    """Train a separate model on each watchlist's tickers and return its scores and picks."""
    members = get_watchlist_members(read_table(spark, tables, "watchlist_entries"))
    return score_lists(build_latest_silver_features(spark, tables), members)


def price_neutral_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest against a random baseline, using a 2% label threshold and trading costs."""
    return backtest.price_neutral_results(build_latest_silver_features(spark, tables))


def _read_labels(spark: SparkSession, tables: str) -> DataFrame:
    archive = read_table(spark, tables, "feature_archive")
    return get_latest_features(
        archive.select("dt", "ticker", "date", "feature_id", "target")
    )


def _load_latest_history(spark: SparkSession, tables: str) -> LabelledHistory:
    archive = read_table(spark, tables, "feature_archive")
    features = archive.drop("open", "high", "low", "volume", "name", "industry")
    return LabelledHistory(get_latest_features(filter_latest_run(features)))
