"""The gold job: train on a run's features, pick tickers, backtest and publish."""

from __future__ import annotations

import logging
from datetime import date
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from candlemill.frames import create_literal_df
from candlemill.model.backtest import backtest_metrics, summarize_backtest
from candlemill.model.fitted import Model
from candlemill.model.folds import LabelledHistory
from candlemill.model.scoring import models_to_df, ranked_predictions
from candlemill.model.training import fit_folds
from candlemill.operators.quality import check_metrics, check_picks
from candlemill.plans.running import raise_empty_run, log_checks, run_concurrently
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.datasets import (
    ALL_PREDICTIONS,
    FEATURES,
    MODELS,
    MODEL_METRICS,
    PICKS,
)
from candlemill.sources.lake import Lake

log = logging.getLogger(__name__)


def run_gold(
    lake: Lake,
    run_date: date,
    settings: Settings = DEFAULTS,
    features: DataFrame | None = None,
    as_of_date: date | None = None,
) -> None:
    """Publish a run's picks, predictions, backtest metrics and models.

    ``features`` defaults to the run's silver partition. Scores ``as_of_date`` if it has rows,
    otherwise the latest date. The scoring model is fitted in the same passes as the backtest
    models. If there is no model or its fit fails, raises ``EmptyRun`` and writes nothing.
    """
    if features is None:
        history = LabelledHistory(
            lake.read(FEATURES, [run_date]), settings.model, stored=True
        )
    else:
        history = LabelledHistory(features, settings.model)
    fold = history.fold_for(as_of_date)
    if fold is None or not fold.can_be_fitted:
        raise_empty_run(PICKS, [run_date])
    log.info(
        "%s training on %d rows, %d positive", run_date, fold.train_rows, fold.positives
    )

    models = fit_folds(history, [fold, *history.backtest_folds])
    model = next(
        (model for model in models if model.as_of_date == fold.as_of_date), None
    )
    if model is None:
        raise_empty_run(PICKS, [run_date])

    def with_run_date(df: DataFrame) -> DataFrame:
        return df.withColumn("dt", F.lit(run_date))

    rules = settings.picks
    run_concurrently(
        lake.spark,
        lambda: _publish_predictions(
            lake, with_run_date(ranked_predictions(history, model, rules)), settings
        ),
        lambda: _publish_metrics(
            lake, with_run_date(backtest_metrics(history, models, rules)), run_date
        ),
        lambda: lake.write(
            MODELS, with_run_date(models_to_df(lake.spark, models)).coalesce(1)
        ),
    )


def load_model(lake: Lake, run_date: date) -> Model:
    """Load the run's model with the latest ``as_of_date``, for use with ``apply_model``."""
    models = lake.read_partition(MODELS, run_date).drop("dt")
    return Model.from_row(
        models.orderBy(F.desc("as_of_date")).first().asDict(recursive=True)
    )


def log_backtest(metrics: DataFrame) -> None:
    """Log a backtest's length in days, mean precision and mean hit rate."""
    summary = summarize_backtest(metrics).first()
    log.info("backtest over %d days: mean precision %s, mean hit rate %s", *summary)


def _publish_predictions(
    lake: Lake, predictions: DataFrame, settings: Settings
) -> None:
    stored = lake.read(ALL_PREDICTIONS, lake.write(ALL_PREDICTIONS, predictions))
    # Safe to collect: a run's picks are limited to top_k or the sum of the quotas.
    rows = sorted(
        map(Row.asDict, stored.filter("is_pick").collect()), key=itemgetter("rank")
    )
    get_log_fields = itemgetter(
        "dt", "rank", "ticker", "predicted_probability", "last_close", "sector"
    )
    for pick in rows:
        log.info(
            "%s pick %d: %s, probability %.3f, last close %s, %s", *get_log_fields(pick)
        )
    picks = create_literal_df(lake.spark, rows, PICKS.schema).coalesce(1)
    run_concurrently(
        lake.spark,
        lambda: lake.write(ALL_PREDICTIONS.csv_copy, stored),
        lambda: lake.write(PICKS, picks),
        lambda: lake.write(PICKS.csv_copy, picks),
        lambda: log_checks(PICKS, check_picks(picks, ["dt"], settings.picks.top_k)),
    )


def _publish_metrics(lake: Lake, metrics: DataFrame, run_date: date) -> None:
    has_rows = lake.replace(MODEL_METRICS, metrics, [run_date])
    stored = lake.read(MODEL_METRICS, [run_date])
    steps = [lambda: lake.replace(MODEL_METRICS.csv_copy, stored, [run_date])]
    if has_rows:
        steps.append(lambda: log_checks(MODEL_METRICS, check_metrics(stored, ["dt"])))
        steps.append(lambda: log_backtest(stored))
    else:
        log.warning("%s the history is too short for a backtest", run_date)
    run_concurrently(lake.spark, *steps)
