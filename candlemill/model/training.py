"""Distributed training of multiple models in shared passes over the data.

``pyspark.ml`` fits one model at a time in dozens of jobs, so a 30-day backtest would take
hundreds of scans. Here each scan advances every model by one Newton step: tasks compute partial
loss sums per partition, Spark aggregates them, and the driver collects 211 values per model.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.model.fitted import Model
from candlemill.model.folds import FIRST_MODEL, LAST_MODEL, Fold, LabelledHistory
from candlemill.model.logistic import NewtonSolver, Scaling, loss_sums
from candlemill.model.scaling import fit_scaling

log = logging.getLogger(__name__)

# Limits the data broadcast and collected per pass to about 1 MB.
MODELS_AT_ONCE = 512


def fit_folds(history: LabelledHistory, folds: Sequence[Fold]) -> list[Model]:
    """Fit a model for each fold whose training set has both classes, in ascending date order.

    Failed fits are logged and omitted from the result.
    """
    trainable_folds = sorted({fold for fold in folds if fold.can_be_fitted})
    return [
        model
        for batch in batched(trainable_folds, MODELS_AT_ONCE)
        for model in fit_model_batch(
            history.training_rows(batch),
            batch,
            history.inputs,
            history.settings.max_iterations,
        ).values()
    ]


def fit_model_batch(
    train_df: DataFrame,
    folds: Sequence[Fold],
    inputs: Sequence[str],
    max_iterations: int,
) -> dict[int, Model]:
    """Fit one model per fold on rows tagged with the range of fold indices that train on them.

    Returns the models keyed by their index in ``folds``, omitting failed fits.
    """
    scalings = _fit_fold_scalings(train_df, folds, inputs)
    solvers = [NewtonSolver(len(inputs), max_iterations) for _ in folds]
    while active_models := {
        model_idx: (scalings[model_idx], fold.positives / fold.train_rows, solver.point)
        for model_idx, (fold, solver) in enumerate(zip(folds, solvers))
        if not solver.finished
    }:
        for model_idx, sums in _aggregate_loss_sums(
            train_df, inputs, active_models
        ).items():
            solvers[model_idx].advance(sums)
    num_failed = sum(solver.failed for solver in solvers)
    log_fit_warnings(
        sum(not solver.converged for solver in solvers) - num_failed, num_failed
    )
    return {
        model_idx: Model.found_by(
            solver,
            scaling,
            inputs,
            as_of_date=fold.as_of_date,
            train_rows=fold.train_rows,
            positives=fold.positives,
        )
        for model_idx, (fold, scaling, solver) in enumerate(
            zip(folds, scalings, solvers)
        )
        if not solver.failed
    }


def log_fit_warnings(num_unconverged: int, num_failed: int) -> None:
    """Log warnings for fits that hit the iteration limit and for failed fits that were dropped."""
    if num_unconverged:
        log.warning("%d models stopped short of their optimum", num_unconverged)
    if num_failed:
        log.warning(
            "%d models are left out because their sums were not finite", num_failed
        )


def _fit_fold_scalings(
    train_df: DataFrame, folds: Sequence[Fold], inputs: Sequence[str]
) -> list[Scaling]:
    stats_pdf = fit_scaling(train_df, inputs, [fold.train_rows for fold in folds])
    stats_array = np.full((len(folds), len(Scaling._fields), len(inputs)), np.nan)
    for row in stats_pdf.itertuples():
        stats_array[row.model, :, inputs.index(row.feature)] = (
            row.fill_value,
            row.center,
            row.spread,
        )
    return [Scaling(*fold_stats) for fold_stats in stats_array]


def _aggregate_loss_sums(
    train_df: DataFrame,
    inputs: Sequence[str],
    active_models: Mapping[int, tuple[Scaling, float, np.ndarray]],
) -> dict[int, np.ndarray]:
    """Compute each model's loss sums at its current parameters in one pass, keyed by its index."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            # Sorting makes each model's rows a prefix of its chain's, allowing zero-copy slices.
            batch = batch.sort_by(
                [(LAST_MODEL, "ascending"), (FIRST_MODEL, "ascending")]
            )
            arrays = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            first_model, last_model, target, *columns = arrays
            values = np.stack(columns)
            for model_idx, (scaling, positive_rate, params) in active_models.items():
                row_slice = slice(
                    np.searchsorted(last_model, model_idx),
                    np.searchsorted(first_model, model_idx, "right"),
                )
                if row_slice.start < row_slice.stop:
                    design_matrix = scaling.design(values[:, row_slice])
                    totals[model_idx] += loss_sums(
                        design_matrix, target[row_slice], positive_rate, params
                    )
        for model_idx, sums in totals.items():
            positions = np.arange(len(sums))
            yield pa.record_batch(
                {
                    "model": np.full_like(positions, model_idx),
                    "place": positions,
                    "amount": sums,
                }
            )

    sums_table = (
        train_df.select(FIRST_MODEL, LAST_MODEL, "target", *inputs)
        .mapInArrow(sum_partition, "model bigint, place bigint, amount double")
        .groupBy("model", "place")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by([("model", "ascending"), ("place", "ascending")])
    )
    model_indices = sums_table["model"].unique().to_pylist()
    if model_indices != sorted(active_models):
        raise ValueError("some models have no training rows")
    return dict(
        zip(
            model_indices,
            sums_table["amount"].to_numpy().reshape(len(model_indices), -1),
        )
    )
