"""Imputation and standardisation statistics for many training sets at once.

Training rows are tagged as described in :mod:`candlemill.model.folds`. They are scanned twice,
regardless of how many models use them, and only their aggregates are replicated per model:

1. Quantile sketches give a narrow bracket around each median.
2. Values below or above a bracket only need to be counted, so they are collapsed to negative or
   positive infinity. The exact median is then selected from the few values inside the bracket.
   The sums for the mean and standard deviation are computed in the same aggregation.

All collected or broadcast intermediate results have at most one row per model and input.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import create_literal_df
from candlemill.model.folds import FIRST_MODEL, LAST_MODEL
from candlemill.operators import quantiles
from candlemill.schemas import INT, double_fields, schema

log = logging.getLogger(__name__)

# Above this many values per bracket, the median search is distributed across multiple tasks.
VALUES_PER_TASK = 250_000

# Offsets are bucketed by magnitude and rescaled, so their squares neither overflow nor underflow.
SCALE_FACTORS = np.array([2.0**-600, 1.0, 2.0**600])
SAFE_MAGNITUDE_RANGE = 2.0**-400, 2.0**400
OFFSETS, SQUARES = (
    [f"{name}_{n}" for n in range(len(SCALE_FACTORS))]
    for name in ("offsets", "squares")
)

CHAIN_BRACKET_SCHEMA = schema(
    **{LAST_MODEL: INT}, input=INT, **double_fields("low", "high", "origin")
)
MODEL_BRACKET_SCHEMA = schema(model=INT, input=INT, **double_fields("low", "high"))


def estimate_quantiles(
    train_df: DataFrame,
    inputs: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = quantiles.RANK_ERROR,
) -> DataFrame:
    """Return the value count and named approximate quantiles per ``model`` index and ``feature``.

    Features without values are omitted. Sketches are cumulative: each model merges the previous
    model's sketch with a sketch of its additional rows.
    """
    chain_window = Window.partitionBy(LAST_MODEL, "feature").orderBy(FIRST_MODEL)
    end_model_idx = F.coalesce(F.lead(FIRST_MODEL).over(chain_window) - 1, LAST_MODEL)
    cumulative_cols = {
        "sketch": quantiles.merge_sketches().over(chain_window),
        "model": F.sequence(FIRST_MODEL, end_model_idx),
    }
    return (
        quantiles.build_partial_sketches(
            train_df, [FIRST_MODEL, LAST_MODEL], inputs, rank_error
        )
        .groupBy(FIRST_MODEL, LAST_MODEL, "feature")
        .agg(quantiles.merge_sketches().alias("sketch"))
        .withColumns(cumulative_cols)
        .transform(quantiles.read_sketches, probabilities)
        .withColumn("model", F.explode("model"))
    )


def fit_scaling(
    train_df: DataFrame,
    inputs: Sequence[str],
    train_rows: Sequence[int],
    rank_margin: float | None = None,
) -> pd.DataFrame:
    """Compute exact statistics for each ``model`` index and ``feature`` that has training values.

    ``fill_value`` is the median used to impute the ``null_rows``. ``center`` and ``spread`` are
    the mean and population standard deviation after imputation; a constant input has spread 1.
    ``train_rows`` gives each model's row count. ``rank_margin`` only affects performance.
    """
    max_rows = max([1, *train_rows])
    margin = rank_margin or max(2 / math.sqrt(max_rows), quantiles.RANK_ERROR)
    brackets_pdf = _estimate_median_brackets(train_df, inputs, margin)
    fits_in_one_task = 4 * margin * max_rows <= VALUES_PER_TASK
    find_medians = (
        quantiles.medians_in_one_task
        if fits_in_one_task
        else quantiles.medians_by_ranges
    )
    medians_df = find_medians(
        _aggregate_value_counts(train_df, inputs, brackets_pdf),
        ["model", "input"],
        *_moment_aggregates(),
    )
    stats_pdf = brackets_pdf.merge(medians_df.toArrow().to_pandas())
    if not np.isfinite(stats_pdf["median"]).all():
        log.warning("a median lay outside its estimated bracket; searching a wider one")
        return fit_scaling(train_df, inputs, train_rows, 10 * margin)
    return _add_imputed_moments(
        stats_pdf, np.array(train_rows, dtype="int64")[stats_pdf["model"]]
    )


def _estimate_median_brackets(
    train_df: DataFrame, inputs: Sequence[str], margin: float
) -> pd.DataFrame:
    probabilities = {
        "low": max(0.5 - margin, 0),
        "middle": 0.5,
        "high": min(0.5 + margin, 1),
    }
    brackets_pdf = (
        estimate_quantiles(train_df, inputs, probabilities, margin)
        .toArrow()
        .to_pandas()
    )
    if margin >= 0.5:
        brackets_pdf = brackets_pdf.assign(low=-math.inf, high=math.inf)
    # Compute moments around a central value present in every training set of the chain. This
    # avoids catastrophic cancellation and makes them exactly zero for a constant input.
    chain_groups = brackets_pdf.sort_values("model").groupby([LAST_MODEL, "feature"])
    input_indices = brackets_pdf["feature"].map(inputs.index).astype("int32")
    return brackets_pdf.assign(
        input=input_indices, origin=chain_groups["middle"].transform("first")
    )


def _aggregate_value_counts(
    train_df: DataFrame, inputs: Sequence[str], brackets_pdf: pd.DataFrame
) -> DataFrame:
    """Aggregate counts and partial moment sums per model, input and collapsed value."""
    chain_groups = brackets_pdf.groupby([LAST_MODEL, "input", "origin"], as_index=False)
    chain_brackets_df, model_brackets_df = (
        F.broadcast(
            create_literal_df(
                train_df.sparkSession, pdf.to_dict("records"), bracket_schema
            )
        )
        for pdf, bracket_schema in [
            (chain_groups.agg({"low": "min", "high": "max"}), CHAIN_BRACKET_SCHEMA),
            (brackets_pdf, MODEL_BRACKET_SCHEMA),
        ]
    )
    value, offset = F.col("value"), F.col("offset")
    sentinel = F.when(value < F.col("low"), -math.inf).when(
        value > F.col("high"), math.inf
    )
    collapsed_value = sentinel.otherwise(value).alias("value")
    exploded_inputs = F.posexplode(F.array(*inputs)).alias("input", "value")
    # Halve before subtracting, because the difference of two finite numbers can overflow.
    half_offset = value / 2 - F.col("origin") / 2
    small_scale, default_scale, large_scale = SCALE_FACTORS.tolist()
    scale = F.when(F.abs(half_offset) < SAFE_MAGNITUDE_RANGE[0], small_scale).when(
        F.abs(half_offset) > SAFE_MAGNITUDE_RANGE[1], large_scale
    )
    sums_by_scale = (
        F.sum(F.when(F.col("unit") == factor, F.col(moment)).otherwise(0.0)).alias(name)
        for moment, names in (("offsets", OFFSETS), ("squares", SQUARES))
        for name, factor in zip(names, SCALE_FACTORS.tolist())
    )
    return (
        train_df.select(FIRST_MODEL, LAST_MODEL, exploded_inputs)
        .where(value.isNotNull())
        .join(chain_brackets_df, [LAST_MODEL, "input"])
        .withColumn("unit", scale.otherwise(default_scale))
        .withColumn("offset", half_offset / F.col("unit"))
        .groupBy(FIRST_MODEL, LAST_MODEL, "input", "unit", collapsed_value)
        .agg(
            F.count("*").alias("weight"),
            F.sum(offset).alias("offsets"),
            F.sum(offset * offset).alias("squares"),
        )
        .withColumn("model", F.explode(F.sequence(FIRST_MODEL, LAST_MODEL)))
        .join(model_brackets_df, ["model", "input"])
        .groupBy("model", "input", collapsed_value)
        .agg(F.sum("weight").alias("weight"), *sums_by_scale)
    )


def _moment_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in (*OFFSETS, *SQUARES)]


def _add_imputed_moments(known: pd.DataFrame, train_rows: np.ndarray) -> pd.DataFrame:
    """Combine the moments of the non-null values and imputed medians into scaling statistics."""
    null_rows = train_rows - known["value_count"]
    fill_offset = known["median"] / 2 - known["origin"] / 2
    offsets = known[OFFSETS].to_numpy(float)
    squares = known[SQUARES].to_numpy(float)
    # Rescale all sums to the largest scale factor used by the model's own values.
    scale = np.where(squares > 0, SCALE_FACTORS, SCALE_FACTORS[0]).max(axis=1)
    factors = np.minimum(SCALE_FACTORS, scale[:, None]) / scale[:, None]
    fill_offset = fill_offset / scale
    mean = ((offsets * factors).sum(axis=1) + null_rows * fill_offset) / train_rows
    mean_square = (
        (squares * factors * factors).sum(axis=1) + null_rows * fill_offset**2
    ) / train_rows
    stddev = np.sqrt((mean_square - mean**2).clip(lower=0))
    return known[["model", "feature"]].assign(
        null_rows=null_rows,
        fill_value=known["median"],
        center=2 * (known["origin"] / 2 + mean * scale),
        spread=(2 * (stddev * scale)).where(stddev > 0, 1.0),
    )
