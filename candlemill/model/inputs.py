"""Preparation of silver rows as classifier inputs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import finite_or_null, nullify_non_finite
from candlemill.operators.versions import latest
from candlemill.schemas import MODEL_INPUTS, OHLCV

log = logging.getLogger(__name__)

FEW_INPUTS_THRESHOLD = 5


def get_latest_features(silver_df: DataFrame) -> DataFrame:
    """Deduplicate stored silver rows, keeping the latest record per run, ticker and date."""
    return latest(silver_df, ["dt", "ticker", "date"], ["feature_id"]).drop(
        "feature_id"
    )


def label() -> Column:
    """Return ``target`` if it is 0 or 1, and null otherwise."""
    return F.when(F.col("target").isin(0.0, 1.0), F.col("target"))


def clean_inputs(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, and derive ``atr_pct`` for schemas that lack it."""
    columns = set(df.columns)
    if "atr_pct" not in columns and {"atr_14d", "close"} <= columns:
        df = df.withColumn(
            "atr_pct", F.try_divide(finite_or_null("atr_14d"), finite_or_null("close"))
        )
        columns.add("atr_pct")
    numeric_cols = (
        name for name in (*OHLCV, *MODEL_INPUTS, "target") if name in columns
    )
    return nullify_non_finite(df, *numeric_cols)


def available_inputs(df: DataFrame) -> list[str]:
    """Return the model inputs present in ``df``, so that training still works on older schemas."""
    columns = set(df.columns)
    inputs = [name for name in MODEL_INPUTS if name in columns]
    if not inputs:
        raise ValueError(f"the rows have none of the model inputs {MODEL_INPUTS}")
    if len(inputs) < FEW_INPUTS_THRESHOLD:
        log.warning("training on only %d of %d inputs", len(inputs), len(MODEL_INPUTS))
    return inputs
