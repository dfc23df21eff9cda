"""Reports on silver-layer features. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import finite_or_null
from candlemill.model.inputs import available_inputs, clean_inputs
from candlemill.operators.quantiles import approximate_quantiles
from candlemill.operators.versions import filter_latest_run


def compute_sector_statistics(features: DataFrame) -> DataFrame:
    """Compute ticker counts and mean indicators per sector in the latest silver partition."""
    return (
        filter_latest_run(features)
        .groupBy("sector")
        .agg(
            F.count_distinct("ticker").alias("unique_tickers"),
            F.avg(finite_or_null("rsi_14d")).alias("avg_rsi"),
            F.avg(finite_or_null("atr_14d")).alias("avg_atr"),
            F.avg(finite_or_null("vol_spike_ratio")).alias("avg_vol_spike"),
            F.avg(finite_or_null("volatility_20d")).alias("avg_volatility"),
        )
    )


def estimate_input_quantiles(features: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each model input per silver partition."""
    cleaned_features = clean_inputs(features)
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return approximate_quantiles(
        cleaned_features, ["dt"], available_inputs(cleaned_features), quantiles
    )


def summarize_tickers(features: DataFrame) -> DataFrame:
    """Summarize row count, positive labels, date range and latest indicators per run and ticker."""
    return features.groupBy("dt", "ticker").agg(
        F.count("*").alias("feature_rows"),
        F.count_if(F.col("target") == 1).alias("positives"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(
            F.max_by(name, "date").alias(name)
            for name in ("close", "rsi_14d", "sma_20d")
        ),
    )
