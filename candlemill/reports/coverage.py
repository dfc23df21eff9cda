"""Data lake coverage reports: row, ticker and date counts per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import trading_date

# 2^14 registers give a standard error of 0.8% using at most 16 kB per sketch.
HLL_BITS = 14


def partition_inventory(bars: DataFrame) -> DataFrame:
    """Summarize each non-empty partition: sequence number, row count, ticker and date coverage."""
    run_window = Window.orderBy("dt")
    partition_stats = bars.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    # Use two single-column scans; two distinct counts in one aggregation would triple the rows.
    ticker_counts = bars.groupBy("dt").agg(F.count_distinct("ticker").alias("tickers"))
    return (
        partition_stats.join(ticker_counts, "dt")
        .withColumn("partition_no", F.row_number().over(run_window).cast("long"))
        .withColumn("is_latest", F.lead("dt").over(run_window).isNull())
    )


def count_redeliveries(raw_bars: DataFrame) -> DataFrame:
    """Return the row count, distinct bar count and maximum ``bar_id`` per run date."""
    return raw_bars.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ticker", "date").alias("distinct_bars"),
        F.max("bar_id").alias("max_bar_id"),
    )


def count_deliveries_by_trading_date(raw_bars: DataFrame) -> DataFrame:
    """Count runs, rows and tickers per trading date, attributing weekend runs to Friday."""
    # Bits 0, 1 and 2 indicate a run on the trading date, Saturday and Sunday, respectively.
    run_bitmask = F.expr("bit_or(1 << datediff(dt, trading_date))")
    return (
        raw_bars.withColumn("trading_date", trading_date("dt"))
        .groupBy("trading_date")
        .agg(
            F.bit_count(run_bitmask).cast("long").alias("runs"),
            F.bit_count(F.shiftright(run_bitmask, 1))
            .cast("long")
            .alias("weekend_runs"),
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("tickers"),
        )
        .withColumn("trading_date", F.col("trading_date").cast("string"))
    )


def estimate_coverage(raw_bars: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per run, per month and overall ('all').

    HyperLogLog sketches are built once per run, then merged for the monthly and overall totals.
    """
    run_sketches = raw_bars.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("ticker"), HLL_BITS).alias("tickers"),
        F.hll_sketch_agg(F.xxhash64("ticker", "date"), HLL_BITS).alias("bars"),
    )
    run_date_str = F.col("dt").cast("string")
    periods = F.array(
        run_date_str, F.substring_index(run_date_str, "-", 2), F.lit("all")
    )
    return (
        run_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("approx_tickers"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("approx_bars"),
        )
    )
