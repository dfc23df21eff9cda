"""Data-quality checks for each layer of the lake.

Each ``check_*`` function returns a report with one row per ``by`` group and check:
``check_name``, ``passed``, ``observed``, ``null_counts`` and ``message``. Without ``by`` the
DataFrame is checked as a whole. All checks of a layer share one scan and only use aggregations, so
duplicate keys are counted map-side. Column names are case-insensitive, and a missing column
results in a failed check rather than an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import nan_to_null
from candlemill.schemas import OHLC, OHLCV
from candlemill.settings import DEFAULTS

# Required columns for each dataset, and the prefixes that identify indicator columns.
BAR_COLUMNS = ("ticker", "date", *OHLCV)
PICK_COLUMNS = ("ticker", "predicted_probability", "rank", "as_of_date")
METRIC_COLUMNS = ("precision_at_5", "hit_rate")
INDICATOR_FAMILIES = ("rsi", "atr", "sma", "vol_spike", "return")

MIN_PRICE_ROWS = 10
MIN_INDICATOR_COLUMNS = 5
LATE_AFTER_DAYS = 3

# Template for a layer's validation summary, and its two status suffixes.
SUMMARY_FORMAT = "[%s] Validation: %d/%d checks passed — %s"
ALL_PASSED = "ALL PASSED"
SOME_FAILED = "%d FAILED"


def bar_violation_flags() -> dict[str, Column]:
    """Return a non-null flag for each row-level bar violation. NaN is treated as null."""
    violations = {
        "negative_volume": F.col("volume") < 0,
        "null_price": F.greatest(*(nan_to_null(name).isNull() for name in OHLC)),
        "high_below_low": nan_to_null("high") < nan_to_null("low"),
    }
    return {
        name: F.coalesce(condition, F.lit(False))
        for name, condition in violations.items()
    }


def check_prices(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Validate bronze bars. If a required column is missing, all other checks are skipped."""
    prices = _lowercase_columns(prices)
    schema_check = _check_required_columns("required_columns", prices, BAR_COLUMNS)
    if _missing_columns(prices, BAR_COLUMNS):
        return _build_quality_report(prices, by, [schema_check])

    violations = bar_violation_flags()
    per_bar = prices.groupBy(*by, "ticker", "date").agg(
        F.count("*").alias("copies"),
        F.count_if(violations["negative_volume"]).alias("negative"),
        F.count_if(violations["high_below_low"]).alias("crossed"),
        *(F.count_if(nan_to_null(name).isNull()).alias(name) for name in OHLC),
    )
    null_counts = [_total(name) for name in OHLC]
    total_nulls = sum(null_counts)
    checks = [
        schema_check,
        _build_check(
            "no_negative_volume", _total("negative"), "rows with negative volume"
        ),
        _check_no_duplicate_bars(_total("copies") - F.count("*")),
        _build_check(
            "ohlc_non_null",
            total_nulls,
            "missing prices",
            null_counts=F.array(*null_counts),
        ),
        F.when(
            total_nulls == 0,
            _build_check("high_gte_low", _total("crossed"), "rows with high below low"),
        ),
        _build_check("minimum_rows", _total("copies"), "rows", at_least=MIN_PRICE_ROWS),
    ]
    return _build_quality_report(per_bar, by, checks)


def check_features(
    features: DataFrame,
    by: Sequence[str] = (),
    min_rows: int = DEFAULTS.features.min_bars,
) -> DataFrame:
    """Validate silver features. If a column is missing, checks that don't need it still run."""
    features = _lowercase_columns(features)
    columns = set(features.columns)
    indicator_count = F.lit(
        sum(name.startswith(INDICATOR_FAMILIES) for name in columns)
    )
    checks = [
        _check_required_columns("required_columns", features, BAR_COLUMNS),
        _build_check(
            "feature_columns_exist",
            indicator_count,
            "indicators",
            at_least=MIN_INDICATOR_COLUMNS,
        ),
    ]
    if {"ticker", "date"} <= columns:
        checks.append(_check_no_duplicate_bars(_total("row_count") - _total("days")))
    if "ticker" in columns:
        short_count = F.count_if(F.col("row_count") < min_rows)
        checks.append(
            _build_check(
                "sufficient_lookback",
                short_count,
                f"tickers with under {min_rows} rows",
            )
        )
    if "volume" in columns:
        checks.append(
            _build_check(
                "no_negative_volume", _total("negative"), "rows with negative volume"
            )
        )

    period, day_bit = F.col("date"), F.lit(1)
    if ("date", "date") in features.dtypes:
        # Encode days as a bitmask so that each ticker-month is shuffled as a single row.
        period = F.trunc("date", "month")
        day_bit = F.expr("shiftleft(1L, coalesce(day(date), 0))")
    per_ticker = (
        features.withColumns(
            dict.fromkeys(_missing_columns(features, BAR_COLUMNS), F.lit(0))
        )
        .groupBy(*by, "ticker", period.alias("_period"))
        .agg(
            F.count("*").alias("copies"),
            F.bit_count(F.bit_or(day_bit)).alias("days"),
            F.count_if(F.col("volume") < 0).alias("negative"),
        )
        .groupBy(*by, "ticker")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("days").alias("days"),
            F.sum("negative").alias("negative"),
        )
    )
    return _build_quality_report(per_ticker, by, checks)


def check_picks(
    picks: DataFrame, by: Sequence[str] = (), top_k: int = DEFAULTS.picks.top_k
) -> DataFrame:
    """Validate published picks. If a required column is missing, all other checks are skipped."""
    picks = _lowercase_columns(picks)
    schema_check = _check_required_columns("required_columns", picks, PICK_COLUMNS)
    if _missing_columns(picks, PICK_COLUMNS):
        return _build_quality_report(picks, by, [schema_check])

    per_day = picks.groupBy(*by, "as_of_date").agg(
        F.count("*").alias("picks"),
        F.count_distinct(F.struct("rank")).alias("ranks"),
        _count_outside_unit_range("predicted_probability").alias("outside"),
    )
    dated_pick_count = F.when(F.isnotnull("as_of_date"), F.col("picks"))
    checks = [
        schema_check,
        _build_check(
            "no_duplicate_ranks",
            _total(dated_pick_count - F.col("ranks")),
            "repeated ranks",
        ),
        _build_check(
            "probability_range", _total("outside"), "probabilities outside 0 to 1"
        ),
        _build_check(
            "top_k_picks",
            F.count_if(dated_pick_count < top_k),
            f"days with under {top_k} picks",
        ),
    ]
    return _build_quality_report(per_day, by, checks)


def check_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Validate backtest metrics. Range checks are skipped for missing metric columns."""
    metrics = _lowercase_columns(metrics)
    checks = [
        _check_required_columns("required_columns", metrics, ["as_of_date"]),
        _check_required_columns("metric_columns", metrics, METRIC_COLUMNS),
        *(
            _build_check(
                f"{name}_range",
                _count_outside_unit_range(name),
                "values outside 0 to 1",
            )
            for name in METRIC_COLUMNS
            if name in metrics.columns
        ),
    ]
    return _build_quality_report(metrics, by, checks)


def combine_reports(
    reports: Mapping[str, DataFrame], label_column: str = "layer"
) -> DataFrame:
    """Union the reports, storing each report's name in ``label_column``."""
    labelled = (
        report.withColumn(label_column, F.lit(name)) for name, report in reports.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def summarize_checks(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one summary row per ``layer`` and group. A check fails if any of its rows fails."""
    results = report.groupBy("layer", *by).agg(
        F.collect_set("check_name").alias("names"),
        F.collect_set(F.when(~F.col("passed"), F.col("check_name"))).alias("failed"),
    )
    checks = F.size("names").cast("long")
    failures = F.size("failed")
    status = F.when(failures == 0, ALL_PASSED).otherwise(
        F.format_string(SOME_FAILED, failures)
    )
    summary = F.format_string(
        SUMMARY_FORMAT, F.upper("layer"), checks - failures, checks, status
    )
    return results.select(
        "layer",
        *by,
        checks.alias("checks"),
        (checks - failures).alias("checks_passed"),
        F.sort_array("failed").alias("failed_checks"),
        (failures == 0).alias("all_passed"),
        summary.alias("summary"),
    )


def format_summary_line(layer: str, checks: int, failures: int) -> str:
    """Format precomputed counts like the ``summary`` column of :func:`summarize_checks`."""
    status = SOME_FAILED % failures if failures else ALL_PASSED
    return SUMMARY_FORMAT % (layer.upper(), checks - failures, checks, status)


def short_histories(
    features: DataFrame, min_rows: int = DEFAULTS.features.min_bars
) -> DataFrame:
    """Return each run's tickers that fail ``sufficient_lookback``, with their ``row_count``."""
    counts = features.groupBy("dt", "ticker").agg(F.count("*").alias("row_count"))
    return counts.filter(F.col("row_count") < min_rows)


def find_invalid_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the ingested bars that fail a bronze check, with a flag for each violation.

    Duplicate keys can be arbitrarily skewed, so rows are not joined to per-key counts.
    Instead, they are joined on ``bar_id`` to the bars whose key is unique.
    """
    violations = bar_violation_flags()
    unique_bars = (
        raw_bars.groupBy("dt", "ticker", "date")
        .agg(F.max("bar_id").alias("bar_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") == 1)
        .select("bar_id", F.lit(False).alias("repeated_key"))
    )
    return (
        raw_bars.withColumns(violations)
        .select("bar_id", "ticker", "date", "dt", *violations)
        .dropDuplicates(["bar_id"])
        .join(unique_bars, "bar_id", "left")
        .fillna({"repeated_key": True})
        .filter(F.greatest(*violations, "repeated_key"))
    )


def count_violations(raw_bars: DataFrame) -> DataFrame:
    """Count rows, violations and late arrivals per trading day. Also supports streaming input."""
    violations = {
        **bar_violation_flags(),
        "late_rows": F.datediff("dt", "date") > LATE_AFTER_DAYS,
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in violations.items()
    )
    return raw_bars.groupBy("date").agg(F.count("*").alias("row_count"), *counts)


def _lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def _missing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name not in df.columns]


def _total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _count_outside_unit_range(name: str) -> Column:
    return F.count_if(~nan_to_null(name).between(0, 1))


def _build_check(
    name: str,
    observed: Column,
    description: str,
    at_least: int | None = None,
    null_counts: Column | None = None,
) -> Column:
    """Build a check result. ``observed`` must reach ``at_least`` if given, or else be zero."""
    passed = observed < 1 if at_least is None else observed >= at_least
    suffix = "" if at_least is None else f", {at_least} needed"
    return F.struct(
        F.lit(name).alias("check_name"),
        passed.alias("passed"),
        observed.cast("long").alias("observed"),
        F.lit(null_counts).cast("array<bigint>").alias("null_counts"),
        F.concat(observed.cast("string"), F.lit(f" {description}{suffix}")).alias(
            "message"
        ),
    )


def _check_required_columns(name: str, df: DataFrame, columns: Sequence[str]) -> Column:
    missing = _missing_columns(df, columns)
    suffix = f": {', '.join(missing)}" if missing else ""
    return _build_check(name, F.lit(len(missing)), f"missing columns{suffix}")


def _check_no_duplicate_bars(duplicate_count: Column) -> Column:
    return _build_check(
        "no_duplicate_ticker_date", duplicate_count, "rows repeat a ticker and date"
    )


def _build_quality_report(
    df: DataFrame, by: Sequence[str], checks: Sequence[Column]
) -> DataFrame:
    """Evaluate aggregate checks per group, dropping null results."""
    results = df.groupBy(*by).agg(F.array(*checks).alias("findings"))
    return results.select(*by, F.inline("findings")).filter(F.isnotnull("check_name"))
