"""Test that each data quality check passes on valid rows and detects the violation it targets."""

import pytest
from pyspark.sql import functions as F

from candlemill.operators import quality
from candlemill.schemas import PRICE_BARS
from tests.building import INF, NAN, bar, day, make_df

PICKS_SCHEMA = "ticker string, predicted_probability double, rank long, as_of_date date"
METRICS_SCHEMA = "as_of_date date, precision_at_5 double, hit_rate double"
INDICATOR_SUBSET = [
    "rsi_14d",
    "atr_14d",
    "sma_5d",
    "sma_20d",
    "vol_spike_ratio",
    "return_1d",
]
VALID_BARS = [
    bar(offset, ticker=ticker) for ticker in ("AAA", "BBB") for offset in range(60)
]
VALID_PICKS = [(f"T{rank}", 1 - rank / 5, rank, day(0)) for rank in range(1, 6)]


def failures(report_df) -> dict[str, int]:
    return {
        row.check_name: row.observed for row in report_df.collect() if not row.passed
    }


def names(report_df) -> set[str]:
    return {row.check_name for row in report_df.collect()}


def features(spark, rows):
    return make_df(spark, PRICE_BARS, rows).withColumns(
        dict.fromkeys(INDICATOR_SUBSET, F.lit(1.0))
    )


@pytest.mark.parametrize(
    ("extra", "expected"),
    [
        ([], {}),
        ([bar(70, volume=None), bar(71, volume=NAN)], {}),
        ([bar(70, volume=-1.0), bar(71, volume=-INF)], {"no_negative_volume": 2}),
        ([bar(1), bar(1, 12.0)], {"no_duplicate_ticker_date": 2}),
        ([bar(70, open=None, high=NAN)], {"ohlc_non_null": 2}),
        ([bar(70, high=1.0)], {"high_gte_low": 1}),
    ],
)
def test_price_checks_report_violations(spark, extra, expected):
    assert (
        failures(quality.check_prices(make_df(spark, PRICE_BARS, VALID_BARS + extra)))
        == expected
    )


def test_high_low_check_is_skipped_when_prices_contain_nulls(spark):
    report_df = quality.check_prices(
        make_df(spark, PRICE_BARS, [bar(0, high=1.0), bar(1, None)])
    )
    assert "high_gte_low" not in names(report_df)
    assert report_df.dropna(subset="null_counts").first().null_counts == [0, 0, 0, 1]


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, {"minimum_rows": 0}), (9, {"minimum_rows": 9}), (10, {})]
)
def test_prices_require_minimum_row_count(spark, rows, expected):
    assert (
        failures(quality.check_prices(make_df(spark, PRICE_BARS, VALID_BARS[:rows])))
        == expected
    )


def test_missing_price_columns_skip_remaining_checks(spark):
    incomplete_df = make_df(spark, PRICE_BARS, VALID_BARS).drop("low", "volume")
    (result,) = quality.check_prices(incomplete_df).collect()
    assert (result.check_name, result.passed) == ("required_columns", False)
    assert result.message == "2 missing columns: low, volume"


def test_price_checks_tolerate_column_case_and_type_drift(spark):
    types = {"date": "string", "volume": "long"}
    df = make_df(spark, PRICE_BARS, VALID_BARS)
    drifted_df = df.select(
        [F.col(c).cast(types.get(c, t)).alias(c.upper()) for c, t in df.dtypes]
    )
    assert failures(quality.check_prices(drifted_df)) == {}


@pytest.mark.parametrize(
    ("extra", "dropped", "expected"),
    [
        ([], [], {}),
        ([bar(0, ticker="NEW")], [], {"sufficient_lookback": 1}),
        (
            [bar(0, volume=-1.0)],
            [],
            {"no_duplicate_ticker_date": 1, "no_negative_volume": 1},
        ),
        ([], ["rsi_14d", "atr_14d"], {"feature_columns_exist": 4}),
        ([bar(0)], ["volume"], {"required_columns": 1, "no_duplicate_ticker_date": 1}),
        (
            [bar(0, volume=-1.0)],
            ["ticker"],
            {"required_columns": 1, "no_negative_volume": 1},
        ),
    ],
)
def test_feature_checks_report_violations(spark, extra, dropped, expected):
    features_df = features(spark, VALID_BARS + extra).drop(*dropped)
    assert failures(quality.check_features(features_df)) == expected


@pytest.mark.parametrize(
    ("extra", "expected"),
    [
        ([], {}),
        ([("X", 0.5, 1, day(0))], {"no_duplicate_ranks": 1}),
        ([("X", 1.5, 6, day(0)), ("Y", -0.1, 7, day(0))], {"probability_range": 2}),
        ([("X", 0.5, 1, day(1))], {"top_k_picks": 1}),
        ([("X", NAN, 1, None), ("Y", None, 1, None)], {}),
    ],
)
def test_pick_checks_report_violations(spark, extra, expected):
    assert (
        failures(quality.check_picks(make_df(spark, PICKS_SCHEMA, VALID_PICKS + extra)))
        == expected
    )


def test_missing_pick_columns_skip_remaining_checks(spark):
    report_df = quality.check_picks(
        make_df(spark, PICKS_SCHEMA, VALID_PICKS).drop("rank")
    )
    assert names(report_df) == set(failures(report_df)) == {"required_columns"}


@pytest.mark.parametrize(
    ("figures", "dropped", "expected"),
    [
        ((0.0, 1.0), [], {}),
        ((None, NAN), [], {}),
        ((1.5, -INF), [], {"precision_at_5_range": 1, "hit_rate_range": 1}),
        ((1.5, 7.0), ["hit_rate"], {"metric_columns": 1, "precision_at_5_range": 1}),
        ((0.5, 1.0), ["as_of_date"], {"required_columns": 1}),
    ],
)
def test_metric_checks_report_violations(spark, figures, dropped, expected):
    metrics_df = make_df(spark, METRICS_SCHEMA, [(day(0), *figures)]).drop(*dropped)
    assert failures(quality.check_metrics(metrics_df)) == expected


def test_summarizes_checks_per_layer(spark):
    reports = {
        "bronze": quality.check_prices(make_df(spark, PRICE_BARS, [bar(0), bar(0)])),
        "gold": quality.check_picks(make_df(spark, PICKS_SCHEMA, VALID_PICKS)),
    }
    bronze, gold = sorted(
        quality.summarize_checks(quality.combine_reports(reports)).collect()
    )
    assert bronze.summary == "[BRONZE] Validation: 4/6 checks passed — 2 FAILED"
    assert bronze.summary == quality.format_summary_line("bronze", checks=6, failures=2)
    assert bronze.failed_checks == ["minimum_rows", "no_duplicate_ticker_date"]
    assert (gold.all_passed, gold.failed_checks) == (True, [])
    assert gold.summary == quality.format_summary_line("gold", checks=4, failures=0)
