"""Tests for indicators and labels on handcrafted series, and against pandas on random series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill.operators import indicators
from candlemill.operators.bar_numbers import (
    build_month_masks,
    get_changed_ticker_months,
    number_bars,
)
from candlemill.operators.bars import bars_as_of_runs, get_latest_bars
from candlemill.operators.silver import bars_of_run
from candlemill.schemas import INDICATORS, PRICE_BARS
from candlemill.settings import FeatureSettings
from candlemill.sources.tables import read_table
from tests.building import INF, NAN, bar, column, day, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def bars_of(spark):
    return lambda rows: get_latest_bars(make_df(spark, PRICE_BARS, rows))


@pytest.fixture
def series(bars_of):
    def compute_indicators(closes):
        bars = bars_of([bar(offset, close) for offset, close in enumerate(closes)])
        return indicators.with_indicators(bars).orderBy("date").collect()

    return compute_indicators


def test_deduplication_takes_all_columns_from_latest_version(bars_of):
    versions = [
        bar(0, 5.0, bar_id=7),
        bar(0, None, bar_id=9, high=NAN, low=-INF),
        bar(0, bar_id=8),
    ]
    (row,) = bars_of(versions * 2).collect()
    assert (row.open, row.high, row.low, row.close) == (10.0, None, None, None)


def test_indicators_are_null_until_window_is_full(series):
    rows = series([10.0, 11.0] * 30)
    first_valid_bars = {
        "rsi_14d": 14,
        "atr_14d": 14,
        "sma_20d": 20,
        "volatility_20d": 21,
        "sma_50d": 50,
    }
    for name, first_bar in first_valid_bars.items():
        assert [row[name] is None for row in rows].index(False) + 1 == first_bar, name
    assert (rows[0].true_range, rows[1].true_range) == (1.0, 1.5)
    assert rows[13].rsi_14d == pytest.approx(100 * 7 / 13)


def test_rsi_is_null_without_losses_and_zero_without_gains(series):
    assert series([10.0 + n for n in range(20)])[-1].rsi_14d is None
    assert series([50.0 - n for n in range(20)])[-1].rsi_14d == 0


def test_outliers_outside_window_do_not_affect_indicators(series):
    last_row = series([1e12, 0.3, 7e9] + [0.1] * 30)[-1]
    assert (last_row.volatility_20d, last_row.rsi_14d) == (0, None)


def test_missing_close_is_not_imputed(series):
    rows = series([10.0] * 6 + [None] + [11.0] * 6)
    assert [row.return_1d for row in rows[5:9]] == [0, None, None, 0]
    assert [row.sma_5d for row in rows[5:12]] == [10, None, None, None, None, None, 11]


def test_division_by_zero_returns_null(bars_of):
    zero_bars = [bar(offset, 0.0, volume=0.0) for offset in range(55)]
    last_row = indicators.with_indicators(bars_of(zero_bars)).orderBy("date").tail(1)[0]
    ratio_columns = ["vol_spike_ratio", "atr_pct", "return_5d", "gap"]
    ratio_columns += ["price_vs_sma50", "intraday_range_pct"]
    assert [last_row[name] for name in ratio_columns] == [None] * len(ratio_columns)


def test_label_is_derived_from_next_bar(bars_of):
    rows = [
        bar(0),
        bar(1, high=11.0),
        bar(2, high=10.99),
        bar(3, high=None),
        bar(40, high=30.0),
    ]
    assert column(indicators.with_label(bars_of(rows)), "target", "date") == [
        1,
        0,
        0,
        1,
        None,
    ]


def test_min_history_is_checked_before_bars_are_dropped(bars_of):
    rows = [
        bar(n, 10.0 + n % 2, f"N{length}") for length in (59, 60) for n in range(length)
    ]
    counts = indicators.labelled_features(bars_of(rows)).groupBy("ticker").count()
    assert dict(counts.collect()) == {"N60": 41}


def test_rolling_statistics_match_pandas(series):
    rng = np.random.default_rng(5)
    closes = pd.Series(50 + rng.normal(size=150).cumsum()).mask(rng.random(150) < 0.02)
    actual = pd.DataFrame([row.asDict() for row in series(list(closes))])
    returns = closes / closes.shift() - 1
    expected = {
        "sma_10d": closes.rolling(10).mean(),
        "volatility_20d": returns.rolling(20).std(),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, atol=1e-10)


def test_indicators_have_no_lookahead(spark, awkward_tables):
    bars = get_latest_bars(read_table(spark, awkward_tables, "price_bars"))
    before_cutoff = F.col("date") < day(150)
    assert_same_rows(
        indicators.with_indicators(bars).where(before_cutoff),
        indicators.with_indicators(bars.where(before_cutoff)),
    )


@pytest.mark.parametrize(
    "settings", [FeatureSettings(), FeatureSettings(extra_long_window=2)]
)
def test_latest_indicators_from_recent_bars_match_full_history(
    spark, awkward_tables, settings
):
    bars = get_latest_bars(read_table(spark, awkward_tables, "price_bars"))
    latest_dates = bars.groupBy("ticker").agg(F.max("date").alias("date"))
    expected = indicators.with_indicators(bars, settings).join(
        latest_dates, ["ticker", "date"]
    )
    months = indicators.get_latest_months(
        get_changed_ticker_months(build_month_masks(bars), latest_dates), settings
    )
    actual = indicators.compute_latest_indicators(number_bars(bars, months), settings)
    assert_same_rows(
        actual.select("ticker", *INDICATORS), expected.select("ticker", *INDICATORS)
    )


def test_change_recomputes_previous_bar_and_dependent_windows(bars_of):
    history_lengths = {"LONG": 300, "NEW": 60, "SHORT": 59, "QUIET": 200}
    bars = bars_of(
        [
            bar(n, 10.0 + n % 7, t)
            for t, days in history_lengths.items()
            for n in range(days)
        ]
    )
    changes = [(151, "LONG"), (149, "LONG"), (59, "NEW"), (58, "SHORT")]
    changed_bars = bars_of([bar(offset, ticker=ticker) for offset, ticker in changes])
    is_affected = (F.col("ticker") == "LONG") & F.col("date").between(
        day(148), day(201)
    )
    expected = indicators.with_features(bars).where(
        (F.col("ticker") == "NEW") | is_affected
    )
    months = indicators.get_months_to_recompute(
        get_changed_ticker_months(build_month_masks(bars), changed_bars)
    )
    recomputed = indicators.recompute_features(number_bars(bars, months))
    assert_same_rows(recomputed.select(expected.columns), expected)
    scanned_months = column(months.where("ticker = 'LONG'"), "month")
    assert [month_start.month for month_start in scanned_months] == [4, 5, 6, 7]


def test_ticker_months_report_changed_row_count_and_date_range(spark, bars_of):
    changed_bars = make_df(spark, PRICE_BARS, map(bar, (0, 0, 30, 70)))
    months = get_changed_ticker_months(
        build_month_masks(bars_of([bar(5), bar(40), bar(80)])), changed_bars
    )
    summary = months.orderBy("month").select("row_count", "first_date", "last_date")
    assert summary.collect() == [
        (3, day(0), day(30)),
        (None, None, None),
        (1, day(70), day(70)),
    ]


def test_latest_months_start_at_earliest_bar_in_lookback(bars_of):
    bars = bars_of([*map(bar, range(0, 131, 2)), bar(40, ticker="SHORT")])
    months = indicators.get_latest_months(
        get_changed_ticker_months(build_month_masks(bars), bars)
    )
    date_ranges = months.groupBy("ticker").agg(F.min("first_day"), F.max("last_day"))
    assert sorted(date_ranges.collect()) == [
        ("AAA", day(30), day(130)),
        ("SHORT", day(31), day(40)),
    ]


def test_bars_as_of_runs_matches_individual_runs(spark, awkward_tables):
    raw_bars = read_table(spark, awkward_tables, "price_bars")
    run_dates = [day(181), day(60), day(150)]
    multi_run_bars = bars_as_of_runs(raw_bars, run_dates, 180)
    for run_date in run_dates:
        single_run_bars = bars_of_run(raw_bars, run_date)
        assert_same_rows(multi_run_bars.where(F.col("dt") == run_date), single_run_bars)
