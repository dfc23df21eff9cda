"""Tests for profile, watchlist, bar and feature archive queries against hand-computed values."""

import math
from datetime import date

import pytest

from candlemill.operators.bars import find_history_gaps
from candlemill.queries import features, ingest, model, quality, reports, universe
from candlemill.schemas import PRICE_BARS
from tests.building import INF, NAN, bar, day, make_df, write_input_tables, write_table
from tests.comparing import assert_rows

TECH = "Technology"
HEALTH = "Healthcare"
GAMES = "Electronic Gaming & Multimedia"
PROFILES = (
    "profile_id ticker name sector industry exchange quote_type dt",
    (1, "AAA", "A Inc", TECH, None, "NMS", "EQUITY", day(0)),
    (2, "GONE", None, TECH, None, None, "", day(0)),
    (3, "GAME", None, None, GAMES, "", "EQUITY", day(0)),
    (4, "FUND", None, TECH, None, "NMS", None, day(0)),
    (5, "SNOW", None, TECH, None, "NMS", "EQUITY", day(0)),
    (6, "UNI", "Foo United", TECH, None, "NMS", "EQUITY", day(0)),
    (7, "OIL", None, "technology", None, "NMS", "EQUITY", day(0)),
    (8, "NYC", None, TECH, None, "NYQ", "EQUITY", day(0)),
    (9, "AAA", "A Inc", "Energy", None, "NMS", "EQUITY", day(7)),
    *[(10, "AAA", "A Inc", HEALTH, None, "NMS", "EQUITY", day(7))] * 2,
    (11, "GAME", None, None, GAMES, "", "EQUITY", day(7)),
    (12, "NYC", None, "", GAMES, "NGM", "EQUITY", day(7)),
)
ENTRIES = (
    "entry_id list_id theme ticker",
    (5, 1, "later", "AAA"),
    (2, 1, None, "AAA"),
    (1, 1, "first", "SNOW"),
    (3, 1, "blank", ""),
    (6, 1, "case", "aaa"),
    (7, 1, "old", "GONE"),
    (8, 1, "dot", "BRK.B"),
    (4, 2, "blank", None),
)
# The latest run is on day 200, so the lookback window covers days 20 through 199.
DAYS_BY_TICKER = {
    "AAA": [20, *range(141, 200)],
    "GONE": [19, *range(141, 201)],
    "SNOW": [5, 5],
    "aaa": [30],
}

EXPECTED = {
    universe.universe_funnel: [
        (day(0), 0, "all", 8, 0),
        (day(0), 1, "quote_type", 7, 1),
        (day(0), 2, "instrument", 5, 2),
        (day(0), 3, "sector", 4, 1),
        (day(0), 4, "exchange", 3, 1),
        (day(7), 0, "all", 3, 0),
        (day(7), 1, "quote_type", 3, 0),
        (day(7), 2, "instrument", 3, 0),
        (day(7), 3, "sector", 3, 0),
        (day(7), 4, "exchange", 3, 0),
    ],
    universe.universe_sector_counts: [
        (day(0), TECH, 2),
        (day(7), HEALTH, 1),
        (day(7), "", 1),
    ],
    universe.universe_changes: [
        (day(7), "AAA", day(0), "moved", TECH, HEALTH),
        (day(7), "GONE", day(0), "left", TECH, None),
        (day(7), "NYC", day(0), "entered", None, ""),
    ],
    universe.tickers_without_profile: [
        ("GONE", 61, day(200), day(0)),
        ("SNOW", 1, day(5), day(0)),
        ("aaa", 1, day(30), None),
    ],
    universe.lookback_eligibility: [
        ("AAA", 60, day(20), day(199), True),
        ("GONE", 59, day(141), day(199), False),
        ("SNOW", 0, None, None, False),
        ("aaa", 1, day(30), day(30), False),
    ],
    universe.watchlist_funnel: [(1, 7, 5, 4, 2, 1), (2, 1, 0, 0, 0, 0)],
    ingest.watchlist_first_seen: [
        (1, "SNOW", "first", 1, 1, 1, False),
        (1, "AAA", None, 2, 2, 1, True),
        (1, "aaa", "case", 1, 3, 1, True),
        (1, "GONE", "old", 1, 4, 1, True),
        (1, "BRK.B", "dot", 1, 5, 1, True),
    ],
}


@pytest.fixture(scope="module")
def small_tables(tmp_path_factory) -> str:
    bars = [
        (offset, ticker, day(offset), day(200))
        for ticker in DAYS_BY_TICKER
        for offset in DAYS_BY_TICKER[ticker]
    ]
    tables = {"ticker_profiles": PROFILES, "watchlist_entries": ENTRIES}
    tables_dir = tmp_path_factory.mktemp("by_hand")
    return write_input_tables(
        tables_dir, {**tables, "price_bars": ("bar_id ticker date dt", *bars)}
    )


@pytest.fixture
def on_bars(spark, tmp_path):
    def run_query(query, *bars):
        write_table(tmp_path / "price_bars.parquet", "price_bars", bars)
        return query(spark, str(tmp_path))

    return run_query


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, small_tables, query):
    assert_rows(query(spark, small_tables), EXPECTED[query])


def test_revision_audit_reports_changed_bars(on_bars):
    versions = [
        *(bar(0), bar(0), bar(0, bar_id=10), bar(0, 5.0, bar_id=11, dt=day(9))),
        *(bar(1, volume=NAN), bar(1, bar_id=12, volume=None)),
        *(bar(2, 0.0), bar(2, 0.0, bar_id=13, volume=INF)),
    ]
    expected = [
        ("AAA", day(0), 3, day(1), day(9), 10.0, 5.0, 0.5),
        ("AAA", day(2), 2, day(3), day(3), 0.0, 0.0, None),
    ]
    assert_rows(on_bars(ingest.bar_revision_audit, *versions), expected)


def test_quality_checks_flag_invalid_bars(on_bars):
    bars = [
        *(bar(0, volume=0.0, high=9.5), bar(0, bar_id=10, dt=day(9))),
        bar(1, volume=-1.0, low=NAN),
        bar(2, high=9.0, volume=NAN),
        *(bar(3), bar(3)),
    ]
    expected = [
        (1, "AAA", day(1), day(2), True, True, False, False),
        (2, "AAA", day(2), day(3), False, False, True, False),
        (3, "AAA", day(3), day(4), False, False, False, True),
    ]
    assert_rows(on_bars(quality.dq_bad_bars, *bars), expected)


def test_non_trading_day_bars_do_not_create_gaps_for_other_tickers(spark, on_bars):
    # Day 2 is a holiday and day 5 a Saturday; only one ticker has bars for them.
    trading_days = [0, 1, 3, 4, 7]
    days_by_ticker = {
        "AAA": trading_days,
        "BBB": trading_days,
        "GAP": [0, 4, 7],
        "ODD": [0, 1, 2, 5, 7],
    }
    bars = [
        bar(offset, ticker=ticker)
        for ticker in days_by_ticker
        for offset in days_by_ticker[ticker]
    ]
    expected = [("GAP", day(0), day(4), 2), ("ODD", day(2), day(5), 2)]
    assert_rows(on_bars(ingest.missing_trading_days, *bars), expected)
    calendar = make_df(spark, "date date", [(day(offset),) for offset in (0, 1, 1, 7)])
    calendar_gaps = find_history_gaps(make_df(spark, PRICE_BARS, bars), calendar)
    assert_rows(calendar_gaps, [("GAP", day(0), day(4), 1)])


def test_retry_plan_flags_tickers_with_exhausted_retries(spark, tmp_path):
    requests = [["AAA", "BBB", "CCC", None], ["AAA", "BBB"], ["AAA", "AAA"]]
    rows = [
        (response_id, tickers, "timeout", day(1))
        for response_id, tickers in enumerate(requests)
    ]
    responses = ("response_id requested error_text dt", *rows)
    tables_dir = write_input_tables(tmp_path, {"quote_responses": responses})
    expected = [
        (day(1), "CCC", "failed", 1, 1, 1, False),
        (day(1), "BBB", "failed", 2, 2, 1, False),
        (day(1), "AAA", "failed", 3, 3, None, True),
    ]
    assert_rows(ingest.download_retry_plan(spark, tables_dir), expected)


def test_feature_dropout_counts_dropped_bars_by_reason(on_bars):
    rising_bars = [bar(n, 10.0 + n, "UP") for n in range(21)] + [bar(21, 5.0, "UP")]
    bars_with_null = [
        bar(n, None if n == 21 else 10.0 + n % 2, "HOLE") for n in range(24)
    ]
    expected = [
        ("UP", 22, 19, 0, 2, 1, True),
        ("HOLE", 24, 19, 3, 0, 2, False),
        ("AAA", 1, 1, 0, 0, 0, False),
    ]
    assert_rows(
        on_bars(features.core_feature_dropout, *rising_bars, *bars_with_null, bar(0)),
        expected,
    )


def test_label_rates_at_price_band_boundaries(on_bars):
    bars = [
        bar(0, 4.99),
        bar(1, 5.0, open=5.0, high=5.5),
        bar(2, 100.0, open=50.0, high=51.0),
        bar(3, 100.0, open=100.0, high=101.0),
        bar(4, 0.0, open=100.0, high=100.5),
        bar(5, 30.0),
        bar(6, 30.0, open=0.0),
    ]
    expected = [(0, 1, 0.0, 1.0), (5, 1, 1.0, 1.0), (100, 2, 0.5, 0.0)]
    assert_rows(on_bars(features.label_rate_by_price_band, *bars), expected)


def test_feature_archive_queries_return_expected_rows(spark, tmp_path):
    def july(day_of_month: int) -> date:
        return date(2022, 7, day_of_month)

    archive = (
        "feature_id ticker date target sector rsi_14d atr_14d close gap dt",
        (1, "AAA", july(27), 0.0, TECH, None, None, None, None, july(28)),
        (2, "AAA", july(27), 0.0, TECH, 67.0, 1.0, 0.0, 0.02, july(31)),
        *[(3, "AAA", july(27), 1.0, TECH, 16.0, 5.5, 100.0, None, july(31))] * 2,
        (4, "AAA", july(28), 0.0, TECH, NAN, None, None, -0.02, july(31)),
        (5, "BBB", july(28), 0.0, None, INF, None, None, None, july(31)),
        (6, "CCC", july(28), 0.5, None, None, None, None, None, july(31)),
        (7, "BBB", july(29), 1.0, None, None, None, None, None, july(31)),
        (8, "BBB", july(30), 1.0, None, None, None, None, None, july(31)),
    )
    tables_dir = write_input_tables(tmp_path, {"feature_archive": archive})
    expected_splits = [
        (july(28), july(27), 1, 0, 0, None, None, None),
        (july(31), july(29), 1, 3, 1, 1 / 3, 1.5, 0.75),
    ]
    assert_rows(model.train_predict_split(spark, tables_dir), expected_splits)
    expected_stats = [
        (TECH, 1, 33.0, 4.0, None, None),
        (None, 2, None, None, None, None),
    ]
    assert_rows(reports.report_feature_stats(spark, tables_dir), expected_stats)
    log_odds = {2: (-0.1, "rsi_14d"), 3: (0.2, "atr_pct"), 4: (0.0, "gap")}
    expected_scores = [
        (*row[:3], 1 / (1 + math.exp(-logit)), top_feature)
        for row in set(archive[1:])
        for logit, top_feature in [log_odds.get(row[0], (-0.1, "atr_pct"))]
    ]
    assert_rows(model.score_fixed_model(spark, tables_dir), expected_scores)
