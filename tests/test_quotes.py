"""Tests for flattening wide-format quote responses, using hand-built test data."""

import pytest

from candlemill.schemas import OHLCV, QUOTE_RESPONSES
from candlemill.sources.quotes import compute_download_outcomes, flatten_quotes
from tests.building import NAN, column, day, make_df


def response(
    response_id, requested, symbols, *daily_cells, fields=OHLCV, **overrides
) -> dict:
    return {
        "response_id": response_id,
        "requested": requested,
        "col_heads": [
            {"symbol": s, "field": f.title()} for s in symbols for f in fields
        ],
        "day_rows": [
            {"stamp": str(day(n)), "cells": cells}
            for n, cells in enumerate(daily_cells)
        ],
        "dt": day(9),
        **overrides,
    }


@pytest.fixture
def responses(spark):
    return lambda *rows: make_df(spark, QUOTE_RESPONSES, rows)


def test_columns_are_resolved_by_symbol_and_field(responses):
    payload = response(
        1, ["aaa", "BBB"], ["BBB", "AAA"], list(range(10)), fields=OHLCV[::-1]
    )
    bars_df = flatten_quotes(responses(payload, payload)).select("ticker", *OHLCV)
    assert sorted(bars_df.collect()) == [("BBB", 4, 3, 2, 1, 0), ("aaa", 9, 8, 7, 6, 5)]


def test_uses_only_first_successful_response_even_if_incomplete(responses):
    attempts_df = responses(
        response(1, ["AAA", "BBB"], ["AAA", "BBB"], [1] * 10, error_text="timeout"),
        response(2, ["AAA", "BBB"], ["AAA"], [2] * 5),
        response(3, ["AAA", "BBB"], ["AAA", "BBB"], [3] * 10),
    )
    assert flatten_quotes(attempts_df).select("ticker", "close").collect() == [
        ("AAA", 2)
    ]


def test_empty_rows_are_dropped_only_for_multi_ticker_requests(responses):
    daily_cells = [[NAN] * 5, [1.0], None]
    assert (
        flatten_quotes(
            responses(response(1, ["AAA", "BBB"], ["AAA"], *daily_cells))
        ).count()
        == 1
    )
    assert (
        flatten_quotes(responses(response(1, ["AAA"], [None], *daily_cells))).count()
        == 3
    )


def test_reports_download_outcome_and_attempts_per_ticker(responses):
    attempts_df = responses(
        response(
            1, ["A", "E"], [], error_text="timeout", col_heads=None, day_rows=None
        ),
        response(2, ["B"], ["B"]),
        response(3, ["C", "E", "E", None], ["E"], [1] * 5),
        response(4, ["D"], [None], [1] * 4, fields=OHLCV[:4]),
    )
    outcomes_df = compute_download_outcomes(attempts_df.union(attempts_df))
    expected = ["failed", "empty", "absent", "incomplete", "delivered"]
    assert column(outcomes_df, "outcome", "ticker") == expected
    assert column(outcomes_df, "attempts", "ticker") == [1, 1, 1, 1, 2]
