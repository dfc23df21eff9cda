"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from candlemill.functions import dates, numeric, symbols
from candlemill.settings import UniverseSettings
from tests.building import INF, NAN, day, make_df


@pytest.fixture
def check(spark):
    def assert_cases(data_type: str, expression, cases: list[tuple]) -> None:
        df = make_df(spark, f"x {data_type}", [(value,) for value, _ in cases])
        results = [row[0] for row in df.select(expression).collect()]
        assert results == [expected for _, expected in cases]

    return assert_cases


def test_parse_number_accepts_only_plain_decimals(check):
    valid = [
        ("12", 12.0),
        (" 1.5 ", 1.5),
        ("-3", -3.0),
        ("+.5e3", 500.0),
        ("7.", 7.0),
        ("0", 0.0),
    ]
    invalid = [
        None,
        "",
        "N/A",
        "NaN",
        "Infinity",
        "1e999",
        "1,000",
        "2.5B",
        "12d",
        "0x1p3",
        "1\n",
        ".",
    ]
    check(
        "string", numeric.parse_number("x"), valid + [(text, None) for text in invalid]
    )
    check(
        "string",
        numeric.parse_number("x", default=-1),
        valid + [(text, -1.0) for text in invalid],
    )


def test_non_finite_values_become_null(check):
    check(
        "double",
        numeric.finite_or_null("x"),
        [(NAN, None), (INF, None), (-INF, None), (-2.0, -2.0)],
    )
    check("double", numeric.nan_to_null("x"), [(NAN, None), (INF, INF), (None, None)])


def test_rounds_half_away_from_zero(check):
    cases = [
        (0.1235, 0.124),
        (-0.1235, -0.124),
        (0.12349999995, 0.124),
        (0.123499, 0.123),
    ]
    check("double", numeric.round_half_away("x", 3), [*cases, (0.0, 0)])


def test_probability_bins_include_zero_and_one(check):
    out_of_range = [(value, None) for value in (-0.01, 1.01, NAN, INF, 1e300, None)]
    check(
        "double",
        numeric.probability_bin("x", 30),
        [(0.0, 0), (0.5, 15), (1.0, 29), *out_of_range],
    )


def test_sigmoid_handles_extreme_log_odds(check):
    check("double", numeric.sigmoid("x"), [(-1e6, 0.0), (0.0, 0.5), (1e6, 1.0)])


def test_weekends_roll_back_to_friday(check):
    cases = [
        (day(n), day(expected)) for n, expected in enumerate([0, 1, 2, 3, 4, 4, 4, 7])
    ]
    check("date", dates.trading_date("x"), cases)


def test_parse_date_prefix_preserves_local_date(check):
    valid = ["2024-03-10", "2024-03-10 00:00:00", "2024-03-10T23:30:00-05:00"]
    invalid = [
        None,
        "",
        "NaT",
        "03/11/2024",
        "2024-02-30",
        "2024-3-1",
        " 2024-03-10",
        "0000-01-01",
    ]
    cases = [(text, date(2024, 3, 10)) for text in valid] + [
        (text, None) for text in invalid
    ]
    check("string", dates.parse_date_prefix("x"), cases)


def test_lookback_ends_day_before_run_date(check):
    cases = [(day(19), False), (day(20), True), (day(199), True), (day(200), False)]
    check("date", dates.in_lookback("x", day(200), 180), cases)
    check("date", dates.in_lookback("x", F.lit(day(200)), 180), cases)


def test_is_common_symbol_rejects_other_instruments(check):
    accepted = ["AAA", "BBB.A", "snow", "ABW ", "ABW\n"]
    rejected = ["SNOW", "ABR", "ABU", "ABP", "A/B", "A-B", "^IX", "", None]
    cases = [(symbol, symbol in accepted) for symbol in accepted + rejected]
    check("string", symbols.is_common_symbol("x"), cases)


def test_symbol_exclusions_support_regex_patterns(check):
    settings = UniverseSettings(excluded_suffixes=(), excluded_patterns=(r"^.{4}W$",))
    check(
        "string",
        symbols.is_common_symbol("x", settings),
        [("SNOW", True), ("ABCDW", False)],
    )


def test_name_exclusions_match_case_insensitive_substrings(check):
    cases = [
        ("Foo United", False),
        ("X WARRANTS", False),
        ("Copyright", True),
        (None, True),
    ]
    check("string", symbols.is_common_name("x"), cases)
