"""Test reports, dashboard datasets and pick outcomes against hand-computed values."""

from datetime import date

import pytest

from candlemill import schemas
from candlemill.queries import picks, reports
from candlemill.reports.picks import most_picked, get_latest_run_picks
from tests.building import INF, NAN, make_df, write_input_tables
from tests.comparing import assert_rows


def june(day: int) -> date:
    return date(2024, 6, day)


TECH, HEALTH = "Technology", "Healthcare"

TABLES = {
    "pick_history": (
        "pick_id list_id ticker sector predicted_probability as_of_date rank last_close dt",
        (9, 1, "AAA", TECH, 0.9, None, 1, 10.0, june(12)),
        *[(2, 1, "AAA", TECH, 0.7, june(12), 1, 20.0, june(13))] * 2,
        (3, 1, "BBB", None, NAN, june(12), 5, None, june(13)),
        (4, 1, "CCC", "", 0.2, june(12), 6, 5.0, june(13)),
        (5, 2, "AAA", TECH, 0.5, june(10), 2, INF, june(11)),
        (6, 3, "DDD", HEALTH, 0.4, june(10), 1, 8.0, june(11)),
        (7, 3, "DDD", HEALTH, 0.3, june(11), 7, 9.0, june(12)),
    ),
    "score_history": (
        "score_id list_id ticker sector predicted_probability as_of_date dt",
        (90, 1, "AAA", TECH, 0.1, None, june(12)),
        (91, 1, "GGG", TECH, 0.8, None, june(12)),
        (1, 1, "AAA", TECH, 1.0, june(12), june(13)),
        (2, 1, "CCC", TECH, 0.5, june(12), june(13)),
        (3, 1, "BBB", TECH, 0.5, june(12), june(13)),
        (4, 1, "DDD", HEALTH, 0.0, june(12), june(13)),
        (5, 1, "EEE", None, 0.4, june(12), june(13)),
        (6, 1, "FFF", "", 1.5, june(12), june(13)),
        (7, 1, "GGG", TECH, NAN, june(12), june(13)),
    ),
    "metric_history": (
        "metric_id list_id as_of_date precision_at_5 hit_rate num_tickers_scored positive_rate dt",
        (1, 1, june(3), 0.0125, 1.0, 10, 0.2345, june(12)),
        *[(2, 1, june(5), 0.4, 1.0, 11, None, june(12))] * 2,
        (9, 1, june(6), 1.0, 1.0, 99, 0.5, june(12)),
        (4, 1, june(6), None, None, 12, 0.5, june(13)),
        (5, 1, june(10), 1.2, 0.0, 13, -0.0005, june(13)),
        (6, 1, june(11), NAN, INF, 14, 0.25, june(13)),
        (7, 2, june(3), 0.2, 1.0, 2, 0.25, june(4)),
        (8, 2, june(4), None, None, 3, 0.25, june(4)),
    ),
    "price_bars": (
        "bar_id ticker date open high close dt",
        (1, "AAA", june(12), 10.0, 10.0, 9.0, june(13)),
        (2, "AAA", june(13), 10.0, 10.5, 10.0, june(14)),
        (3, "AAA", june(13), 10.0, 11.0, 11.0, june(14)),
        (4, "BBB", june(14), 10.0, 10.99, 9.5, june(17)),
        (5, "BBB", june(17), 10.0, 20.0, 20.0, june(18)),
        (6, "CCC", june(13), 10.0, NAN, 30.0, june(14)),
        (7, "DDD", june(11), 0.0, 5.0, 5.0, june(12)),
        (8, "EEE", june(13), 10.0, 12.0, 12.0, june(14)),
    ),
}

EXPECTED = {
    reports.report_picks_on_date: [
        *[(1, 1, "AAA", TECH, None, 0.7, 20.0, None, june(12))] * 2,
        (1, 5, "BBB", None, None, NAN, None, None, june(12)),
    ],
    reports.report_latest_picks: [
        *[(1, 1, "AAA", TECH, None, 0.7, 20.0, june(12), june(13))] * 2,
        (1, 5, "BBB", None, None, NAN, None, june(12), june(13)),
        (2, 2, "AAA", TECH, None, 0.5, INF, june(10), june(11)),
    ],
    reports.report_sector_performance: [
        (TECH, 4, 0.7, 0.5, 0.9, 2),
        (HEALTH, 1, 0.4, 0.4, 0.4, 1),
        (None, 1, None, None, None, 1),
    ],
    reports.report_most_picked: [
        ("AAA", TECH, 4, 0.7, 50 / 3, june(10), june(12)),
        ("BBB", None, 1, None, None, june(12), june(12)),
        ("DDD", HEALTH, 1, 0.4, 8.0, june(10), june(10)),
    ],
    reports.report_daily_stats: [
        ("picks", june(12), 4, 1.6 / 3, 0.7, 0.2),
        ("picks", june(11), 1, 0.3, 0.3, 0.3),
        ("picks", june(10), 2, 0.45, 0.5, 0.4),
        ("picks", None, 1, 0.9, 0.9, 0.9),
        ("scores", june(12), 7, 0.65, 1.5, 0.0),
        ("scores", None, 2, 0.45, 0.8, 0.1),
    ],
    reports.report_metrics_history: [
        (1, june(3), 0.013, 1.0, 10, 0.235),
        (1, june(5), 0.4, 1.0, 11, None),
        (1, june(6), None, None, 12, 0.5),
        (1, june(10), 1.2, 0.0, 13, -0.001),
        (1, june(11), None, None, 14, 0.25),
        (2, june(3), 0.2, 1.0, 2, 0.25),
        (2, june(4), None, None, 3, 0.25),
    ],
    reports.report_metrics_average: [
        (1, 5, 0.538, 0.667, 0.013, 1.2, 12.0),
        (2, 2, 0.2, 1.0, 0.2, 0.2, 3.0),
    ],
    reports.report_model_drift: [(1, 1.1, 0.6025, 0.4975), (2, None, 0.2, None)],
    reports.dash_available_dates: [
        (1, june(12), 1, 2),
        (2, june(10), 1, 1),
        (3, june(11), 1, 1),
        (3, june(10), 2, 1),
    ],
    reports.dash_pick_table: [
        (1, june(12), "AAA", 1, TECH, None, 0.7, 20.0, None),
        (1, june(12), "BBB", 5, None, None, NAN, None, None),
        (1, june(12), "CCC", 6, "", None, 0.2, 5.0, None),
        (2, june(10), "AAA", 2, TECH, None, 0.5, INF, None),
        (3, june(10), "DDD", 1, HEALTH, None, 0.4, 8.0, None),
        (3, june(11), "DDD", 7, HEALTH, None, 0.3, 9.0, None),
    ],
    reports.dash_pick_sectors: [
        (1, june(12), TECH, 1, 0.5),
        (1, june(12), "", 1, 0.5),
        (2, june(10), TECH, 1, 1.0),
        (3, june(10), HEALTH, 1, 1.0),
        (3, june(11), HEALTH, 1, 1.0),
    ],
    reports.dash_kpis: [
        (1, june(12), 7, 0.7, 5, 0.5375, 1.2, 2 / 3),
        (2, june(10), 0, 0.5, 2, 0.2, 0.2, 1.0),
        (3, june(10), 0, 0.4, 0, None, None, None),
        (3, june(11), 0, 0.3, 0, None, None, None),
    ],
    reports.dash_metrics_trend: [
        (1, june(3), 0.0125, 1.0, 10, 0.0125, 1.0),
        (1, june(5), 0.4, 1.0, 11, 0.20625, 1.0),
        (1, june(6), None, None, 12, 0.20625, 1.0),
        (1, june(10), 1.2, 0.0, 13, 0.5375, 2 / 3),
        (1, june(11), None, None, 14, 0.5375, 2 / 3),
        (2, june(3), 0.2, 1.0, 2, None, None),
        (2, june(4), None, None, 3, None, None),
    ],
    reports.dash_probability_histogram: [
        (1, june(12), n, n / 30, {0: 1, 12: 1, 15: 2, 29: 1}.get(n, 0))
        for n in range(30)
    ],
    reports.dash_sector_probabilities: [
        (1, june(12), TECH, 4, 2 / 3, 1.0),
        (1, june(12), HEALTH, 1, 0.0, 0.0),
        (1, june(12), "", 1, 1.5, 1.5),
    ],
    picks.dash_top_scores_with_cutoff: [
        (1, june(12), "FFF", 1, 1.5, 0.0),
        (1, june(12), "AAA", 2, 1.0, 0.0),
        (1, june(12), "BBB", 3, 0.5, 0.0),
        (1, june(12), "CCC", 4, 0.5, 0.0),
        (1, june(12), "EEE", 5, 0.4, 0.0),
        (1, june(12), "DDD", 6, 0.0, 0.0),
    ],
    picks.precision_hit_by_date: [(1, june(12), 6, 1 / 3, 1.0)],
    picks.picks_vs_random_baseline: [(1, 1, 1 / 3, 0.5, 2 / 3, 0)],
    picks.score_calibration: [
        (9, 1, 1.0, 1.0, 0.0),
        (5, 2, 0.5, 0.0, 0.25),
        (4, 1, 0.4, 1.0, 0.36),
    ],
    picks.picks_net_return: [
        (1, june(12), 2, 0.025, 0.024, 0.024),
        (2, june(10), 1, -0.1, -0.101, -0.101),
    ],
}


@pytest.fixture(scope="module")
def small_tables(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, small_tables, query):
    assert_rows(query(spark, small_tables), EXPECTED[query])


def test_pick_reports_handle_ties_at_cutoff_and_custom_top_k(spark):
    entries = [("B", None, 1), ("B", "x", 1), ("a", "x", 1), ("A", "x", 8)]
    common = {"list_id": 1, "dt": june(3)}
    rows = [
        {**common, "ticker": t, "sector": sector, "rank": rank}
        for t, sector, rank in entries
    ]
    picks_df = make_df(spark, schemas.PICK_HISTORY, rows)
    assert [row[:2] for row in most_picked(picks_df, 2).collect()] == [
        ("B", "x"),
        ("B", None),
    ]
    assert most_picked(picks_df, 1, top=8).first().ticker == "A"
    assert [get_latest_run_picks(picks_df, top_k).count() for top_k in (5, 8)] == [3, 4]


def test_reports_include_only_last_thirty_days(spark, tmp_path):
    dates = [date(2024, 5, day) for day in range(1, 32)]
    rows = [(row_id, 1, as_of_date, june(3)) for row_id, as_of_date in enumerate(dates)]
    tables = {
        "metric_history": ("metric_id list_id as_of_date dt", *rows),
        "pick_history": (
            "pick_id list_id as_of_date dt",
            *rows[1:],
            (99, 1, None, june(3)),
        ),
        "score_history": ("score_id",),
    }
    input_dir = write_input_tables(tmp_path, tables)
    for query in (reports.report_metrics_history, reports.report_daily_stats):
        assert (
            sorted(row.as_of_date for row in query(spark, input_dir).collect())
            == dates[1:]
        )
