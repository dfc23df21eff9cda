"""Test pick selection, distributed ranking and the as-of join against plain Python references."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.operators import picks
from candlemill.operators.next_bar import with_next_bar
from candlemill.operators.ordering import number_rows, running_totals
from candlemill.schemas import PRICE_BARS
from candlemill.settings import PickSettings
from tests import brute_force
from tests.building import bar, column, day, make_df

SCORES_SCHEMA = "day int, ticker string, sector string, predicted_probability double"
SECTORS = [*brute_force.QUOTAS, "Energy", "", None]


def _random_scores_by_day(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    return {
        size: [
            (f"T{n}", rng.choice(SECTORS), rng.randint(0, 6) / 6) for n in range(size)
        ]
        for size in [*range(1, 25), 400]
    }


def _make_scores_df(spark, scores_by_day: dict[int, list[tuple]]):
    return make_df(
        spark,
        SCORES_SCHEMA,
        [
            (day_id, *score)
            for day_id, scores in scores_by_day.items()
            for score in scores
        ],
    )


def _tickers_by_day(ranked_df) -> dict[int, list[str]]:
    tickers = defaultdict(list)
    for row in ranked_df.orderBy("rank").collect():
        tickers[row.day].append(row.ticker)
        assert row.rank == len(tickers[row.day])
    return tickers


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 999),
    top_k=st.integers(1, 9),
    quotas=st.dictionaries(st.sampled_from(SECTORS[:-1]), st.integers(0, 4)),
)
def test_picks_match_reference_for_any_top_k_and_quotas(spark, seed, top_k, quotas):
    scores_by_day = _random_scores_by_day(seed)
    picks_df = picks.select_picks(
        _make_scores_df(spark, scores_by_day), ["day"], PickSettings(top_k, quotas)
    )
    expected = {
        day_id: brute_force.pick(scores, top_k, quotas)
        for day_id, scores in scores_by_day.items()
    }
    assert _tickers_by_day(picks_df) == expected


@pytest.mark.usefixtures("as_if_large")
def test_picks_match_reference_for_large_top_k(spark):
    scores = [(f"T{n}", SECTORS[n % len(SECTORS)], n % 97 / 97) for n in range(3000)]
    picks_df = picks.select_picks(
        _make_scores_df(spark, {1: scores}), ["day"], PickSettings(top_k=1200)
    )
    assert _tickers_by_day(picks_df) == {1: brute_force.pick(scores, top_k=1200)}


def test_sector_quota_takes_priority_over_higher_score(spark):
    scores = [(f"E{n}", "Energy", 0.9) for n in range(6)] + [("H", "Healthcare", 0.1)]
    picks_df = picks.select_picks(_make_scores_df(spark, {1: scores}), ["day"])
    assert column(picks_df, "ticker", "rank") == ["E0", "E1", "E2", "E3", "H"]
    assert column(picks_df, "by_quota", "rank") == [False] * 4 + [True]


def test_cutoff_can_be_below_all_top_scores(spark):
    scores = [(f"E{n:02}", "Energy", 0.9) for n in range(30)] + [
        ("H", "Healthcare", 0.1)
    ]
    top_scores_df = picks.top_scores_with_cutoff(
        _make_scores_df(spark, {1: scores}), ["day"]
    )
    assert column(top_scores_df, "cutoff") == [0.1] * 20


def test_top_scores_are_picked_when_sector_column_is_missing(spark):
    scores_df = _make_scores_df(
        spark, {1: [(f"T{n}", "Healthcare", n / 10) for n in range(7)]}
    )
    ranked_df = picks.rank_picks_first(scores_df.drop("sector"), ["day"])
    assert column(ranked_df.filter("is_pick"), "ticker", "rank") == [
        "T6",
        "T5",
        "T4",
        "T3",
        "T2",
    ]
    assert column(ranked_df, "sector_rank", "rank") == list(range(1, 8))


def test_empty_input_returns_no_picks(spark):
    assert picks.rank_picks_first(_make_scores_df(spark, {}), ["day"]).count() == 0


@pytest.mark.usefixtures("as_if_large")
def test_picks_rank_first_without_affecting_sector_ranks(spark):
    scores_by_day = _random_scores_by_day(1)
    ranked_df = picks.rank_picks_first(_make_scores_df(spark, scores_by_day), ["day"])
    sector_ranks = {
        (row.day, row.ticker): row.sector_rank for row in ranked_df.collect()
    }
    for day_id, tickers in _tickers_by_day(ranked_df).items():
        by_score, sector_counts = (
            sorted(scores_by_day[day_id], key=lambda s: (-s[2], s[0])),
            Counter(),
        )
        picked = brute_force.pick(scores_by_day[day_id])
        assert tickers == picked + [
            ticker for ticker, _, _ in by_score if ticker not in picked
        ]
        for ticker, sector, _ in by_score:
            sector_counts[sector] += 1
            assert sector_ranks[day_id, ticker] == sector_counts[sector]


@pytest.mark.usefixtures("as_if_large")
def test_single_group_of_tied_scores_is_ranked_across_partitions(spark):
    tied_df = spark.range(40_000).withColumns(
        {"group": F.lit(None).cast("int"), "p": F.lit(0.5)}
    )
    ranked_df = number_rows(tied_df, ["group"], [F.desc("p"), "id"], {"rank": []})
    assert ranked_df.filter(F.col("rank") != F.col("id") + 1).isEmpty()
    partition_sizes = column(
        ranked_df.groupBy(F.spark_partition_id()).agg(F.count("rank").alias("n")), "n"
    )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000


@pytest.mark.usefixtures("as_if_large")
def test_ranks_are_stable_after_shuffle_output_loss(spark):
    df = spark.range(5000).repartition(8).withColumn("group", F.col("id") < 0)
    ranked_df = number_rows(df, ["group"], ["id"], {"rank": []})
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for _ in range(2):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert {row.id: row.rank for row in ranked_df.collect()} == {
            n: n + 1 for n in range(5000)
        }


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(3000).withColumn("group", (F.col("id") >= 100).cast("int"))
    totals_df = running_totals(df, ["group"], ["id"], F.col("id"), {"total": []})
    expected = [sum(range(0 if n < 100 else 100, n + 1)) for n in range(3000)]
    assert column(totals_df, "total", "id") == expected


def test_next_bar_is_strictly_after_as_of_date(spark):
    bars_df = make_df(
        spark,
        PRICE_BARS,
        [bar(2), bar(3, None, open=None), bar(30), bar(4, ticker="B")],
    )
    event_rows = [
        (n, "AAA", day(offset)) for n, offset in enumerate([0, 2, 2, 3, 29, 30])
    ]
    event_rows.append((9, "C", day(0)))
    events_df = make_df(
        spark, "list_id long, ticker string, as_of_date date", event_rows
    )
    joined_df = with_next_bar(events_df, bars_df)
    expected = [day(2), day(3), day(3), day(30), day(30), None, None]
    assert column(joined_df, "next_date", "list_id") == expected
    assert column(joined_df, "next_open", "list_id")[:3] == [10.0, None, None]
