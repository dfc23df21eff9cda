"""Test that shuffle volume stays close to the input size, regardless of the indicator count."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.operators.versions import thinned
from candlemill.plans.silver import run_backfill
from candlemill.sources.bar_store import BarStore
from candlemill.sources.datasets import FEATURES
from candlemill.streaming.bars import LatestIndicators, SilverRefresh
from candlemill.streaming.results import PickOutcomes
from tests.building import bar, column, day, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

TICKERS, DAYS = 100, 150


@pytest.fixture
def deliveries(spark):
    rng = random.Random(2)
    rows = [
        bar(n, 10 + rng.random(), f"T{t}") for t in range(TICKERS) for n in range(DAYS)
    ]
    return make_df(spark, schemas.PRICE_BARS, rows)


@pytest.fixture
def shuffled_per_bar(spark):
    """Return a callable that reports the test's shuffle write bytes so far, per input bar."""
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline_bytes = get_shuffle_bytes()
    return lambda: (get_shuffle_bytes() - baseline_bytes) / (TICKERS * DAYS)


def count_batch_scans(batch_df, job) -> float:
    """Apply a batch and return its scan count. As in a stream, every scan recomputes the batch."""
    rows_read = batch_df.sparkSession.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    job.apply(batch_df.mapInArrow(count_rows, batch_df.schema))
    return rows_read.value / batch_df.count()


def test_only_skewed_tickers_are_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr("candlemill.operators.versions.CROWDED_ROWS", 3)
    rows = [bar(n % 2, bar_id=n) for n in range(6)] + [
        bar(0, ticker=None, bar_id=9)
    ] * 2
    df = thinned(
        make_df(spark, schemas.PRICE_BARS, rows),
        "ticker",
        ["ticker", "date"],
        ["bar_id"],
    )
    assert column(df, "bar_id") == [4, 5, 9, 9]


def test_silver_refresh_does_not_shuffle_indicators(
    lake, tmp_path, deliveries, shuffled_per_bar
):
    job = SilverRefresh(lake, str(tmp_path))
    is_late = F.col("bar_id") % 50 == 0
    job.apply(deliveries.filter(~is_late))
    job.apply(deliveries.filter(is_late))
    assert 0 < shuffled_per_bar() < 200
    assert job.result().count() == TICKERS * (DAYS - 19)


def test_backfill_shuffles_bars_once_for_all_runs(
    spark, lake, tmp_path, deliveries, shuffled_per_bar
):
    common = {"sector": "Technology", "quote_type": "EQUITY", "dt": day(0)}
    profiles = [
        {"profile_id": t, "ticker": f"T{t}", **common} for t in range(1, TICKERS)
    ]
    run_dates = [day(DAYS + n) for n in range(5)]
    run_backfill(
        lake, deliveries, make_df(spark, schemas.TICKER_PROFILES, profiles), run_dates
    )
    assert 0 < shuffled_per_bar() < 80
    assert lake.read(FEATURES).count() == 5 * (TICKERS - 1) * (DAYS - 19)
    footers = map(
        pq.read_metadata, (tmp_path / "lake" / FEATURES.key).rglob("*.parquet")
    )
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_latest_indicators_shuffle_stored_bars_once(
    lake, tmp_path, deliveries, shuffled_per_bar
):
    job = LatestIndicators(lake, str(tmp_path))
    is_late = F.col("bar_id") % 10 == 0
    job.apply(deliveries.filter(~is_late))
    job.apply(deliveries.filter(is_late))
    assert 0 < shuffled_per_bar() < 100
    assert column(job.result(), "bars") == [DAYS] * TICKERS


def test_restated_ticker_does_not_shuffle_keys_of_other_tickers(
    spark, tmp_path, deliveries, shuffled_per_bar
):
    store = BarStore(spark, str(tmp_path))
    store.load(deliveries)
    baseline = shuffled_per_bar()
    restated_bars = [bar(n, 5.0, "T0", bar_id=DAYS + n) for n in range(DAYS)]
    store.load(make_df(spark, schemas.PRICE_BARS, restated_bars))
    assert 0 < shuffled_per_bar() - baseline < 2
    assert column(store.read().filter("ticker = 'T0'"), "close") == [5.0] * DAYS


@pytest.mark.parametrize(
    ("job", "limit"), [(LatestIndicators, 25), (SilverRefresh, 30)]
)
def test_sparse_ticker_does_not_shuffle_old_bars_of_other_tickers(
    spark, lake, tmp_path, deliveries, shuffled_per_bar, job, limit
):
    job = job(lake, str(tmp_path))
    job.apply(deliveries)
    baseline = shuffled_per_bar()
    sparse_bars = [bar(n, 10.0 + n % 4, "RARE") for n in range(0, DAYS + 1, 2)]
    next_day_bars = [bar(DAYS, ticker=f"T{t}") for t in range(TICKERS)]
    job.apply(make_df(spark, schemas.PRICE_BARS, sparse_bars + next_day_bars))
    assert 0 < shuffled_per_bar() - baseline < limit
    latest_df = job.result().filter(F.col("date") == day(DAYS)).dropna(subset="sma_50d")
    assert latest_df.count() == TICKERS + 1
    assert column(latest_df.filter("ticker = 'RARE'"), "sma_50d") == [11.0]


@pytest.mark.parametrize(("crowded_rows", "passes"), [(DAYS, 2), (2, 3)])
def test_silver_refresh_plans_load_without_rescanning_batch(
    lake, tmp_path, deliveries, monkeypatch, crowded_rows, passes
):
    monkeypatch.setattr("candlemill.operators.versions.CROWDED_ROWS", crowded_rows)
    job = SilverRefresh(lake, str(tmp_path))
    is_late = F.col("bar_id") % 50 == 0
    job.apply(deliveries.filter(~is_late))
    assert count_batch_scans(deliveries.filter(is_late), job) == passes
    assert job.result().count() == TICKERS * (DAYS - 19)


def test_latest_indicators_avoid_extra_scan_for_single_segment(
    lake, tmp_path, deliveries
):
    job = LatestIndicators(lake, str(tmp_path))
    is_late = F.col("bar_id") % 50 == 0
    assert [
        count_batch_scans(deliveries.filter(cond), job) for cond in (~is_late, is_late)
    ] == [2, 2]
    assert column(job.result(), "bars") == [DAYS] * TICKERS


def test_pick_outcomes_scan_batch_only_for_summary_and_bars(
    spark, lake, tmp_path, deliveries
):
    job = PickOutcomes(lake, str(tmp_path))
    is_late = F.col("bar_id") % 50 == 0

    def make_picks(day_offset: int):
        common = {"list_id": 1, "rank": 1, "dt": day(day_offset)}
        rows = [
            {"pick_id": day_offset * TICKERS + t, "ticker": f"T{t}", **common}
            for t in range(3)
        ]
        return make_df(spark, schemas.PICK_HISTORY, rows)

    job.apply(job.prepare(make_picks(49), deliveries.filter(~is_late)))
    assert (
        count_batch_scans(job.prepare(make_picks(70), deliveries.filter(is_late)), job)
        == 2
    )
    assert column(job.result(), "bar_date") == [day(50)] * 3 + [day(71)] * 3
