"""Test that streaming jobs match batch results despite reordering, duplicates and restarts."""

import os
import random
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill import schemas
from candlemill.queries.features_sql import SILVER_FROM_DOWNLOADS
from candlemill.queries.picks_sql import TOPK_SECTOR_QUOTA
from candlemill.queries.quality_sql import HIGH_BELOW_LOW, NEGATIVE_VOLUME, NULL_PRICE
from candlemill.queries.shared_sql import BARS_CTE, build_indicators_cte
from candlemill.settings import Settings, StreamSettings
from candlemill.sources import datasets
from candlemill.streaming import STREAM_JOBS
from candlemill.streaming.bars import BarQualityMonitor, LatestIndicators, SilverRefresh
from candlemill.streaming.downloads import DownloadRuns
from candlemill.streaming.results import LivePicks, MetricsUpsert, PickOutcomes
from tests.building import bar, column, day, make_df, write_table
from tests.comparing import assert_same_rows, connect_duckdb

INDICATORS_SQL = f"WITH {BARS_CTE}, {build_indicators_cte('bars')} SELECT *, bar_count AS bars FROM indicators"

BUCKETED_SETTINGS = Settings(streams=StreamSettings(buckets=3))

BATCH_RESULTS = {
    "download_runs": SILVER_FROM_DOWNLOADS,
    "bronze_landing": "SELECT DISTINCT * FROM price_bars",
    "fault_monitor": f"""
        SELECT date, count(*) AS row_count, count_if({NEGATIVE_VOLUME}) AS negative_volume,
            count_if({NULL_PRICE}) AS null_price, count_if({HIGH_BELOW_LOW}) AS high_below_low,
            count_if(dt - date > 3) AS late_rows
        FROM price_bars GROUP BY date""",
    "silver_refresh": f"{INDICATORS_SQL} WHERE bar_count >= 60 AND usable",
    "latest_indicators": f"{INDICATORS_SQL} WHERE bar_no = bar_count",
    "metrics_upsert": """
        SELECT DISTINCT ON (list_id, as_of_date) * FROM metric_history
        ORDER BY dt DESC, metric_id DESC""",
    "live_picks": TOPK_SECTOR_QUOTA,
    "pick_outcomes": f"""
        WITH {BARS_CTE}
        SELECT DISTINCT ON (pick_id) pick_id, list_id, ticker, day AS as_of_date, date AS bar_date,
            high - open AS next_move, coalesce(high - open >= 1, false) AS hit
        FROM (SELECT *, coalesce(as_of_date, dt) AS day FROM pick_history) JOIN bars USING (ticker)
        WHERE rank <= 5 AND date - day BETWEEN 1 AND 7 ORDER BY date""",
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_matches_batch_result_after_out_of_order_input_and_crash(
    lake, awkward_tables, tmp_path, with_siblings, name
):
    with_siblings(partial(_assert_batch_result, lake, awkward_tables, tmp_path))


def _assert_batch_result(lake, awkward_tables, inboxes, name: str) -> None:
    job_cls = STREAM_JOBS[name]
    input_dir = inboxes / name
    rows_by_table = {}
    for table in job_cls.feeds:
        rows_by_table[table] = pq.read_table(
            f"{awkward_tables}/{table}.parquet"
        ).to_pylist()
        random.Random(6).shuffle(rows_by_table[table])

    def write_input_part(part: int) -> None:
        for table, rows in rows_by_table.items():
            write_table(
                input_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
            )

    class CrashBeforeCommitJob(job_cls):
        batches = 0

        def apply(self, batch_df):
            super().apply(batch_df)
            self.batches += 1
            if self.batches == 2:
                raise RuntimeError("crashed")

    write_input_part(0)
    shutil.copy(f"{awkward_tables}/ticker_profiles.parquet", input_dir)
    write_input_part(1)
    with pytest.raises(StreamingQueryException, match="crashed"):
        CrashBeforeCommitJob(lake, str(input_dir), BUCKETED_SETTINGS).catch_up(
            files_per_batch=1
        )
    write_input_part(2)
    job_cls(lake, str(input_dir), BUCKETED_SETTINGS).catch_up(files_per_batch=1)

    result_df = job_cls(lake, str(input_dir), BUCKETED_SETTINGS).result()
    expected_sql = f"SELECT {', '.join(result_df.columns)} FROM ({BATCH_RESULTS[name]})"
    assert_same_rows(result_df, connect_duckdb(awkward_tables).sql(expected_sql))
    job_cls(lake, str(input_dir), BUCKETED_SETTINGS).catch_up()
    files = job_cls(lake, str(input_dir), BUCKETED_SETTINGS).result().inputFiles()
    assert set(files) == set(
        result_df.inputFiles()
    ), "a start without new input writes nothing"


def test_running_job_processes_new_files(lake, tmp_path):
    def write_metric(metric_id: int) -> None:
        row = {
            "metric_id": metric_id,
            "list_id": 1,
            "as_of_date": day(0),
            "dt": day(metric_id),
        }
        write_table(tmp_path / "draft.parquet", "metric_history", [row])
        (tmp_path / "draft.parquet").rename(source_dir / f"{metric_id}.parquet")

    source_dir = tmp_path / "metric_history.parquet"
    source_dir.mkdir()
    job = MetricsUpsert(lake, str(tmp_path))
    query = job.start(every="100 milliseconds")
    try:
        for metric_id in (1, 2):
            write_metric(metric_id)
            while column(job.result(), "metric_id") != [metric_id]:
                assert not query.awaitTermination(0.2)
    finally:
        query.stop()


def test_processes_file_with_old_modification_time(lake, tmp_path):
    job = BarQualityMonitor(lake, str(tmp_path))
    source_dir = tmp_path / "price_bars.parquet"
    write_table(source_dir / "prompt.parquet", "price_bars", [bar(0)])
    job.catch_up()
    write_table(source_dir / "late.parquet", "price_bars", [bar(0)])
    os.utime(source_dir / "late.parquet", (1e9, 1e9))
    job.catch_up()
    assert column(job.result(), "row_count") == [2]
    assert lake.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_bars_insert_update_and_delete_feature_rows(spark, lake, tmp_path):
    job = SilverRefresh(lake, str(tmp_path))

    def apply_bars(*bars):
        job.apply(make_df(spark, schemas.PRICE_BARS, bars))
        return {row.date: row.target for row in job.result().collect()}

    assert apply_bars(*(bar(n, 10.0 + n % 2) for n in range(59))) == {}
    assert len(apply_bars(bar(59))) == 41
    assert apply_bars(bar(31, 11.0, bar_id=100, high=20.0))[day(30)] == 1
    assert sorted(apply_bars(bar(45, None, bar_id=101))) == [
        day(n) for n in range(19, 45)
    ]


@pytest.mark.parametrize(
    ("job", "revised_rows"), [(SilverRefresh, 2), (LatestIndicators, 1)]
)
def test_daily_batch_reads_only_recent_months_and_writes_only_affected_rows(
    spark, lake, tmp_path, job, revised_rows
):
    job, job_dir = job(lake, str(tmp_path)), tmp_path / "lake" / "streams" / job.name
    job.apply(
        make_df(spark, schemas.PRICE_BARS, [bar(n, 10.0 + n % 2) for n in range(200)])
    )
    # Corrupt the January to April partitions so the batch fails if it reads them.
    old_files = list(job_dir.rglob("segment=20240[1-4]/*.parquet"))
    for path in old_files:
        path.write_bytes(b"destroyed")
    before = set(job_dir.rglob("*.parquet"))
    job.apply(make_df(spark, schemas.PRICE_BARS, [bar(200)]))
    counts = [
        pq.read_metadata(path).num_rows
        for path in set(job_dir.rglob("*.parquet")) - before
    ]
    assert (
        old_files and sum(counts) == 2 + revised_rows
    ), "the bar, its day, and the result"


def test_ignores_stale_duplicate_and_null_ticker_bars_at_month_boundaries(
    spark, lake, tmp_path
):
    job = SilverRefresh(lake, str(tmp_path))
    tickers = ("AAA", "", None)
    days = (0, 15, 30, 31, 59)
    current_bars = [
        bar(n, ticker=ticker, bar_id=100 + n) for ticker in tickers for n in days
    ]
    stale_bars = [bar(n, 1.0, ticker) for ticker in tickers for n in days]
    new_bars = [bar(30, 5.0, None, bar_id=200), bar(60)]
    for batch in (current_bars * 2, [], stale_bars + new_bars * 2):
        job.apply(make_df(spark, schemas.PRICE_BARS, batch))
    assert column(job.store.read(), "close") == [5.0] + [10.0] * 15
    assert job.result().isEmpty()


def test_empty_and_replayed_batches_do_not_change_latest_indicators(
    spark, lake, tmp_path
):
    job = LatestIndicators(lake, str(tmp_path))
    bars = [bar(0), bar(1, None), bar(0, ticker=""), bar(0, ticker=None)] * 2
    job.apply(make_df(spark, schemas.PRICE_BARS, bars))
    files = set(tmp_path.rglob("*.parquet"))
    for batch in ([], bars):
        job.apply(make_df(spark, schemas.PRICE_BARS, batch))
    assert set(tmp_path.rglob("*.parquet")) == files
    latest_df = job.result().select("ticker", "bars", "close").orderBy("ticker")
    assert latest_df.collect() == [("", 1, 10.0), ("AAA", 2, None)]


def test_counts_bars_stored_before_first_batch(spark, lake, tmp_path):
    job = LatestIndicators(lake, str(tmp_path))
    job.store.load(make_df(spark, schemas.PRICE_BARS, map(bar, range(40))))
    job.apply(make_df(spark, schemas.PRICE_BARS, [bar(40)]))
    assert job.result().select("bars", "sma_20d").collect() == [(41, 10.0)]


def test_late_response_with_short_history_clears_downstream_layers(
    spark, lake, tmp_path
):
    write_table(tmp_path / "ticker_profiles.parquet", "ticker_profiles", [])
    job = DownloadRuns(lake, str(tmp_path))
    layers = (
        datasets.PRICES,
        datasets.FEATURES,
        datasets.PICKS,
        datasets.PICKS.csv_copy,
    )

    def apply_response(response_id: int, days: int) -> list[int]:
        cells = [[10.0, 10.5 + n % 3, 9.0, 10.0 + n % 2, 100.0] for n in range(days)]
        response = {
            "response_id": response_id,
            "requested": ["AAA"],
            "col_heads": [{"field": field} for field in schemas.OHLCV],
            "day_rows": [
                {"stamp": str(day(n)), "cells": row} for n, row in enumerate(cells)
            ],
            "dt": day(90),
        }
        job.apply(make_df(spark, schemas.QUOTE_RESPONSES, [response]))
        return [lake.read(dataset).count() for dataset in layers]

    assert apply_response(3, days=80) == [80, 61, 1, 1]
    assert apply_response(2, days=30) == [30, 0, 0, 0]
    assert apply_response(1, days=0) == [0, 0, 0, 0]


def test_retracted_score_restores_displaced_ticker(spark, lake, tmp_path):
    job = LivePicks(lake, str(tmp_path))

    def apply_scores(run: int, **scores):
        common = {"score_id": run, "list_id": 1, "as_of_date": day(0), "dt": day(run)}
        rows = [
            {**common, "ticker": t, "predicted_probability": p}
            for t, p in scores.items()
        ]
        job.apply(make_df(spark, schemas.SCORE_HISTORY, rows))
        return "".join(column(job.result(), "ticker", "rank"))

    assert apply_scores(2, A=0.9, B=0.8, C=0.7, D=0.6, E=0.5, F=0.4) == "ABCDE"
    assert apply_scores(3, B=None) == "ACDEF"
    assert apply_scores(1, B=1.0) == "ACDEF"
    assert apply_scores(4, **dict.fromkeys("ACDEF")) == ""


def test_earlier_or_corrected_bar_updates_outcome(spark, lake, tmp_path):
    job = PickOutcomes(lake, str(tmp_path))

    def apply_batch(picks=(), bars=()):
        dfs = make_df(spark, schemas.PICK_HISTORY, picks), make_df(
            spark, schemas.PRICE_BARS, bars
        )
        job.apply(job.prepare(*dfs))
        return job.result().select("bar_date", "hit").collect()

    pick = {"pick_id": 1, "list_id": 1, "ticker": "AAA", "rank": 1, "dt": day(28)}
    assert apply_batch(picks=[pick], bars=[bar(28), bar(36)]) == []
    assert apply_batch(bars=[bar(35)]) == [(day(35), False)]
    assert apply_batch(bars=[bar(29, high=12.0)]) == [(day(29), True)]
    assert apply_batch(bars=[bar(29, bar_id=99, high=None)]) == [(day(29), False)]


def test_outcomes_handle_duplicates_nulls_and_stale_bars_across_month_boundary(
    spark, lake, tmp_path
):
    job = PickOutcomes(lake, str(tmp_path))
    pick = {"pick_id": 1, "ticker": "AAA", "rank": 1, "dt": day(29)}
    null_key_picks = [{**pick, "pick_id": 2, "ticker": None}, {**pick, "pick_id": None}]
    null_key_bars = [bar(30, ticker=None), bar(30, bar_id=None)]
    batches = (
        (
            [pick, pick, *null_key_picks],
            [bar(30, bar_id=99, high=12.0)] * 2 + null_key_bars,
        ),
        ([], []),
        # The stale 31 January bar falls between a bar in a stored month and one in a new month.
        ([pick], [bar(29), bar(30), bar(31)]),
    )
    for picks, bars in batches:
        dfs = make_df(spark, schemas.PICK_HISTORY, picks), make_df(
            spark, schemas.PRICE_BARS, bars
        )
        job.apply(job.prepare(*dfs))
        assert job.result().collect() == [(1, None, "AAA", day(29), day(30), 2.0, True)]
