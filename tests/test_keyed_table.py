"""Keyed table upserts: the highest version wins, and only changed rows are written."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.sources.bar_store import BarStore
from candlemill.sources.files import HadoopFileSystem
from tests.building import bar, column, day, make_df


@pytest.fixture
def bars(spark):
    return lambda *rows: make_df(spark, schemas.PRICE_BARS, rows)


@pytest.fixture
def few_folders(monkeypatch):
    monkeypatch.setattr("candlemill.sources.keyed_table.FOLDERS_PER_SEGMENT", 2)


def count_rows_on_disk(directory: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def test_loads_are_order_independent_and_idempotent(spark, bars, tmp_path):
    store = BarStore(spark, str(tmp_path))
    newer_df = bars(bar(0, None, bar_id=5))
    older_df = bars(bar(0, bar_id=4), bar(40))
    for batch_df in (newer_df, older_df, older_df, bars()):
        store.load(batch_df)
    assert column(BarStore(spark, str(tmp_path)).read(), "close", "date") == [
        None,
        10.0,
    ]


def test_only_changed_rows_are_written_and_replay_writes_no_files(
    spark, bars, tmp_path
):
    store = BarStore(spark, str(tmp_path))
    history = [bar(offset, ticker=f"T{n}") for n in range(10) for offset in range(40)]
    store.load(bars(*history))
    updates_df = bars(*history[:5], bar(40, ticker="T1"), bar(3, 5.0, "T2", bar_id=99))
    store.load(updates_df)
    assert count_rows_on_disk(tmp_path) == 400 + 2
    files = set(tmp_path.rglob("*.parquet"))
    store.load(updates_df)
    store.replace(updates_df.select("ticker", "date"), updates_df)
    assert set(tmp_path.rglob("*.parquet")) == files
    assert column(store.read(), "close") == [5.0] + [10.0] * 400


def test_restated_history_writes_and_reads_one_bucket(spark, bars, tmp_path):
    store = BarStore(spark, str(tmp_path), buckets=4)
    store.load(
        bars(*(bar(offset, ticker=f"T{n}") for n in range(30) for offset in (0, 40)))
    )
    before = set(store.read().inputFiles())
    restated_df = bars(
        *(bar(offset, 5.0, "T7", bar_id=99 + offset) for offset in (0, 40))
    )
    store.load(restated_df)
    added = set(store.read().inputFiles()) - before
    pruned = set(store.read(restated_df).inputFiles())
    assert (len(before), len(added), len(pruned)) == (8, 2, 4) and added < pruned
    assert column(store.read(), "close") == [5.0] * 2 + [10.0] * 58
    with pytest.raises(ValueError, match="was written with the layout"):
        BarStore(spark, str(tmp_path), buckets=8).read()


def test_failed_load_leaves_table_unchanged(spark, bars, tmp_path, monkeypatch):
    store = BarStore(spark, str(tmp_path))
    store.load(bars(bar(0)))
    correction_df = bars(bar(0, 99.0, bar_id=9))
    with pytest.raises(Exception, match="lost"):
        store.load(
            correction_df.withColumn(
                "close", F.raise_error(F.lit("lost")).cast("double")
            )
        )
    with monkeypatch.context() as index_commit_patch, pytest.raises(AttributeError):
        index_commit_patch.delattr(HadoopFileSystem, "publish_text")
        store.load(correction_df)
    assert column(store.read(), "close") == [10.0]
    store.load(correction_df)
    assert column(store.read(), "close") == [99.0]
    assert len(store.unused_folders()) == 1


def test_replace_can_empty_a_segment(spark, bars, tmp_path):
    store = BarStore(spark, str(tmp_path))
    store.load(bars(bar(0), bar(40)))
    store.replace(bars(bar(0)).select("ticker", "date"), bars())
    assert column(store.read(), "date") == [day(40)]


@pytest.mark.usefixtures("few_folders")
def test_compaction_preserves_deletes_and_skips_large_base_files(spark, bars, tmp_path):
    store = BarStore(spark, str(tmp_path))
    rng = random.Random(1)
    store.load(bars(*(bar(0, rng.random(), f"T{n}") for n in range(5000))))
    base_files = set(store.read().inputFiles())
    store.replace(bars(bar(0, ticker="T0")).select("ticker", "date"), bars())
    for version in (1, 2):
        store.load(bars(bar(0, 100.0 + version, "T1", bar_id=version)))
    files = set(store.read().inputFiles())
    assert base_files < files and len(files - base_files) == 1
    assert store.read().select(F.count("*"), F.max("close")).first() == (4999, 102.0)


@pytest.mark.usefixtures("few_folders")
def test_retention_removes_only_superseded_files_from_current_run(
    spark, bars, tmp_path
):
    BarStore(spark, str(tmp_path)).load(bars(bar(0)))
    (prior_run_file,) = tmp_path.rglob("*.parquet")
    store = BarStore(spark, str(tmp_path), remove_superseded=True)
    for offset in range(1, 8):
        store.load(bars(bar(offset)))
        assert len(store.unused_folders()) <= 4
    assert (
        store.unused_folders() == [str(prior_run_file.parent)]
        and prior_run_file.exists()
    )
    assert column(store.read(), "date") == [day(offset) for offset in range(8)]


def test_revise_writes_only_changed_rows_and_detects_swapped_nulls(
    spark, bars, tmp_path
):
    store = BarStore(spark, str(tmp_path))

    def revise_and_count_written(*rows) -> int:
        count_before = count_rows_on_disk(tmp_path)
        store.revise(bars(*rows), F.col("close") > 0, near=bars(*rows))
        return count_rows_on_disk(tmp_path) - count_before

    first = bar(0, high=None, low=7.0), bar(1), bar(2), bar(3, None)
    second = bar(0, high=7.0, low=None), bar(1, None), bar(2), bar(3, -1.0)
    assert [revise_and_count_written(*rows) for rows in (first, second, second)] == [
        3,
        2,
        0,
    ]
    assert column(store.read(), "high", "date") == [7.0, 10.5]
    assert revise_and_count_written(bar(1)) == 1 and store.read().count() == 3


def test_read_uses_per_ticker_date_ranges_and_loses_no_rows_on_slot_collision(
    spark, bars, tmp_path, monkeypatch
):
    store = BarStore(spark, str(tmp_path))
    store.load(
        bars(*(bar(n, ticker=ticker) for ticker in ("A", "B", None) for n in range(40)))
    )
    store.load(bars(bar(2, 5.0, "A", bar_id=99), bar(35, 6.0, None, bar_id=-1)))
    lookup_df = bars(bar(1, ticker="A"), bar(3, ticker="A"), bar(35, ticker=None))
    expected = {
        ("A", day(1), 10.0),
        ("A", day(2), 5.0),
        ("A", day(3), 10.0),
        (None, day(35), 10.0),
    }

    def read_bars(keys_df=None) -> set:
        return set(store.bars(keys_df).select("ticker", "date", "close").collect())

    assert read_bars(lookup_df) == expected
    monkeypatch.setattr("candlemill.sources.keyed_table.SERIES_SLOTS", 1)
    assert expected < read_bars(lookup_df) < read_bars()
