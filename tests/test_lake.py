"""Tests for lake storage, CSV exports, the catalog, and importing external lakes."""

import random
import uuid
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill import Lake, schemas
from candlemill.plans.importing import import_lake
from candlemill.plans.publishing import (
    export_csv,
    read_exported_records,
    register_tables,
)
from candlemill.reports.coverage import partition_inventory, count_redeliveries
from candlemill.sources import datasets, published
from candlemill.sources.datasets import DELIVERIES, PICK_HISTORY
from candlemill.sources.lake import MissingPartitionError
from tests.building import INF, NAN, bar, column, day, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def bars(spark):
    return lambda *rows: make_df(spark, schemas.PRICE_BARS, rows)


def list_files(directory: str) -> set[Path]:
    return {
        path
        for path in Path(directory.removeprefix("file:")).rglob("*")
        if path.is_file()
    }


def with_write_failure(df):
    """Return a copy of the DataFrame that triggers a task failure when written."""
    return df.repartition(2).withColumn(
        "close", F.raise_error(F.lit("lost")).cast("double")
    )


def test_rerun_overwrites_only_its_own_partition(lake, bars):
    assert lake.write(DELIVERIES, bars(bar(0), bar(1), bar(1))) == [day(1), day(2)]
    files_before = list_files(lake.path(DELIVERIES, day(1)))
    assert lake.write(DELIVERIES, bars(bar(1, 99.0))) == [day(2)]
    assert list_files(lake.path(DELIVERIES, day(1))) == files_before
    assert column(lake.read(DELIVERIES), "close", "dt") == [10.0, 99.0]
    assert lake.path(DELIVERIES, day(1)).endswith(
        "/lake/bronze/deliveries/dt=2024-01-02"
    )


def test_write_rejects_missing_schema_column(lake, bars):
    with pytest.raises(ValueError, match="close"):
        lake.write(DELIVERIES, bars(bar(0)).drop("close"))


def test_read_scans_only_requested_partition(lake, bars):
    lake.write(DELIVERIES, bars(*map(bar, range(12))), regroup=True)
    results = {
        3: lake.read_partition(DELIVERIES, day(3)),
        12: lake.read_latest(DELIVERIES),
    }
    for offset, df in results.items():
        assert column(df, "dt") == [day(offset)]
        assert all(f"dt={day(offset)}" in path for path in df.inputFiles())


def test_inventory_reports_counts_per_partition(lake, bars):
    late_bars = [
        bar(0, dt=day(5)),
        bar(2, dt=day(5)),
        bar(2, ticker="BBB", bar_id=7, dt=day(5)),
    ]
    lake.write(DELIVERIES, bars(bar(0), bar(0), *late_bars))
    stored_df = lake.read(DELIVERIES)
    columns = (
        "partition_no",
        "row_count",
        "tickers",
        "dates",
        "last_date",
        "is_latest",
    )
    inventory = sorted(partition_inventory(stored_df).select(*columns).collect())
    assert inventory == [(1, 2, 1, 1, day(0), False), (2, 3, 2, 2, day(2), True)]
    assert sorted(count_redeliveries(stored_df).collect()) == [
        (day(1), 2, 1, 0),
        (day(5), 3, 3, 7),
    ]


def test_missing_partitions_are_reported(lake, bars, caplog):
    with pytest.raises(MissingPartitionError):
        lake.read_latest(DELIVERIES)
    assert lake.read(DELIVERIES).schema == DELIVERIES.schema
    lake.write(DELIVERIES, bars(bar(0)))
    result_df = published.read_requested_partitions(
        lake, DELIVERIES, {"gone": day(9), "newest": None}
    )
    assert column(result_df, "request") == ["newest"]
    assert "no partition for 2024-01-10" in caplog.text


def test_uncommitted_and_empty_partitions_are_skipped(lake, bars, tmp_path):
    lake.write(DELIVERIES, bars(bar(0), bar(1)))
    dataset_dir = tmp_path / "lake" / DELIVERIES.key
    (dataset_dir / f"dt={day(2)}" / "_SUCCESS").unlink()
    (dataset_dir / f"dt={day(3)}").mkdir()
    assert (
        lake.partitions(DELIVERIES) == column(lake.read(DELIVERIES), "dt") == [day(1)]
    )


def test_failed_rerun_preserves_existing_partition(lake, bars):
    lake.write(DELIVERIES, bars(bar(0)))
    with pytest.raises(Exception, match="lost"):
        lake.write(DELIVERIES, with_write_failure(bars(bar(0, 99.0))))
    assert column(lake.read(DELIVERIES), "close") == [10.0]


def test_empty_input_clears_partition_only_on_explicit_replace(lake, bars):
    lake.write(DELIVERIES, bars(bar(0), bar(1)))
    assert lake.write(DELIVERIES, bars()) == []
    assert lake.read(DELIVERIES).count() == 2
    files_before = list_files(lake.root)
    lake.replace(DELIVERIES, bars(), [day(2), day(3)])
    assert column(lake.read(DELIVERIES), "dt") == [day(1)]
    assert lake.folder_dates(DELIVERIES) == {day(1), day(2)}
    assert files_before < list_files(lake.root), "withdrawing removes no file"
    lake.replace(DELIVERIES, bars(bar(1, 99.0)), [day(2)])
    assert column(lake.read(DELIVERIES), "close") == [10.0, 99.0]


def test_retry_completes_partial_append(lake, bars, tmp_path):
    lake.append_unseen(DELIVERIES, bars(bar(0)), "bar_id")
    (tmp_path / "lake" / DELIVERIES.key / f"dt={day(1)}" / "_SUCCESS").unlink()
    lake.append_unseen(DELIVERIES, bars(bar(0), bar(1), bar(1)), "bar_id")
    assert column(lake.read(DELIVERIES), "bar_id") == [0, 1]


def test_csv_round_trip_preserves_special_characters_and_numbers(spark, lake):
    rng = random.Random(2)
    tokens = [*"a,\"'\\\n\r\t #é株😀;\x00﻿", "\r\n", '""', "null", "\\N"]
    texts = [
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(600)
    ] + tokens
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -INF, INF, None]
    rows = [
        {"pick_id": 2**62 + n, "name": text, "top_features": text, "dt": day(n % 2)}
        | {"last_close": rng.choice(numbers), "as_of_date": rng.choice([day(n), None])}
        for n, text in enumerate(texts)
    ]
    picks_df = make_df(spark, schemas.PICK_HISTORY, rows)
    for _ in range(2):
        export_csv(lake, {PICK_HISTORY: picks_df})
    assert_same_rows(lake.read(PICK_HISTORY.csv_copy), picks_df, tolerance=0)


def test_csv_export_is_readable_by_pandas(spark, lake, tmp_path):
    row = {
        "name": 'A, "B"',
        "sector": "",
        "last_close": NAN,
        "as_of_date": day(0),
        "dt": day(1),
    }
    export_csv(lake, {PICK_HISTORY: make_df(spark, schemas.PICK_HISTORY, [row])})
    (path,) = (tmp_path / "lake").rglob("*.csv")
    assert path.parent == tmp_path / "lake/gold_csv/predictions/dt=2024-01-02"
    exported = pd.read_csv(path, dtype=str, keep_default_na=False)
    assert list(exported.columns) == schemas.PICK_HISTORY.names[:-1]
    assert list(exported.loc[0, list(row)[:-1]]) == ['A, "B"', "", "", "2024-01-01"]


@pytest.mark.usefixtures("as_if_large")
def test_picks_export_is_a_single_sorted_deterministic_file(spark, lake, tmp_path):
    keys = [(list_id, rank) for list_id in range(20) for rank in (1, 2, 10)]
    rows = [
        {"list_id": n, "rank": rank, "name": "two\nlines", "dt": day(1)}
        for n, rank in keys
    ]
    contents = []
    for input_rows in (rows, random.Random(1).sample(rows, len(rows))):
        export_csv(
            lake, {PICK_HISTORY: make_df(spark, schemas.PICK_HISTORY, input_rows)}
        )
        (path,) = (tmp_path / "lake").rglob("*.csv")
        contents.append(path.read_bytes())
    assert contents[0] == contents[1]
    records_df = read_exported_records(lake, PICK_HISTORY).select(
        "path", "record_no", "list_id", "rank"
    )
    expected = "gold_csv/predictions/dt=2024-01-02/data.csv"
    assert sorted(records_df.collect()) == [
        (expected, n, *key) for n, key in enumerate(keys, 1)
    ]


@pytest.mark.parametrize("dataset", [datasets.ALL_PREDICTIONS, datasets.PICKS])
def test_scores_load_from_either_dataset_with_old_or_new_schema(spark, lake, dataset):
    dataset = dataset.with_schema(schemas.SCORE_HISTORY)
    score = {"score_id": 1, "list_id": 1, "ticker": "AAA", "as_of_date": day(4)}
    old_df = make_df(spark, dataset.schema, [{**score, "dt": day(1)}]).drop(
        "as_of_date"
    )
    new_df = make_df(spark, dataset.schema, [{**score, "dt": day(5)}])
    lake.write(dataset.with_schema(old_df.schema), old_df)
    lake.write(dataset, new_df)
    new_df.write.csv(lake.path(dataset, day(5)), mode="append")
    loaded_df = published.load_current_scores(lake).select("as_of_date", "backfilled")
    assert dict(loaded_df.collect()) == {day(1): True, day(4): False}


def test_new_partitions_are_queryable_after_discovery(spark, lake, bars, tmp_path):
    database = f"lake_{uuid.uuid4().hex}"
    lake.write(DELIVERIES, bars(bar(0)))
    catalog = register_tables(lake, database, [DELIVERIES])
    lake.write(DELIVERIES, bars(bar(1), bar(2)))
    (tmp_path / "lake" / DELIVERIES.key / f"dt={day(3)}" / "_SUCCESS").unlink()
    query = f"SELECT dt FROM {database}.bronze_deliveries"
    assert column(spark.sql(query), "dt") == ["2024-01-02"]
    catalog.discover_partitions(DELIVERIES)
    assert column(spark.sql(query), "dt") == ["2024-01-02", "2024-01-03"]
    new_catalog = register_tables(lake, database, [DELIVERIES])
    assert column(new_catalog.row_counts([DELIVERIES]), "row_count") == [1, 1]
    lake.replace(DELIVERIES, bars(), [day(1)])
    files_before = list_files(lake.root)
    new_catalog.discover_partitions(DELIVERIES)
    assert column(spark.sql(query), "dt") == ["2024-01-03"]
    assert list_files(lake.root) == files_before


def test_externally_written_partitions_are_reported_kept_and_adopted(
    spark, lake, bars, caplog
):
    def get_run_dates() -> list[str]:
        return column(spark.table(table_name), "dt")

    lake.write(DELIVERIES, bars(bar(0), bar(1)))
    Path(lake.path(DELIVERIES, day(2)).removeprefix("file:"), "_SUCCESS").unlink()
    catalog = register_tables(lake, f"lake_{uuid.uuid4().hex}", [DELIVERIES])
    table_name = catalog.qualified_name(DELIVERIES)
    bars(bar(2)).write.parquet(lake.path(DELIVERIES), "append", partitionBy="dt")
    catalog.discover_partitions(DELIVERIES)
    assert (
        get_run_dates() == ["2024-01-02"] and "dt=2024-01-04 is skipped" in caplog.text
    )

    spark.sql(f"MSCK REPAIR TABLE {table_name}")
    catalog.discover_partitions(DELIVERIES)
    assert (
        get_run_dates() == ["2024-01-02", "2024-01-04"]
        and "leaves out 2024-01-03" in caplog.text
    )

    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    bars(bar(3)).write.save(
        lake.path(DELIVERIES), "parquet", "append", "dt", **no_marker_options
    )
    catalog.register(DELIVERIES, adopt=True)
    assert get_run_dates() == ["2024-01-02", "2024-01-04"]
    assert lake.partitions(DELIVERIES) == [day(1), day(3)]


def test_managed_table_is_never_replaced(spark, lake, bars):
    database = f"lake_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    bars(bar(0)).write.saveAsTable(f"{database}.bronze_deliveries")
    with pytest.raises(ValueError, match="not an external table"):
        register_tables(lake, database, [DELIVERIES])
    assert spark.table(f"{database}.bronze_deliveries").count() == 1


def test_imports_lake_written_by_pandas(spark, lake, tmp_path):
    for run_date, volume in [(day(1), 7), (day(2), 7.5)]:
        partition_dir = tmp_path / "other" / datasets.PRICES.key / f"dt={run_date}"
        partition_dir.mkdir(parents=True)
        row = {"Ticker": "AAA", "date": "2024-01-01", "volume": volume, "note": "x"}
        pdf = pd.DataFrame([row])
        pdf.to_parquet(partition_dir / "rows.parquet")
        pdf.to_csv(partition_dir / "rows.csv")
    source = Lake(spark, str(tmp_path / "other"))
    report = import_lake(lake, source)
    assert report.imported[datasets.PRICES] == [day(1), day(2)]
    assert report.imported[datasets.FEATURES] == []
    assert [Path(path).name for path in report.skipped] == ["rows.csv"] * 2
    assert column(spark.read.parquet(lake.path(datasets.PRICES)), "note") == ["x", "x"]
    imported_df = lake.read(datasets.PRICES).select("ticker", "date", "volume", "close")
    assert sorted(imported_df.collect()) == [
        ("AAA", day(0), 7.0, None),
        ("AAA", day(0), 7.5, None),
    ]


def test_import_syncs_source_changes_and_reports_skipped_paths(spark, lake, tmp_path):
    def write_source(path: str, *tickers: str) -> None:
        (tmp_path / "other" / path).parent.mkdir(parents=True, exist_ok=True)
        pd.DataFrame({"ticker": tickers}).to_parquet(tmp_path / "other" / path)

    def read_tickers(dataset) -> str:
        return "".join(column(lake.read(dataset), "ticker"))

    first_dir, second_dir = (f"gold/predictions/dt={day(n)}" for n in (1, 2))
    unknown_paths = [
        f"{first_dir}/backup.parquet",
        "gold/predictions/dt=2024-13-01",
        "platinum",
    ]
    write_source(f"{first_dir}/data.parquet", "A", "A")
    write_source(f"{first_dir}/all_predictions.parquet", "A", "B")
    for rel_path in unknown_paths:
        write_source(
            rel_path if rel_path.endswith(".parquet") else f"{rel_path}/data.parquet",
            "X",
        )
    source = Lake(spark, str(tmp_path / "other"))
    assert import_lake(lake, source).skipped == [
        f"{source.root}/{rel_path}" for rel_path in unknown_paths
    ]
    assert (read_tickers(datasets.PICKS), read_tickers(datasets.ALL_PREDICTIONS)) == (
        "AA",
        "AB",
    )

    write_source(f"{first_dir}/data.parquet", "R")
    write_source(f"{second_dir}/data.parquet", "C")
    files_before = list_files(source.root)
    assert import_lake(lake, source).imported[datasets.PICKS] == [day(2)]
    assert read_tickers(datasets.PICKS) == "AAC"
    import_lake(lake, source, refresh=True)
    assert (
        read_tickers(datasets.PICKS) == "CR" and list_files(source.root) == files_before
    )
    with pytest.raises(FileNotFoundError):
        import_lake(lake, Lake(spark, str(tmp_path / "nowhere")))


def test_import_treats_part_file_directory_as_single_file(spark, lake, tmp_path):
    prices_dir, picks_dir = (
        f"{dataset.key}/dt={day(1)}" for dataset in (datasets.PRICES, datasets.PICKS)
    )
    files = {
        f"{prices_dir}/data.parquet/part-0.parquet": "ABC",
        f"{prices_dir}/data.parquet/part-1.parquet": "DE",
        f"{prices_dir}/data.parquet/part-1.old": "X",
        f"{datasets.PRICES.key}/dt={day(2)}/data.parquet": "FG",
        f"{picks_dir}/all_predictions.parquet/part-0.parquet": "A",
        f"{picks_dir}/all_predictions.parquet/part-1.parquet": "B",
    }
    for path, tickers in files.items():
        (tmp_path / "other" / path).parent.mkdir(parents=True, exist_ok=True)
        pd.DataFrame({"ticker": list(tickers)}).to_parquet(tmp_path / "other" / path)
    report = import_lake(lake, Lake(spark, str(tmp_path / "other")))
    assert [Path(path).name for path in report.skipped] == ["part-1.old"]
    assert column(lake.read(datasets.PRICES), "row_no", "ticker") == [
        0,
        1,
        2,
        3,
        4,
        0,
        1,
    ]
    assert (
        column(lake.read(datasets.PRICES), "dt", "ticker")
        == [day(1)] * 5 + [day(2)] * 2
    )
    assert column(lake.read(datasets.ALL_PREDICTIONS, [day(1)]), "ticker") == ["A", "B"]
