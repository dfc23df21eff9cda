"""CLI tests for the batch jobs, covering outputs, logging and rerun behaviour."""

import logging
import shutil
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill import Lake
from candlemill.cli import main
from candlemill.model.scoring import apply_model
from candlemill.plans.bronze import run_bronze
from candlemill.plans.daily import RUN_DATASETS, count_dataset_rows, summarize_run
from candlemill.plans.gold import load_model
from candlemill.plans.publishing import GOLD_DATASETS
from candlemill.plans.reporting import build_lake_reports
from candlemill.plans.running import EmptyRun
from candlemill.plans.tickers import run_enrichment
from candlemill.queries import features_sql, ingest_sql, universe_sql
from candlemill.queries.features import silver_backfill, silver_features_job
from candlemill.queries.publishing import daily_run
from candlemill.queries.universe import universe_bars
from candlemill.schemas import TICKER_PROFILES
from candlemill.sources import datasets
from candlemill.sources.tables import read_table
from tests import brute_force
from tests.awkward import LAST_RUN
from tests.building import bar, column, make_df, write_table
from tests.comparing import as_pandas, assert_same_rows, connect_duckdb

DAY_BEFORE = LAST_RUN - timedelta(days=1)


def run(lake: Lake, job: str, *flags: str, **options) -> int:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([job, "--lake", lake.root, *flags, *option_args], lake.spark)


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_files(path: str) -> set[Path]:
    return {entry for entry in local(path).rglob("*") if entry.is_file()}


@pytest.fixture(scope="module")
def finished(spark, awkward_tables, tmp_path_factory) -> Lake:
    """Return a lake populated by one daily run. Tests that modify it must use ``copy`` instead."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("finished")))
    assert run(lake, "daily", tables=awkward_tables, run_date=LAST_RUN) == 0
    return lake


@pytest.fixture
def copy(finished, lake) -> Lake:
    shutil.copytree(local(finished.root), local(lake.root))
    return lake


@pytest.fixture
def without_profiles(awkward_tables, tmp_path) -> str:
    tables_dir = shutil.copytree(awkward_tables, tmp_path / "tables")
    write_table(tables_dir / "ticker_profiles.parquet", "ticker_profiles", [])
    return str(tables_dir)


@pytest.fixture(scope="module")
def over_bronze(finished, awkward_tables):
    """Return a DuckDB connection whose ``price_bars`` view reads the run's bronze bars."""
    connection = connect_duckdb(awkward_tables)
    bronze_glob = f"{local(finished.path(datasets.PRICES))}/*/*.parquet"
    bars_sql = f"SELECT row_no AS bar_id, * FROM '{bronze_glob}'"
    connection.execute(f"CREATE OR REPLACE VIEW price_bars AS {bars_sql}")
    return connection


def test_each_layer_matches_reference_built_from_upstream(
    finished, awkward_tables, over_bronze
):
    bronze_sql = f"FROM ({ingest_sql.BRONZE_INGEST_JOB}) WHERE dt = '{LAST_RUN}'"
    bronze = connect_duckdb(awkward_tables).sql(bronze_sql)
    assert_same_rows(
        finished.read(datasets.PRICES).select(list(bronze.columns)), bronze
    )
    universe = over_bronze.sql(universe_sql.TICKER_ENRICH_JOB)
    assert_same_rows(finished.read(datasets.TICKERS), universe)
    silver = as_pandas(over_bronze.sql(features_sql.SILVER_FEATURES_JOB))
    assert_same_rows(finished.read(datasets.FEATURES), silver)
    assert_same_rows(
        finished.read(datasets.MODEL_METRICS).drop("dt"), brute_force.backtest(silver)
    )


def test_run_summary_matches_reference(finished):
    prices, tickers, silver = (
        as_pandas(finished.read(dataset)) for dataset in RUN_DATASETS[:3]
    )
    latest_date = silver["date"].max()
    scored = brute_force.score_day(
        silver, brute_force.fit_before(silver, latest_date), latest_date
    )
    picks = scored[scored["is_pick"]].sort_values(
        "predicted_probability", ascending=False
    )
    metrics = brute_force.backtest(silver)
    assert summarize_run(finished, LAST_RUN).first().asDict() == {
        "dt": LAST_RUN,
        "price_rows": len(prices),
        "price_tickers": prices["ticker"].nunique(),
        "universe_tickers": len(tickers),
        "feature_rows": len(silver),
        "feature_tickers": silver["ticker"].nunique(),
        "as_of_date": latest_date,
        "tickers_scored": len(scored),
        "backtest_days": len(metrics),
        "avg_precision": pytest.approx(metrics["precision_at_5"].mean()),
        "avg_hit_rate": pytest.approx(metrics["hit_rate"].mean()),
        "picks": list(picks["ticker"]),
    }


def test_dataset_row_counts(finished):
    expected = [(d.key, LAST_RUN, finished.read(d).count()) for d in RUN_DATASETS]
    assert sorted(count_dataset_rows(finished).collect()) == sorted(expected)


def test_universe_is_rebuilt_only_when_empty_or_forced(spark, lake):
    priced_tickers = make_df(
        spark, "dt date, ticker string", [(LAST_RUN, "AAA"), (LAST_RUN, "BBB")]
    )

    def build_universe(*tickers: str, **options) -> list[str]:
        base_profile = {"profile_id": 1, "sector": "Technology", "quote_type": "EQUITY"}
        profiles = make_df(
            spark, TICKER_PROFILES, [{**base_profile, "ticker": t} for t in tickers]
        )
        return column(
            run_enrichment(lake, priced_tickers, profiles, [LAST_RUN], **options),
            "ticker",
        )

    assert build_universe("UNPRICED") == []
    assert build_universe("AAA") == ["AAA"]
    assert build_universe("AAA", "BBB") == ["AAA"]
    assert build_universe(rebuild=True) == []
    assert build_universe("BBB") == ["BBB"]


def test_enrichment_writes_counts_for_every_sector_and_funnel_step(spark, lake, caplog):
    caplog.set_level(logging.INFO, "candlemill")
    base_profile = {
        "profile_id": 1,
        "industry": "Interactive Media & Services",
        "quote_type": "EQUITY",
    }
    rows = [
        {**base_profile, "ticker": f"T{n}", "sector": f"S{n % 40}"} for n in range(41)
    ]
    profiles = make_df(spark, TICKER_PROFILES, rows).withColumn("dt", F.lit(LAST_RUN))
    run_enrichment(lake, profiles, profiles, [LAST_RUN])
    assert column(lake.read(datasets.SECTOR_COUNTS), "tickers") == [1] * 39 + [2]
    assert column(lake.read(datasets.UNIVERSE_FUNNEL), "remaining") == [41] * 5
    assert f"all 40 are in {lake.path(datasets.SECTOR_COUNTS)}" in caplog.text


def test_failed_download_reports_all_undelivered_tickers(spark, lake, tmp_path, caplog):
    tickers = [f"T{n:02d}" for n in range(40)]
    response = {
        "response_id": 1,
        "requested": tickers,
        "error_text": "timeout",
        "dt": LAST_RUN,
    }
    for name, rows in {"quote_responses": [response], "ticker_profiles": []}.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    inputs = (
        read_table(spark, str(tmp_path), n)
        for n in ("quote_responses", "ticker_profiles")
    )
    with pytest.raises(EmptyRun) as exc_info:
        run_bronze(lake, *inputs, [LAST_RUN])
    assert column(exc_info.value.undelivered, "ticker") == tickers
    assert "40 undelivered tickers" in caplog.text
    assert (
        run(
            lake,
            "daily",
            tables=tmp_path,
            run_date=LAST_RUN,
            failures=tmp_path / "failed",
        )
        == 1
    )
    assert column(spark.read.parquet(f"{tmp_path}/failed"), "ticker") == tickers
    assert not list(local(lake.root).rglob("dt=*"))


def test_daily_query_matches_run_summary(spark, finished, awkward_tables):
    assert_same_rows(
        daily_run(spark, awkward_tables), summarize_run(finished, LAST_RUN)
    )


def test_writes_gold_csv_copies_and_audit_datasets(finished, awkward_tables):
    for dataset in GOLD_DATASETS:
        assert_same_rows(
            finished.read(dataset.csv_copy), finished.read(dataset).replace("", None)
        )
    undelivered = connect_duckdb(awkward_tables).sql(
        f"""SELECT ticker, outcome FROM ({ingest_sql.DOWNLOAD_COVERAGE})
        WHERE dt = '{LAST_RUN}' AND outcome <> 'delivered'"""
    )
    failed_downloads = finished.read(datasets.FAILED_DOWNLOADS)
    assert_same_rows(failed_downloads.select("ticker", "outcome"), undelivered)
    assert not finished.read(datasets.SHORT_HISTORIES).isEmpty()
    assert (
        finished.read(datasets.RAW_TICKERS).count()
        > finished.read(datasets.TICKERS).count()
    )


def test_saved_model_reproduces_published_scores(finished):
    model = load_model(finished, LAST_RUN)
    features_df = finished.read(datasets.FEATURES).where(
        F.col("date") == model.as_of_date
    )
    columns = ["ticker", "predicted_probability"]
    published_df = finished.read(datasets.ALL_PREDICTIONS)
    assert_same_rows(
        apply_model(features_df, model).select(columns), published_df.select(columns)
    )


@pytest.mark.parametrize("flags", [[], ["--resume"]])
def test_rerun_recovers_from_partial_write(
    finished, copy, without_profiles, flags, caplog
):
    silver_dir = local(copy.path(datasets.FEATURES, LAST_RUN))
    (silver_dir / "_SUCCESS").unlink()
    (silver_dir / "part-torn.parquet").write_bytes(b"PAR1")
    shutil.rmtree(local(copy.root) / "gold")
    universe_files = list_files(copy.path(datasets.TICKERS))

    assert run(copy, "daily", *flags, tables=without_profiles, run_date=LAST_RUN) == 0
    assert list_files(copy.path(datasets.TICKERS)) == universe_files
    for dataset in RUN_DATASETS:
        assert_same_rows(copy.read(dataset), finished.read(dataset))
    for layer in (
        "BRONZE/PRICES",
        "SILVER/FEATURES",
        "GOLD/PREDICTIONS",
        "GOLD/MODEL_METRICS",
    ):
        assert f"[{layer}] Validation" in caplog.text
    assert "FAILED" in caplog.text, "failed checks only warn"


def test_second_run_date_appends_to_lake_and_reports(
    spark, copy, awkward_tables, caplog
):
    files_before = list_files(copy.root)
    assert run(copy, "bronze", tables=awkward_tables, run_date=DAY_BEFORE) == 0
    assert run(copy, "silver", run_date=DAY_BEFORE) == 0
    assert run(copy, "gold", run_date=DAY_BEFORE) == 0
    assert files_before < list_files(copy.root)
    expected_messages = (
        "remain after step 'exchange'",
        "in sector",
        "skipped as too short",
        "undelivered",
    )
    assert all(message in caplog.text for message in expected_messages)

    database = f"lake_{uuid.uuid4().hex}"
    assert run(copy, "register", database=database) == 0
    assert run(copy, "reports", run_date=LAST_RUN) == 0
    assert run(copy, "export") == 0
    report_names = build_lake_reports(copy, LAST_RUN)
    reports = {
        name: spark.read.parquet(f"{copy.root}/reports/{name}") for name in report_names
    }
    assert not any(report.isEmpty() for report in reports.values())
    table = f"{database}.gold_predictions"
    latest_picks = spark.sql(
        f"SELECT rank, ticker FROM {table} WHERE dt = (SELECT max(dt) FROM {table})"
    )
    assert_same_rows(reports["latest_picks"].select("rank", "ticker"), latest_picks)
    day_count = (
        copy.read(datasets.MODEL_METRICS).select("as_of_date").distinct().count()
    )
    assert reports["metrics_average"].first().unique_days_evaluated == day_count


def test_gold_job_applies_settings_and_as_of_date(copy, tmp_path, caplog):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "[picks]\ntop_k = 2\nquotas = {}\n[model]\nmin_train_rows = 1000000\n"
    )
    as_of = column(copy.read(datasets.FEATURES).select("date").distinct(), "date")[-9]
    assert (
        run(copy, "gold", run_date=LAST_RUN, settings=settings_path, as_of=as_of) == 0
    )
    assert column(copy.read(datasets.PICKS), "as_of_date") == [as_of] * 2
    assert "too short for a backtest" in caplog.text
    assert copy.read(
        datasets.MODEL_METRICS
    ).isEmpty(), "the earlier backtest must not stay"
    assert copy.read(datasets.MODEL_METRICS.csv_copy).isEmpty()


@pytest.mark.parametrize("job", ["daily", "bronze", "silver", "gold"])
def test_empty_run_fails_without_writing_partitions(lake, awkward_tables, job, caplog):
    source_options = {"tables": awkward_tables} if job in ("daily", "bronze") else {}
    assert run(lake, job, run_date="2020-01-01", **source_options) == 1
    (error,) = (record for record in caplog.records if record.levelno == logging.ERROR)
    assert "no rows" in error.message
    assert not list(local(lake.root).rglob("dt=*"))


@pytest.mark.usefixtures("as_if_large")
def test_run_with_only_short_histories_fails_and_logs_reason(copy, tmp_path, caplog):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[features]\nmin_bars = 999\n")
    files_before = list_files(copy.root)
    ticker_count = copy.read(datasets.TICKERS).count()
    assert run(copy, "silver", run_date=LAST_RUN, settings=settings_path) == 1
    assert (
        f"{ticker_count} of {ticker_count} tickers skipped as too short" in caplog.text
    )
    assert list_files(copy.root) == files_before


def test_job_errors_and_invalid_arguments_have_distinct_exit_codes(lake, tmp_path):
    assert run(lake, "bronze", tables=tmp_path / "nowhere") == 1
    with pytest.raises(SystemExit) as exc_info:
        run(lake, "gold", settings=tmp_path / "missing.toml")
    assert exc_info.value.code == 2


def test_import_lake_copies_all_run_datasets(finished, lake):
    assert (
        run(
            lake,
            "import-lake",
            source=finished.root,
            database=f"lake_{uuid.uuid4().hex}",
        )
        == 0
    )
    for dataset in RUN_DATASETS:
        assert_same_rows(lake.read(dataset), finished.read(dataset))


def test_rebuild_from_pandas_bronze_matches_native_run(finished, lake, tmp_path):
    layout = {
        datasets.PRICES: f"bronze/prices/dt={LAST_RUN}/data.parquet",
        datasets.TICKERS: f"bronze/tickers/dt={LAST_RUN}/data.parquet",
        datasets.RAW_TICKERS: f"bronze/tickers/dt={LAST_RUN}/raw_metadata.parquet",
    }
    for dataset, path in layout.items():
        pdf = as_pandas(finished.read(dataset).drop("dt"))
        if dataset == datasets.PRICES:
            pdf = pdf.sort_values("row_no").drop(columns="row_no").astype({"date": str})
        (tmp_path / "other" / path).parent.mkdir(parents=True, exist_ok=True)
        pdf.to_parquet(tmp_path / "other" / path, index=False)
    database = f"lake_{uuid.uuid4().hex}"
    assert (
        run(
            lake,
            "import-lake",
            "--rebuild",
            source=tmp_path / "other",
            database=database,
        )
        == 0
    )
    for dataset in (datasets.RAW_TICKERS, *RUN_DATASETS[1:]):
        assert_same_rows(lake.read(dataset), finished.read(dataset))
    assert lake.spark.table(f"{database}.gold_predictions").count() == 5


def test_download_stream_output_matches_daily_run(
    spark, finished, lake, awkward_tables, tmp_path
):
    responses = read_table(spark, awkward_tables, "quote_responses").where(
        F.col("dt") == LAST_RUN
    )
    responses.write.parquet(f"{tmp_path}/quote_responses.parquet")
    shutil.copy(f"{awkward_tables}/ticker_profiles.parquet", tmp_path)
    assert run(lake, "stream", "download_runs", tables=tmp_path) == 0
    for dataset in RUN_DATASETS:
        assert_same_rows(lake.read(dataset), finished.read(dataset))


def test_stream_command_starts_named_stream(lake, tmp_path):
    write_table(
        tmp_path / "price_bars.parquet" / "1.parquet", "price_bars", [bar(0), bar(0)]
    )
    assert run(lake, "stream", "bronze_landing", tables=tmp_path) == 0
    assert lake.read(datasets.DELIVERIES).count() == 1


def test_query_command_writes_named_query_result(spark, lake, awkward_tables):
    assert run(lake, "query", "ingest.download_coverage", tables=awkward_tables) == 0
    result_df = spark.read.parquet(f"{lake.root}/results/download_coverage").drop("run")
    assert_same_rows(
        result_df, connect_duckdb(awkward_tables).sql(ingest_sql.DOWNLOAD_COVERAGE)
    )
    with pytest.raises(SystemExit):
        run(lake, "query", "ingest.unknown", tables=awkward_tables)


def test_backfill_is_idempotent_and_preserves_other_partitions(lake, awkward_tables):
    assert run(lake, "silver-from-feed", tables=awkward_tables, run_date=LAST_RUN) == 0
    expected = connect_duckdb(awkward_tables).sql(features_sql.SILVER_FEATURES_JOB)
    assert_same_rows(lake.read(datasets.FEATURES), expected)
    files_before = list_files(lake.path(datasets.FEATURES, LAST_RUN))
    results = []
    backfill_dates = [LAST_RUN - timedelta(days=days) for days in (20, 2)]
    for _ in range(2):
        assert (
            run(
                lake,
                "backfill",
                "--run-dates",
                *map(str, backfill_dates),
                tables=awkward_tables,
            )
            == 0
        )
        results.append(lake.read(datasets.FEATURES).toArrow())
    assert_same_rows(*results)
    assert lake.partitions(datasets.FEATURES) == [*backfill_dates, LAST_RUN]
    assert list_files(lake.path(datasets.FEATURES, LAST_RUN)) == files_before


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (universe_bars, universe_sql.UNIVERSE_BARS),
        (silver_features_job, features_sql.SILVER_FEATURES_JOB),
        (silver_backfill, features_sql.SILVER_BACKFILL),
    ],
    ids=["bars", "features", "backfill"],
)
def test_empty_universe_does_not_filter_tickers(spark, without_profiles, query, sql):
    result = query(spark, without_profiles).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, connect_duckdb(without_profiles).sql(sql))
