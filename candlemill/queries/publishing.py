"""Queries that run the jobs that publish gold datasets."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.model.inputs import get_latest_features
from candlemill.operators.versions import get_latest_run_date
from candlemill.plans.daily import run_daily_pipeline, summarize_run
from candlemill.plans.gold import run_gold
from candlemill.plans.publishing import export_csv, read_exported_records
from candlemill.plans.running import EmptyRun
from candlemill.schemas import COMPANY_COLUMNS
from candlemill.sources import datasets
from candlemill.sources.lake import Lake
from candlemill.sources.tables import read_table


def daily_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily pipeline on the latest download and return the run's summary row."""
    lake = Lake.scratch(spark)
    responses = read_table(spark, tables, "quote_responses")
    run_date = get_latest_run_date(responses)
    with suppress(EmptyRun):
        run_daily_pipeline(
            lake, responses, read_table(spark, tables, "ticker_profiles"), run_date
        )
    return summarize_run(lake, run_date)


def gold_predict_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the gold job on the latest stored features and return all its predictions."""
    lake = Lake.scratch(spark)
    archive = read_table(spark, tables, "feature_archive")
    run_date = get_latest_run_date(archive)
    with suppress(EmptyRun):
        run_gold(
            lake,
            run_date,
            features=get_latest_features(archive.filter(F.col("dt") == run_date)),
        )
    return lake.read(datasets.ALL_PREDICTIONS).select(
        "ticker",
        "as_of_date",
        *COMPANY_COLUMNS,
        "last_close",
        "predicted_probability",
        "is_pick",
        "rank",
        "sector_rank",
        "top_features",
    )


def gold_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export all picks, scores and metrics as CSV, then read back the exported picks."""
    lake = Lake.scratch(spark)
    exports = {
        datasets.PICK_HISTORY: read_table(spark, tables, "pick_history"),
        datasets.SCORE_HISTORY: read_table(spark, tables, "score_history"),
        datasets.METRIC_HISTORY: read_table(spark, tables, "metric_history"),
    }
    export_csv(lake, exports)
    return lake.read(datasets.PICK_HISTORY.csv_copy)


def bi_file_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Export picks and metrics as one sorted file each per run date and return the records."""
    lake = Lake.scratch(spark)
    exports = {
        datasets.PICK_HISTORY: read_table(spark, tables, "pick_history"),
        datasets.METRIC_HISTORY: read_table(spark, tables, "metric_history"),
    }
    export_csv(lake, exports)
    picks, metrics = (
        read_exported_records(lake, dataset).withColumnRenamed(
            dataset.schema.names[0], "row_id"
        )
        for dataset in exports
    )
    return picks.unionByName(metrics, allowMissingColumns=True).select(
        "path",
        "record_no",
        "row_id",
        "list_id",
        "as_of_date",
        "rank",
        "ticker",
        "name",
        "predicted_probability",
        "precision_at_5",
        "hit_rate",
    )
