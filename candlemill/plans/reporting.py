"""Reporting job: build all report and dashboard datasets from the lake's gold layer."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.operators.history import (
    LIST_DAY_KEY,
    get_latest_picks,
    get_latest_valid_scores,
)
from candlemill.operators.picks import top_scores_with_cutoff
from candlemill.plans.running import run_concurrently
from candlemill.reports import features as feature_reports
from candlemill.reports import metrics as metric_reports
from candlemill.reports import picks as pick_reports
from candlemill.reports import scores as score_reports
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources import datasets
from candlemill.sources.datasets import Dataset
from candlemill.sources.lake import Lake
from candlemill.sources.published import read_as_history


def build_lake_reports(
    lake: Lake, run_date: date, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build all reports, keyed by name, from data published on or before ``run_date``."""
    as_of_filter = F.col("dt") <= run_date
    picks = read_as_history(lake, datasets.PICKS, "pick_id").filter(as_of_filter)
    metrics = read_as_history(lake, datasets.MODEL_METRICS, "metric_id").filter(
        as_of_filter
    )
    scores = read_as_history(lake, datasets.ALL_PREDICTIONS, "score_id").filter(
        as_of_filter
    )
    scores = scores.select(schemas.SCORE_HISTORY.names)
    features = lake.read(datasets.FEATURES).filter(as_of_filter)
    max_picks = max(settings.picks.top_k, sum(settings.picks.quotas.values()))
    return {
        "latest_picks": pick_reports.get_latest_run_picks(picks, max_picks),
        "sector_performance": pick_reports.sector_performance(picks, max_picks),
        "most_picked": pick_reports.most_picked(picks, top=max_picks),
        "daily_statistics": pick_reports.daily_statistics(scores),
        "feature_statistics": feature_reports.compute_sector_statistics(features),
        "metrics_history": metric_reports.get_recent_metrics(metrics),
        "metrics_average": metric_reports.compute_average_metrics(metrics),
        "model_drift": metric_reports.drift(metrics, today=run_date),
        "metrics_trend": metric_reports.compute_metric_trend(metrics),
        "available_dates": pick_reports.available_dates(picks),
        "pick_table": get_latest_picks(picks),
        "pick_sectors": pick_reports.compute_sector_shares(picks),
        "headline_figures": score_reports.headline_figures(picks, scores, metrics),
        "top_scores": top_scores_with_cutoff(
            get_latest_valid_scores(scores), LIST_DAY_KEY, rules=settings.picks
        ),
        "probability_histogram": score_reports.probability_histogram(scores),
        "sector_probabilities": score_reports.sector_probabilities(scores),
    }


def run_reports(lake: Lake, run_date: date, settings: Settings = DEFAULTS) -> None:
    """Write each :func:`build_lake_reports` report to the run's ``reports/<name>`` partition."""

    def write_report(name: str, report: DataFrame) -> None:
        df = report.drop("list_id", "pick_id").withColumnRenamed("dt", "published_dt")
        df = df.withColumn("dt", F.lit(run_date))
        lake.replace(Dataset("reports", name, df.schema), df, [run_date])

    reports = build_lake_reports(lake, run_date, settings)
    run_concurrently(
        lake.spark, *(partial(write_report, *item) for item in reports.items())
    )
