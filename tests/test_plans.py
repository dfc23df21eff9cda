"""Test that physical plans scale to large and skewed data."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from candlemill.frames import materialize, get_checkpoint_dir
from candlemill.operators import silver
from candlemill.operators.bars import bars_as_of_runs, get_latest_bars
from candlemill.operators.hot_keys import with_group_aggregates
from candlemill.operators.indicators import labelled_features
from candlemill.operators.next_bar import with_next_bar
from candlemill.queries import features, ingest, picks, quality, reports, universe
from candlemill.sources.datasets import DELIVERIES
from candlemill.sources.tables import read_table
from tests.building import bar, day

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def list_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_features_share_one_shuffle_after_deduplication(
    spark, sample_tables, plan_of
):
    plan = plan_of(
        labelled_features(
            get_latest_bars(read_table(spark, sample_tables, "price_bars"))
        )
    )
    cheap_ops = ("Project", "Filter", "AdaptiveSparkPlan")
    expensive_ops = [op for op in list_plan_operators(plan) if op not in cheap_ops]
    dedup_ops = ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
    assert expensive_ops == [
        *dedup_ops,
        "Exchange",
        "Sort",
        "Window",
        "Window",
        "Window",
    ]


def test_indicator_scan_prunes_unused_columns(spark, sample_tables, plan_of):
    plan = plan_of(features.feat_rsi(spark, sample_tables))
    assert "struct<bar_id:bigint,ticker:string,date:date,close:double>" in plan


def test_coverage_scan_prunes_cells_field(spark, sample_tables, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: .*", plan_of(ingest.download_coverage(spark, sample_tables))
    )
    assert "cells" not in read_schema


def test_filters_are_pushed_down_to_scan(spark, sample_tables, plan_of):
    plan = plan_of(reports.report_picks_on_date(spark, sample_tables))
    assert "LessThanOrEqual(rank,5)" in plan and "EqualTo(dt,2024-06-13)" in plan


def test_first_score_date_filter_is_pushed_down_to_bars_scan(
    spark, sample_tables, plan_of
):
    assert "GreaterThan(date,2024-" in plan_of(
        picks.score_calibration(spark, sample_tables)
    )


@pytest.mark.parametrize(
    "query", [picks.topk_sector_quota, picks.dash_top_scores_with_cutoff]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_tables, plan_of, query
):
    ops = list_plan_operators(plan_of(query(spark, sample_tables)))
    assert ops[ops.index("WindowGroupLimit") + 1] == "Exchange"
    assert ops.index("WindowGroupLimit") < ops.index("Window")


@pytest.mark.parametrize(
    "query",
    [quality.dq_bronze_prices, quality.dq_gold_predictions, universe.universe_funnel],
)
def test_multiple_counts_share_one_scan(spark, sample_tables, plan_of, query):
    assert list_plan_operators(plan_of(query(spark, sample_tables))).count("Scan") == 1


@pytest.mark.parametrize(
    "query",
    [
        universe.watchlist_funnel,
        picks.score_calibration,
        quality.dq_bad_bars,
        reports.dash_kpis,
    ],
)
def test_large_tables_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, sample_tables, plan_of, query
):
    ops = list_plan_operators(plan_of(query(spark, sample_tables)))
    assert not [op for op in ops if re.search("Broadcast|Cartesian|Python|Arrow", op)]


def test_backfill_filters_before_shuffle_and_joins_by_run_date(
    spark, sample_tables, plan_of
):
    run_dates = [day(170), day(180)]
    profiles_df = read_table(spark, sample_tables, "ticker_profiles")
    members_df = materialize(profiles_df.withColumn("dt", F.explode(F.lit(run_dates))))
    to_bars = partial(bars_as_of_runs, run_dates=run_dates, lookback_days=180)
    deliveries_df = read_table(spark, sample_tables, "price_bars")
    bars_df = silver.filter_bars_by_run_universe(
        deliveries_df, to_bars, members_df, run_dates
    )
    plan = plan_of(silver.build_silver_features(bars_df, members_df))
    assert len(re.findall(r"Left keys \[1\]: \[ticker#\d+\]", plan)) == 2
    ops_after_filter = list_plan_operators(plan)[
        list_plan_operators(plan).index("BroadcastHashJoin") :
    ]
    assert ops_after_filter[: ops_after_filter.index("Generate")].count("Exchange") == 1


def test_full_ranking_uses_two_scans_and_three_shuffles(spark, sample_tables, plan_of):
    ops = list_plan_operators(plan_of(picks.rank_scores(spark, sample_tables)))
    assert (ops.count("Scan"), ops.count("Exchange")) == (2, 3)


def test_skewed_join_key_is_spread_across_partitions(spark, sample_tables):
    hot_key_columns = {
        "ticker": F.expr("if(id < 0, 'BBB', 'AAA')"),
        "as_of_date": F.lit(day(0)),
    }
    events_df = spark.range(8000).withColumns(hot_key_columns)
    joined_dfs = (
        with_next_bar(
            events_df,
            get_latest_bars(read_table(spark, sample_tables, "price_bars")),
            "id",
        ),
        with_group_aggregates(events_df, ["ticker"], ["id"], {"first": F.min("id")}),
    )
    for df in joined_dfs:
        partition_sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3


def test_large_date_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(50_000, numPartitions=8).withColumns(
        {name: F.lit(value) for name, value in bar(0).items()} | {"close": F.rand(1)}
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        lake.write(DELIVERIES, df, regroup=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored_df = lake.read(DELIVERIES)
    assert stored_df.count() == 50_000 and len(stored_df.inputFiles()) > 3


def test_materialize_uses_reliable_checkpoint(spark):
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def _session_without_folder(master: str, settings: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_configured_checkpoint_dir():
    session = _session_without_folder(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.conf["spark.checkpoint.dir"] = "hdfs:///other"
    assert get_checkpoint_dir(session) == "hdfs:///other"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_session_without_folder("yarn", {}))
