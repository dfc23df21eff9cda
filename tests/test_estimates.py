"""Tests that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill.operators import quantiles
from candlemill.queries.ingest import approx_distinct_coverage
from candlemill.queries.model import approx_fold_medians
from candlemill.queries.reports import (
    approx_feature_quantiles,
    approx_probability_quantiles,
)
from candlemill.queries.shared_sql import SCORE_CTES
from tests import brute_force
from tests.building import make_df
from tests.comparing import as_pandas, connect_duckdb


def assert_within_rank_error(estimate: float, values: pd.Series, rank: float) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (rank + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1 - rank + 0.001) * len(values) + 1


def _input_values(groups) -> dict:
    return {
        (key, feature): rows[feature].dropna()
        for key, rows in groups
        for feature in brute_force.INPUTS
        if rows[feature].notna().any()
    }


def test_feature_quantiles_within_rank_error(spark, tables):
    archive = brute_force.with_clean_inputs(
        pd.read_parquet(f"{tables}/feature_archive.parquet")
    )
    exact = _input_values(archive.groupby("dt"))
    estimates = approx_feature_quantiles(spark, tables).collect()
    assert sorted((row.dt, row.feature) for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.value_count == len(exact[row.dt, row.feature])
        assert row.p01 <= row.p50 <= row.p99
        for estimate, rank in [(row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)]:
            assert_within_rank_error(estimate, exact[row.dt, row.feature], rank)


def test_fold_medians_within_rank_error(spark, tables):
    rows = brute_force.read_latest_archive_rows(tables)
    labelled = rows[rows["target"].isin([0, 1])]
    exact = _input_values(
        (test_date, labelled[labelled["date"] < test_date])
        for test_date in brute_force.fit_backtest_models(rows)
    )
    estimates = approx_fold_medians(spark, tables).collect()
    assert sorted((row.test_date, row.feature) for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.value_count == len(exact[row.test_date, row.feature])
        assert_within_rank_error(
            row.approx_median, exact[row.test_date, row.feature], 0.5
        )


def test_probability_quantiles_within_rank_error(spark, tables):
    scores = as_pandas(connect_duckdb(tables).sql(f"WITH {SCORE_CTES} FROM scores"))
    exact = dict(list(scores.groupby("as_of_date")["predicted_probability"]))
    estimates = approx_probability_quantiles(spark, tables).collect()
    assert sorted(row.as_of_date for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.scores == len(exact[row.as_of_date])
        for estimate, rank in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_within_rank_error(estimate, exact[row.as_of_date], rank)


def test_distinct_coverage_within_tolerance(spark, tables):
    sql = """
        SELECT period, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, date))
        FROM (SELECT *, unnest([dt::TEXT, strftime(dt, '%Y-%m'), 'all']) AS period FROM price_bars)
        GROUP BY period"""
    exact = {
        period: counts for period, *counts in connect_duckdb(tables).sql(sql).fetchall()
    }
    estimates = approx_distinct_coverage(spark, tables).collect()
    assert sorted(row.period for row in estimates) == sorted(exact)
    for period, row_count, *distinct_counts in estimates:
        assert row_count == exact[period][0]
        assert distinct_counts == pytest.approx(exact[period][1:], rel=0.05, abs=3)


def test_compacted_sketches_stay_within_rank_error(spark):
    df = spark.range(400_000, numPartitions=16).select(
        F.lit("all").alias("group"), (1e9 + F.col("id") ** 2 / 1e6).alias("x")
    )
    values = pd.Series(1e9 + np.arange(400_000.0) ** 2 / 1e6)
    ranks = {"low": 0.01, "middle": 0.5, "high": 0.99}
    (estimates,) = quantiles.approximate_quantiles(
        df, ["group"], ["x"], ranks
    ).collect()
    assert estimates.value_count == len(values)
    for name, rank in ranks.items():
        assert_within_rank_error(estimates[name], values, rank)
    merged_df = quantiles.build_partial_sketches(df, ["group"], ["x"]).select(
        quantiles.merge_sketches()
    )
    assert len(merged_df.first()[0]) < 250_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "medians", [quantiles.medians_in_one_task, quantiles.medians_by_ranges]
)
def test_exact_weighted_medians_match_numpy(spark, medians):
    rng = np.random.default_rng(3)
    groups = {
        size: rng.integers(-20, 20, size).astype(float)
        for size in [*range(1, 30), 5000]
    }
    value_counts = [
        (size, value, int(weight))
        for size, values in groups.items()
        for value, weight in zip(*np.unique(values, return_counts=True))
    ]
    result_df = medians(
        make_df(spark, "size int, value double, weight long", value_counts), ["size"]
    )
    assert dict(result_df.collect()) == {
        size: np.median(values) for size, values in groups.items()
    }
