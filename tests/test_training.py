"""Test edge cases in fold planning, feature scaling and the solver."""

import random
import statistics

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from candlemill.model import scaling
from candlemill.model.folds import LabelledHistory, plan_folds
from candlemill.model.holdout import evaluate_classifier, evaluate_holdout
from candlemill.model.inspection import input_matrix
from candlemill.model.logistic import NewtonSolver, Scaling, loss_sums
from candlemill.model.per_list import score_lists
from candlemill.model.training import fit_folds
from candlemill.plans.gold import run_gold
from candlemill.plans.running import EmptyRun
from candlemill.settings import ModelSettings, Settings
from tests.building import column, day, make_df
from tests.comparing import assert_same_rows

ROWS = "dt date, ticker string, date date, target double, gap double, rsi_14d double"


def make_rows(days: int, tickers: int = 6, run: int = 99) -> list[tuple]:
    rng = random.Random(4)
    signals = (
        (n, t, rng.gauss(n / 10, 1)) for n in range(days) for t in range(tickers)
    )
    return [
        (
            day(run),
            f"T{t}",
            day(n),
            float(x + rng.gauss(0, 1) > 1),
            x,
            rng.choice([None, x * x]),
        )
        for n, t, x in signals
    ]


@pytest.fixture(scope="module")
def history(spark):
    return LabelledHistory(
        make_df(spark, ROWS, make_rows(16, tickers=40)).repartition(5)
    )


def test_plan_folds_selects_test_dates(spark):
    rows = [row for days in (10, 11, 30, 31, 45) for row in make_rows(days, run=days)]
    plan = (
        plan_folds(make_df(spark, ROWS, rows))
        .groupBy("dt")
        .agg(F.min("test_date"), F.count("*"))
    )
    expected = [(11, 10, 1), (30, 10, 20), (31, 1, 30), (45, 15, 30)]
    assert sorted(plan.collect()) == [
        (day(run), day(first), n) for run, first, n in expected
    ]


def test_plan_folds_reports_skip_reasons(spark):
    rows = [
        (*row[:3], float(row[2] >= day(14)), *row[4:])
        for row in make_rows(16, tickers=4)
    ]
    statuses = column(plan_folds(make_df(spark, ROWS, rows)), "status", "test_date")
    assert statuses == ["too_few_rows"] * 3 + ["one_class"] * 2 + ["ok"]


def test_single_class_target_produces_no_model(spark):
    history = LabelledHistory(
        make_df(spark, ROWS, make_rows(40)).withColumn("target", F.lit(1.0))
    )
    assert fit_folds(history, history.folds) == []
    assert evaluate_holdout(history).isEmpty()


def test_history_requires_single_run_and_at_least_one_feature(spark):
    with pytest.raises(ValueError, match="several dt"):
        LabelledHistory(make_df(spark, ROWS, make_rows(2) + make_rows(2, run=98)))
    with pytest.raises(ValueError, match="none of the model inputs"):
        LabelledHistory(make_df(spark, ROWS, make_rows(2)).drop("gap", "rsi_14d"))


def test_missing_date_falls_back_to_last_fold(history):
    assert history.fold_for(day(3)).as_of_date == day(3)
    assert history.fold_for(day(50)) == history.fold_for() == history.folds[-1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("values_per_task", [10**6, 0])
def test_both_search_strategies_find_exact_medians(
    history, monkeypatch, values_per_task
):
    monkeypatch.setattr(scaling, "VALUES_PER_TASK", values_per_task)
    _assert_exact_medians(history, rank_margin=0.2)


def test_widens_bracket_that_misses_median(history, monkeypatch, caplog):
    def read_biased_sketches(sketches, ranks):
        return original_read_sketches(sketches, dict.fromkeys(ranks, 0.9))

    original_read_sketches = scaling.quantiles.read_sketches
    monkeypatch.setattr(scaling.quantiles, "read_sketches", read_biased_sketches)
    _assert_exact_medians(history, rank_margin=0.1)
    assert "searching a wider one" in caplog.text


def test_small_training_sets_do_not_retry_median_search(history, caplog):
    _assert_exact_medians(history, rank_margin=0.001)
    assert "searching a wider one" not in caplog.text


def _assert_exact_medians(history, rank_margin):
    folds = history.folds[1:]
    pdf = history.rows.toPandas()
    sizes = [fold.train_rows for fold in folds]
    stats = scaling.fit_scaling(
        history.training_rows(folds), history.inputs, sizes, rank_margin
    )
    assert len(stats) == len(folds) * 2
    for row in stats.itertuples():
        train_pdf = pdf.loc[
            (pdf["date"] < folds[row.model].as_of_date) & pdf["target"].notna()
        ]
        imputed = train_pdf[row.feature].fillna(train_pdf[row.feature].median())
        assert row.fill_value == pytest.approx(
            train_pdf[row.feature].median(), abs=1e-12
        )
        assert row.center == pytest.approx(imputed.mean(), rel=1e-9)
        assert row.spread == pytest.approx(imputed.std(ddof=0), rel=1e-9)


def test_scaling_handles_large_offsets_and_unlabelled_dates(history):
    is_labelled = ~F.col("date").isin(day(5), day(6), day(14))
    overrides = {
        "gap": F.col("gap") + 1e9,
        "target": F.when(is_labelled, F.col("target")),
    }
    _assert_exact_medians(
        LabelledHistory(history.rows.withColumns(overrides)), rank_margin=None
    )


def test_coefficients_match_spark_ml(history):
    (model,) = fit_folds(history, history.folds[-1:])
    positive_rate = model.positives / model.train_rows
    weight = F.when(F.col("target") == 1, 0.5 / positive_rate).otherwise(
        0.5 / (1 - positive_rate)
    )
    train_df = input_matrix(history).where("is_train").withColumn("weight", weight)
    spark_model = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=1 / model.train_rows,
        standardization=False,
        tol=1e-10,
    ).fit(
        VectorAssembler(inputCols=history.inputs, outputCol="features").transform(
            train_df
        )
    )
    fitted = [*(term.coefficient for term in model.terms), model.intercept]
    assert fitted == pytest.approx(
        [*spark_model.coefficients, spark_model.intercept], abs=1e-5
    )


def test_no_data_leakage_from_test_date_or_later(history):
    is_from_cutoff = F.col("date") >= day(12)

    def flip_column(name: str):
        return F.when(is_from_cutoff, 1 - F.col(name)).otherwise(F.col(name))

    overrides = {name: flip_column(name) for name in ("target", "gap")}
    altered = LabelledHistory(history.rows.withColumns(overrides))
    before, after = (
        fit_folds(dataset, dataset.folds[12:14]) for dataset in (history, altered)
    )
    assert after[0].intercept == pytest.approx(before[0].intercept, abs=1e-12)
    assert after[1].intercept != pytest.approx(before[1].intercept, abs=1e-3)


def test_logs_when_max_iterations_is_reached(history, caplog):
    limited = LabelledHistory(history.rows, ModelSettings(max_iterations=2))
    (model,) = fit_folds(limited, limited.folds[-1:])
    assert model.iterations == 2 and model.objective < np.log(2)
    assert "stopped short" in caplog.text


def test_solver_recovers_from_overshooting():
    design = np.array([[-2.0, -1, 1, 2, -1, 1] * 50, [1.0] * 300])
    target = np.array([0.0, 0, 1, 1, 1, 0] * 50)
    optima = []
    for start in ([0.0, 0.0], [6.0, 3.0]):
        solver = NewtonSolver(inputs=1, max_iterations=100)
        solver.point = np.array(start)
        while not solver.finished:
            solver.advance(loss_sums(design, target, 0.5, solver.point))
        assert solver.converged
        optima.append(solver.point)
    assert optima[1] == pytest.approx(optima[0], abs=1e-8)


def test_solver_fails_fast_on_overflow():
    solver = NewtonSolver(inputs=1, max_iterations=1000)
    solver.advance(np.array([1.0, 1, 1, np.inf, 0, 0, 1]))
    assert solver.finished and solver.failed and not solver.converged


def _with_gaps(history, default_gap, outlier: float):
    is_outlier_row = (F.col("ticker") == "T0") & (F.col("date") == day(8))
    gap = F.when(is_outlier_row, outlier).otherwise(default_gap)
    return history.rows.withColumns({"gap": gap, "sector": F.lit("Technology")})


def _scores_on_both_paths(df, settings=Settings()) -> list:
    members_df = df.select(F.lit(1).cast("long").alias("list_id"), "ticker").distinct()
    return [
        score_lists(df, members_df, settings, limit).toArrow() for limit in (10**6, 0)
    ]


@pytest.mark.parametrize(
    ("factor", "outlier"), [(1.0, 1e200), (1e-200, 0.0), (1e130, -1e308)]
)
def test_mean_and_stddev_are_accurate_for_extreme_values(history, factor, outlier):
    extreme = LabelledHistory(_with_gaps(history, F.col("gap") * factor, outlier))
    folds = [extreme.folds[5], extreme.folds[-1]]
    rows = extreme.rows.collect()
    sizes = [fold.train_rows for fold in folds]
    for stats in scaling.fit_scaling(
        extreme.training_rows(folds), ["gap"], sizes
    ).itertuples():
        gaps = [row.gap for row in rows if row.date < folds[stats.model].as_of_date]
        expected = pytest.approx(
            (statistics.mean(gaps), statistics.pstdev(gaps)), rel=1e-9, abs=0
        )
        assert (stats.center, stats.spread) == expected
        assert tuple(np.ravel(Scaling.of(np.array([gaps]))[1:])) == expected


def test_small_and_large_list_scores_match_with_extreme_outlier(history):
    small, large = _scores_on_both_paths(_with_gaps(history, F.col("gap"), 1e200))
    assert_same_rows(small, large, 1e-7)
    assert np.ptp(small["predicted_probability"].to_numpy()) > 0.1


def test_logs_non_convergence_for_small_and_large_lists(history, caplog):
    features_df = _with_gaps(history, F.col("gap"), 0.0)
    _scores_on_both_paths(features_df, Settings(model=ModelSettings(max_iterations=2)))
    assert caplog.text.count("1 models stopped short") == 2


def test_failed_fit_is_logged_and_not_published(history, lake, tmp_path, caplog):
    # Both values are finite, but their difference overflows to infinity.
    features_df = _with_gaps(history, F.lit(1.7e308), -1.7e308)
    assert [len(scores) for scores in _scores_on_both_paths(features_df)] == [0, 0]
    with pytest.raises(EmptyRun):
        run_gold(lake, day(99), features=features_df)
    assert caplog.text.count("their sums were not finite") == 3
    assert not list(tmp_path.rglob("dt=*"))


def test_auc_gives_half_credit_for_tied_scores(spark):
    rows = [(1, 0.2, 0.0), (1, 0.5, 0.0), (1, 0.5, 1.0), (1, 0.9, 1.0), (2, 0.5, 1.0)]
    scored = make_df(
        spark, "group int, predicted_probability double, target double", rows
    )
    (metrics,) = evaluate_classifier(
        scored.withColumn("log_odds", F.lit(0.0)), ["group"]
    ).collect()
    assert metrics.auc == 3.5 / 4
