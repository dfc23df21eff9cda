"""Test the model-fitting queries against a single-machine reference implementation."""

import numpy as np
import pandas as pd
import pytest

from candlemill.model.per_list import score_lists
from candlemill.operators.watchlists import get_watchlist_members
from candlemill.queries import model as queries
from candlemill.queries.features import build_latest_silver_features
from candlemill.queries.features_sql import SILVER_WITH_NEXT_BAR
from candlemill.queries.publishing import gold_predict_job
from candlemill.sources.tables import read_table
from tests import brute_force
from tests.comparing import as_pandas, assert_same_rows, connect_duckdb

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def rows(awkward_tables):
    return brute_force.read_latest_archive_rows(awkward_tables)


@pytest.fixture(scope="module")
def silver(awkward_tables):
    return as_pandas(connect_duckdb(awkward_tables).sql(SILVER_WITH_NEXT_BAR))


def _model_terms(model) -> pd.DataFrame:
    terms = model.terms.rename_axis("term").reset_index(name="coefficient")
    return terms.assign(train_rows=model.train_rows, objective=model.objective)


def test_model_fit_matches_reference_optimum(spark, tables):
    rows = brute_force.read_latest_archive_rows(tables)
    expected = _model_terms(brute_force.fit_before(rows, rows["date"].max()))
    assert_same_rows(queries.model_fit(spark, tables), expected, TOLERANCE)


@pytest.mark.usefixtures("as_if_large")
def test_each_fold_converges_to_reference_optimum(spark, awkward_tables, rows):
    fitted = as_pandas(queries.backtest_fold_models(spark, awkward_tables))
    models = brute_force.fit_backtest_models(rows)
    expected = pd.concat(
        _model_terms(model).assign(test_date=date) for date, model in models.items()
    )
    assert_same_rows(fitted[expected.columns], expected, TOLERANCE)
    assert fitted["iterations"].between(1, 12).all()
    assert set(fitted.groupby("test_date").size()) == {
        13,
        14,
    }, "early folds drop an input"


def test_backtest_scores_and_picks(spark, awkward_tables, rows):
    scores_df = queries.backtest_scores(spark, awkward_tables)
    models = brute_force.fit_backtest_models(rows)
    expected = pd.concat(
        brute_force.score_day(rows, model, date) for date, model in models.items()
    )
    assert_same_rows(scores_df, expected[scores_df.columns], TOLERANCE)


def test_walk_forward_backtest(spark, tables, caplog):
    caplog.set_level("INFO", "candlemill")
    expected = brute_force.backtest(brute_force.read_latest_archive_rows(tables))
    assert_same_rows(queries.walk_forward_backtest(spark, tables), expected)
    assert f"backtest over {len(expected)} days" in caplog.text


def test_holdout_metrics_match_reference_with_exact_auc(spark, awkward_tables, rows):
    first_test_day = sorted(set(rows["date"]))[-30]
    model = brute_force.fit_before(rows, first_test_day)
    holdout = rows[(rows["date"] >= first_test_day) & rows["target"].isin([0, 1])]
    p = model.probability(holdout).to_numpy()
    target = holdout["target"].to_numpy()
    margins = p[target == 1][:, None] - p[target == 0]
    expected = {
        "train_rows": model.train_rows,
        "test_rows": len(holdout),
        "base_rate": target.mean(),
        "auc": (np.sign(margins).mean() + 1) / 2,
        "log_loss": -np.log(np.where(target == 1, p, 1 - p)).mean(),
        "brier": ((p - target) ** 2).mean(),
    }
    metrics_df = queries.model_holdout_quality(spark, awkward_tables)
    assert_same_rows(metrics_df, pd.DataFrame([expected]), TOLERANCE)
    assert expected["auc"] > 0.65, "the made-up labels can be learned"


def test_explanations_list_top_feature_contributions(spark, awkward_tables, rows):
    as_of_date = rows["date"].max()
    model = brute_force.fit_before(rows, as_of_date)
    scored = brute_force.score_day(rows, model, as_of_date)
    result_df = queries.score_explanations(spark, awkward_tables)
    expected = [
        (row.ticker, position, as_of_date, feature, value, row.predicted_probability)
        for row, (_, contributions) in zip(
            scored.itertuples(), model.contributions(scored).iterrows()
        )
        for position, (feature, value) in enumerate(
            sorted(
                contributions.items(),
                key=lambda item: (-round(abs(item[1]), 9), item[0]),
            )[:3],
            1,
        )
    ]
    assert_same_rows(
        result_df, pd.DataFrame(expected, columns=result_df.columns), TOLERANCE
    )


def test_gold_job_ranks_picks_first(spark, awkward_tables, rows):
    as_of_date = rows["date"].max()
    model = brute_force.fit_before(rows, as_of_date)
    ranked_terms = sorted(
        model.terms.drop("intercept").items(), key=lambda t: -round(abs(t[1]), 9)
    )
    scored = brute_force.score_day(rows, model, as_of_date)
    scored = scored.sort_values(
        ["predicted_probability", "ticker"], ascending=[False, True]
    )
    scored["sector_rank"] = scored.groupby("sector", dropna=False).cumcount() + 1
    expected = scored.sort_values("is_pick", ascending=False, kind="stable").assign(
        rank=range(1, len(scored) + 1),
        last_close=scored["close"],
        top_features="; ".join(
            f"{name} ({value:+.3f})" for name, value in ranked_terms[:3]
        ),
    )
    published_df = gold_predict_job(spark, awkward_tables)
    assert_same_rows(published_df, expected[published_df.columns], TOLERANCE)


def _expected_list_scores(tables_dir: str, silver: pd.DataFrame) -> pd.DataFrame:
    list_scores = []
    watchlists = pd.read_parquet(f"{tables_dir}/watchlist_entries.parquet")
    for list_id, entries in watchlists.groupby("list_id"):
        features = silver[silver["ticker"].isin(entries["ticker"])]
        if len(features) and (
            model := brute_force.fit_before(features, features["date"].max())
        ):
            scored = brute_force.score_day(features, model, features["date"].max())
            list_scores.append(
                scored.assign(list_id=list_id, train_rows=model.train_rows)
            )
    return pd.concat(list_scores)


def test_fits_one_model_per_watchlist(spark, awkward_tables, silver):
    scores_df = queries.watchlist_models(spark, awkward_tables)
    assert_same_rows(
        scores_df,
        _expected_list_scores(awkward_tables, silver)[scores_df.columns],
        TOLERANCE,
    )


def test_batched_fit_of_large_watchlists_matches_reference(
    spark, awkward_tables, silver, monkeypatch
):
    expected = _expected_list_scores(awkward_tables, silver)
    min_train_rows = expected["train_rows"].min()
    assert (
        expected.loc[expected["train_rows"] > min_train_rows, "list_id"].nunique() > 2
    )
    monkeypatch.setattr("candlemill.model.per_list.MODELS_AT_ONCE", 2)
    monkeypatch.setattr("candlemill.model.per_list.LISTS_PER_SALT", 2)
    members_df = get_watchlist_members(
        read_table(spark, awkward_tables, "watchlist_entries")
    )
    features_df = build_latest_silver_features(spark, awkward_tables)
    scores_df = score_lists(features_df, members_df, rows_per_task=int(min_train_rows))
    assert_same_rows(scores_df, expected[scores_df.columns], TOLERANCE)


def test_price_neutral_backtest(spark, awkward_tables, silver):
    entry_price = silver["next_open"].where(silver["next_open"] > 0)
    is_hit = silver["next_move"] / entry_price >= 0.02
    close_return = (
        silver["next_close"].where(silver["next_close"] > 0) / entry_price - 1
    )
    rows = silver.assign(
        target=is_hit.astype(float).where(silver["next_date"].notna()),
        net=close_return.mask(is_hit, 0.02) - 0.001,
    )
    daily_metrics = []
    for date, model in brute_force.fit_backtest_models(rows).items():
        scored = brute_force.score_day(rows, model, date)
        picks, returns = scored[scored["is_pick"]], scored["net"].dropna()
        trades = picks["net"].count()
        excess = picks["net"].mean() - returns.mean()
        has_variance = 0 < trades < len(returns) and returns.nunique() > 1
        std_error = (
            returns.std() * np.sqrt(1 / trades - 1 / len(returns))
            if has_variance
            else np.nan
        )
        means = [
            group[name].mean()
            for name in ("target", "net")
            for group in (picks, scored)
        ]
        daily_metrics.append(
            (date, len(scored), trades, *means, excess, excess / std_error)
        )
    result_df = queries.price_neutral_backtest(spark, awkward_tables)
    expected = pd.DataFrame(daily_metrics, columns=result_df.columns[:-2])
    for name in ("net_return", "random_net_return"):
        expected[f"total_{name}"] = expected[name].cumsum().ffill()
    assert len(expected) == 30
    assert_same_rows(result_df, expected, TOLERANCE)
