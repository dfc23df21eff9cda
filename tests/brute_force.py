"""Slow, single-machine reference implementations for checking the Spark classifier and picks.

The solver is independent of the library's: it uses fixed-bound majorisation, not Newton's method.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from candlemill.schemas import MODEL_INPUTS

INPUTS = list(MODEL_INPUTS)
QUOTAS = {"Technology": 2, "Healthcare": 2, "Communication Services": 1}


@dataclass
class ReferenceModel:
    medians: pd.Series
    center: pd.Series
    spread: pd.Series
    terms: pd.Series
    objective: float
    train_rows: int
    positive_rate: float

    def contributions(self, df: pd.DataFrame) -> pd.DataFrame:
        scaled_df = (
            df[self.medians.index].fillna(self.medians) - self.center
        ) / self.spread
        return scaled_df * self.terms.drop("intercept")

    def probability(self, df: pd.DataFrame) -> pd.Series:
        return 1 / (
            1 + np.exp(-self.contributions(df).sum(axis=1) - self.terms["intercept"])
        )


def read_latest_archive_rows(tables_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{tables_dir}/feature_archive.parquet")
    df = df[df["dt"] == df["dt"].max()].sort_values("feature_id")
    return with_clean_inputs(df.drop_duplicates(["ticker", "date"], keep="last"))


def with_clean_inputs(df: pd.DataFrame) -> pd.DataFrame:
    float_df = df.select_dtypes("float")
    df = df.assign(**float_df.where(np.isfinite(float_df)))
    return df.assign(atr_pct=df["atr_14d"] / df["close"].where(df["close"] != 0))


def fit_before(df: pd.DataFrame, cutoff) -> ReferenceModel | None:
    train_df = df[(df["date"] < cutoff) & df["target"].isin([0, 1])]
    target = train_df["target"].to_numpy()
    if len(set(target)) < 2:
        return None
    medians = train_df[INPUTS].dropna(axis=1, how="all").median()
    imputed_df = train_df[medians.index].fillna(medians)
    means = imputed_df.mean()
    stddevs = imputed_df.std(ddof=0).where(imputed_df.nunique() > 1, 1.0)
    design_df = ((imputed_df - means) / stddevs).assign(intercept=1.0)
    matrix = design_df.to_numpy()
    penalty = (design_df.columns != "intercept").astype(float)
    weight = len(target) / (2 * np.where(target == 1, target.sum(), (1 - target).sum()))

    inv_hessian_bound = np.linalg.inv(
        matrix.T @ (matrix * weight[:, None]) / 4 + np.diag(penalty)
    )
    coefs = np.zeros(matrix.shape[1])
    while True:
        residual = weight * (1 / (1 + np.exp(-matrix @ coefs)) - target)
        step = inv_hessian_bound @ (matrix.T @ residual + penalty * coefs)
        coefs -= step
        if np.abs(step).max() < 1e-12:
            break
    loss = (
        weight @ np.logaddexp(0, (1 - 2 * target) * (matrix @ coefs))
        + penalty @ coefs**2 / 2
    )
    terms = pd.Series(coefs, design_df.columns)
    num_rows = len(target)
    return ReferenceModel(
        medians, means, stddevs, terms, loss / num_rows, num_rows, target.mean()
    )


def fit_backtest_models(df: pd.DataFrame) -> dict:
    dates = sorted(set(df["date"]))
    test_dates = dates[-30:] if len(dates) > 30 else dates[10:]
    models = {day: fit_before(df, day) for day in test_dates}
    return {
        day: model for day, model in models.items() if model and model.train_rows >= 50
    }


def pick(scores: list[tuple], top_k: int = 5, quotas: dict = QUOTAS) -> list[str]:
    """Select tickers from (ticker, sector, probability) tuples, highest probability first."""
    ranked = sorted(scores, key=lambda score: (-score[2], score[0]))
    remaining_quotas, selected = dict(quotas), set()
    for ticker, sector, _ in ranked:
        if remaining_quotas.get(sector, 0) > 0:
            remaining_quotas[sector] -= 1
            selected.add(ticker)
    for ticker, _, _ in ranked:
        if len(selected) < top_k:
            selected.add(ticker)
    return [ticker for ticker, _, _ in ranked if ticker in selected]


def score_day(df: pd.DataFrame, model: ReferenceModel, as_of_date) -> pd.DataFrame:
    """Return one day's rows with ``predicted_probability`` and ``is_pick`` added."""
    scored_df = df[df["date"] == as_of_date]
    scored_df = scored_df.assign(
        as_of_date=as_of_date, predicted_probability=model.probability(scored_df)
    )
    scores = scored_df[["ticker", "sector", "predicted_probability"]].itertuples(
        index=False
    )
    return scored_df.assign(is_pick=scored_df["ticker"].isin(pick(list(scores))))


def backtest(df: pd.DataFrame) -> pd.DataFrame:
    records = []
    for as_of_date, model in fit_backtest_models(df).items():
        scored_df = score_day(df, model, as_of_date)
        outcomes = scored_df.loc[
            scored_df["is_pick"] & scored_df["target"].isin([0, 1]), "target"
        ]
        records.append(
            (
                as_of_date,
                outcomes.mean(),
                outcomes.max(),
                len(scored_df),
                model.positive_rate,
            )
        )
    columns = [
        "as_of_date",
        "precision_at_5",
        "hit_rate",
        "num_tickers_scored",
        "positive_rate",
    ]
    return pd.DataFrame(records, columns=columns)
