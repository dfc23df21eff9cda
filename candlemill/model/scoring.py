"""Model scoring with native column expressions, which run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.frames import create_literal_df
from candlemill.functions.numeric import sigmoid
from candlemill.model.fitted import Model
from candlemill.model.folds import LabelledHistory
from candlemill.operators.picks import rank_picks_first
from candlemill.settings import DEFAULTS, PickSettings

TIE_TOLERANCE = 1e-9


def models_to_df(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Return a DataFrame with one row per model."""
    return create_literal_df(spark, [asdict(model) for model in models], schemas.MODEL)


def coefficients(models_df: DataFrame) -> DataFrame:
    """Return one row per model and ``term``, covering each retained input and 'intercept'."""

    def build_entry(term: Column, coefficient: Column) -> Column:
        return F.struct(term.alias("term"), coefficient.alias("coefficient"))

    slopes = F.transform(
        "terms", lambda term: build_entry(term["feature"], term["coefficient"])
    )
    intercept = build_entry(F.lit("intercept"), F.col("intercept"))
    exploded_df = models_df.select("*", F.inline(F.concat(slopes, F.array(intercept))))
    return exploded_df.filter(F.isnotnull("coefficient")).drop("terms", "intercept")


def apply_joined_models(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Score rows that already have their model's ``terms`` and ``intercept`` columns.

    Adds ``log_odds``, ``predicted_probability`` and ``contributions``. An input's contribution is
    its coefficient times the imputed, standardised value, or null if the model dropped the input.
    """
    contribution_cols = {
        f"_part_{i}": F.expr(
            f"terms[{i}].coefficient * (coalesce(`{name}`, terms[{i}].fill_value)"
            f" - terms[{i}].center) / terms[{i}].spread"
        )
        for i, name in enumerate(inputs)
    }
    log_odds = sum(map(F.zeroifnull, contribution_cols), start=F.col("intercept"))
    return (
        df.withColumns(contribution_cols)
        .withColumns(
            {"contributions": F.array(*contribution_cols), "log_odds": log_odds}
        )
        .withColumn("predicted_probability", sigmoid("log_odds"))
        .drop("terms", "intercept", *contribution_cols)
    )


def apply_model(df: DataFrame, model: Model) -> DataFrame:
    """Score all rows with one model, embedding its parameters as literals in the query plan."""
    terms = F.array(
        *(
            F.struct(*map(F.lit, asdict(term).values())).cast(schemas.TERM)
            for term in model.terms
        )
    )
    df = df.withColumns({"terms": terms, "intercept": F.lit(model.intercept)})
    return apply_joined_models(df, [term.feature for term in model.terms])


def score_as_of_dates(history: LabelledHistory, models: Sequence[Model]) -> DataFrame:
    """Apply each model to the rows of its ``as_of_date``. Expects one model per date."""
    models_df = F.broadcast(models_to_df(history.rows.sparkSession, models))
    joined_df = history.rows.withColumn("as_of_date", F.col("date")).join(
        models_df, "as_of_date"
    )
    return apply_joined_models(joined_df, history.inputs)


def ranked_predictions(
    history: LabelledHistory, model: Model, pick_settings: PickSettings = DEFAULTS.picks
) -> DataFrame:
    """Score every ticker on the model's ``as_of_date`` for publication, ranking the picks first."""
    scores_df = score_as_of_dates(history, [model]).select(
        "ticker",
        "date",
        *schemas.OHLCV,
        *schemas.COMPANY_COLUMNS,
        "as_of_date",
        "predicted_probability",
    )
    return rank_picks_first(scores_df, ["as_of_date"], pick_settings).withColumns(
        {"last_close": F.col("close"), "top_features": F.lit(model.strongest_inputs())}
    )


def top_input(inputs: Sequence[str]) -> Column:
    """Return the input with the largest absolute contribution, taking the first on a near tie."""
    magnitudes = [F.abs(F.col("contributions")[i]) for i in range(len(inputs))]
    threshold = F.array_max(F.array(*magnitudes)) - TIE_TOLERANCE
    return F.coalesce(
        *(
            F.when(magnitude >= threshold, name)
            for name, magnitude in zip(inputs, magnitudes)
        )
    )


def explain_predictions(
    scored_df: DataFrame, inputs: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return each row's top inputs by absolute contribution, with a 1-based ``position``.

    Contributions that differ only by rounding error are ordered by feature name.
    """

    def build_entry(contribution: Column, feature: Column) -> Column:
        return F.struct(
            (-F.rint(F.abs(contribution) / TIE_TOLERANCE)).alias("order"),
            feature.alias("feature"),
            contribution.alias("contribution"),
        )

    entries = F.zip_with("contributions", F.lit(list(inputs)), build_entry)
    non_null_entries = F.filter(
        entries, lambda entry: entry["contribution"].isNotNull()
    )
    top_entries = F.posexplode(F.slice(F.sort_array(non_null_entries), 1, top_n)).alias(
        "place", "entry"
    )
    return (
        scored_df.select("*", top_entries)
        .select(
            "*",
            (F.col("place") + 1).alias("position"),
            "entry.feature",
            "entry.contribution",
        )
        .drop("place", "entry")
    )
