"""Training and scoring of one model per watch list, for many small lists and a few huge ones.

List sizes are computed first. Each small list is fitted in a single task, thousands in parallel.
Large lists are fitted in distributed passes, so their rows are never gathered in one task.
The joins handle skew from both tickers that are on most lists and lists that have most tickers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.frames import create_literal_df, materialize
from candlemill.model.fitted import Model
from candlemill.model.folds import FIRST_MODEL, LAST_MODEL, Fold
from candlemill.model.inputs import available_inputs, clean_inputs, label
from candlemill.model.logistic import NewtonSolver, Scaling, loss_sums
from candlemill.model.scoring import apply_joined_models
from candlemill.model.training import MODELS_AT_ONCE, fit_model_batch, log_fit_warnings
from candlemill.operators.hot_keys import join_lookup
from candlemill.operators.picks import flag_picks
from candlemill.schemas import DATE, FLAG, INT, LIST_MODEL, LONG, schema
from candlemill.settings import DEFAULTS, Settings

# Maximum number of training rows to fit in a single task (a matrix of about 11 MB).
ROWS_PER_TASK = 100_000

# Approximate number of lists that a ticker's rows are joined to in each salt bucket.
LISTS_PER_SALT = 1000

NUMBERED_LIST_SCHEMA = schema(
    list_id=LONG, as_of_date=DATE, **{FIRST_MODEL: INT, LAST_MODEL: INT}
)
FIT_RESULT_SCHEMA = StructType([*LIST_MODEL, *schema(converged=FLAG, failed=FLAG)])


def score_lists(
    features_df: DataFrame,
    members_df: DataFrame,
    settings: Settings = DEFAULTS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Score each list's last day with a model trained on its tickers' history, and flag its picks.

    ``features_df`` has one row per ticker and date, ``members_df`` one per ``list_id`` and ticker.
    Lists whose training set is missing a class are omitted. Failed fits are logged and also
    omitted. ``rows_per_task`` does not affect the result.
    """
    cleaned_df = clean_inputs(features_df)
    inputs = available_inputs(cleaned_df)
    projected_df = cleaned_df.select(
        "ticker", "date", "sector", label().alias("target"), *inputs
    )
    history_df, members_df = _salt_join_inputs(projected_df, members_df)
    lists_df = materialize(_find_trainable_lists(history_df, members_df))
    is_small = F.col("train_rows") <= rows_per_task
    max_iterations = settings.model.max_iterations

    as_of_dates_df = lists_df.where(is_small).select("list_id", "as_of_date")
    small_df = _join_list_members(
        join_lookup(members_df, as_of_dates_df, ["list_id"], ["ticker"]), history_df
    )
    scoring_dfs = [
        _join_models_to_last_day(
            small_df,
            _fit_in_tasks(_filter_training_rows(small_df), inputs, max_iterations),
        )
    ]
    scoring_dfs += _fit_large_lists(
        lists_df.where(~is_small), history_df, members_df, inputs, max_iterations
    )

    scores_df = apply_joined_models(
        reduce(DataFrame.unionByName, scoring_dfs), inputs
    ).select(
        "list_id",
        "ticker",
        "as_of_date",
        "sector",
        "train_rows",
        "predicted_probability",
    )
    return flag_picks(scores_df, ["list_id"], settings.picks)


def _salt_join_inputs(
    history_df: DataFrame, members_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize both sides of the ticker join, salting each ticker according to its list count.

    The join fans out rows, which Spark's skew detection would miss because it uses input sizes.
    """
    num_salts = F.ceil(F.count("*") / LISTS_PER_SALT).alias("salts")
    salt_counts_df = materialize(members_df.groupBy("ticker").agg(num_salts))
    salt = F.pmod(F.xxhash64("list_id"), "salts").alias("salt")
    members_df = members_df.join(salt_counts_df, "ticker").select(
        "list_id", "ticker", salt
    )
    return materialize(history_df.join(salt_counts_df, "ticker")), materialize(
        members_df
    )


def _find_trainable_lists(history_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return the last date and class counts of each list whose training set has both classes.

    Uses per-ticker aggregates to avoid joining each list to all of its rows.
    """
    ticker_stats_df = history_df.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        F.max_by("target", "date").alias("last_target"),
        F.count("target").alias("labelled"),
        F.count_if(F.col("target") == 1).alias("hits"),
    )
    by_last_date_df = (
        members_df.join(materialize(ticker_stats_df), "ticker")
        .groupBy("list_id", "last_date")
        .agg(
            F.count("*").alias("tickers"),
            F.sum("labelled").alias("labelled"),
            F.sum("hits").alias("hits"),
            F.count("last_target").alias("last_labelled"),
            F.count_if(F.col("last_target") == 1).alias("last_hits"),
        )
    )
    lists_df = by_last_date_df.groupBy("list_id").agg(
        F.max("last_date").alias("as_of_date"),
        F.max_by("tickers", "last_date").alias("test_rows"),
        (F.sum("labelled") - F.max_by("last_labelled", "last_date")).alias(
            "train_rows"
        ),
        (F.sum("hits") - F.max_by("last_hits", "last_date")).alias("positives"),
    )
    return lists_df.where(F.col("positives").between(1, F.col("train_rows") - 1))


def _join_list_members(members_df: DataFrame, history_df: DataFrame) -> DataFrame:
    replicated_df = history_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return replicated_df.join(members_df, ["ticker", "salt"]).drop("salt", "salts")


def _filter_training_rows(list_rows_df: DataFrame) -> DataFrame:
    return list_rows_df.where(
        (F.col("date") < F.col("as_of_date")) & F.isnotnull("target")
    )


def _join_models_to_last_day(
    list_rows_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    last_day_df = list_rows_df.where(F.col("date") == F.col("as_of_date")).drop(
        FIRST_MODEL, LAST_MODEL
    )
    return last_day_df.join(models_df, ["list_id", "as_of_date"])


def _fit_in_tasks(
    train_df: DataFrame, inputs: Sequence[str], max_iterations: int
) -> DataFrame:
    arrow_schema = to_arrow_schema(FIT_RESULT_SCHEMA)

    def fit_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        list_id, as_of_date = (part.as_py() for part in key)
        target = table["target"].to_numpy()
        values = np.stack([table[name].to_numpy() for name in inputs])
        scaling = Scaling.of(values)
        design_matrix = scaling.design(values)
        solver = NewtonSolver(len(inputs), max_iterations)
        while not solver.finished:
            solver.advance(
                loss_sums(design_matrix, target, target.mean(), solver.point)
            )
        counts = {"train_rows": len(target), "positives": int(target.sum())}
        model = Model.found_by(solver, scaling, inputs, as_of_date=as_of_date, **counts)
        status = {"converged": solver.converged, "failed": solver.failed}
        return pa.Table.from_pylist(
            [{"list_id": list_id, **asdict(model), **status}], arrow_schema
        )

    projected_df = train_df.select("list_id", "as_of_date", "target", *inputs)
    models_df = materialize(
        projected_df.groupBy("list_id", "as_of_date").applyInArrow(
            fit_group, FIT_RESULT_SCHEMA
        )
    )
    failed = F.col("failed")
    unconverged = ~F.col("converged") & ~failed
    log_fit_warnings(
        *models_df.select(F.count_if(unconverged), F.count_if(failed)).first()
    )
    return models_df.where(~failed).select(LIST_MODEL.names)


def _fit_large_lists(
    lists_df: DataFrame,
    history_df: DataFrame,
    members_df: DataFrame,
    inputs: Sequence[str],
    max_iterations: int,
) -> Iterator[DataFrame]:
    """Fit lists in bounded batches, yielding each batch's last-day rows joined to their models."""
    spark = history_df.sparkSession
    for batch in _iter_list_batches(lists_df):
        index_records = [
            {**entry.asDict(), FIRST_MODEL: model_idx, LAST_MODEL: model_idx}
            for model_idx, entry in enumerate(batch)
        ]
        index_df = F.broadcast(
            create_literal_df(spark, index_records, NUMBERED_LIST_SCHEMA)
        )
        list_rows_df = materialize(
            _join_list_members(members_df.join(index_df, "list_id"), history_df)
        )
        models = fit_model_batch(
            _filter_training_rows(list_rows_df),
            list(map(_row_to_fold, batch)),
            inputs,
            max_iterations,
        )
        model_records = [
            {"list_id": batch[i].list_id, **asdict(model)}
            for i, model in models.items()
        ]
        yield _join_models_to_last_day(
            list_rows_df,
            F.broadcast(create_literal_df(spark, model_records, LIST_MODEL)),
        )


def _iter_list_batches(lists_df: DataFrame) -> Iterator[list[Row]]:
    remaining_df = lists_df
    while batch := remaining_df.orderBy("list_id").take(MODELS_AT_ONCE):
        yield batch
        remaining_df = lists_df.where(F.col("list_id") > batch[-1].list_id)


def _row_to_fold(entry: Row) -> Fold:
    return Fold(entry.as_of_date, entry.test_rows, entry.train_rows, entry.positives)
