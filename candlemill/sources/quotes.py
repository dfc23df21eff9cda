"""Unpivot the quote service's wide batch responses into long-format daily bars.

A response is a matrix: ``col_heads`` gives the symbol and field of each column, and
``day_rows`` holds one array of cells per day. Each ticker's response and column positions are
resolved from the headers alone, so the cells are unpacked once and only where needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import parse_date_prefix
from candlemill.functions.numeric import finite_or_null
from candlemill.schemas import OHLCV


def parse_headers(responses: DataFrame) -> DataFrame:
    """Return one row per response and ticker, with column ``positions`` and attempt ``outcome``.

    Jobs that need both bars and outcomes can materialize this once and reuse it for both.
    """
    outcome = (
        F.when(~F.col("has_days"), "empty")
        .when(~F.col("has_columns"), "absent")
        .when(F.array_min("positions") == 0, "incomplete")
        .otherwise("delivered")
    )
    return _explode_requested_tickers(responses).select(
        "dt", "ticker", "response_id", "failed", "positions", outcome.alias("outcome")
    )


def flatten_quotes(responses: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return one bar per run date, ticker and day row of the ticker's first successful response.

    Tickers with a missing field and rows without a valid date are skipped. Batch responses pad
    each ticker to the dates of the others, so their all-null rows are dropped. Single-ticker
    responses have no padding, so their all-null rows are kept.
    """
    headers = parse_headers(responses) if headers is None else headers
    first_responses = (
        headers.filter(~F.col("failed"))
        .groupBy("dt", "ticker")
        .agg(F.min(F.struct("response_id", "positions")).alias("answer"))
        .select("ticker", "answer.*")
    )
    # Each layout collects tickers from one request, so it is no larger than that request's row.
    layouts = (
        first_responses.filter(F.array_min("positions") > 0)
        .groupBy("response_id")
        .agg(F.collect_list(F.struct("ticker", "positions")).alias("layout"))
    )
    daily_rows = (
        responses.filter(F.col("error_text").isNull())
        .select(
            "response_id", "dt", "day_rows", _is_single_ticker_request().alias("single")
        )
        .dropDuplicates(["response_id"])
        .join(layouts, "response_id")
        .select(
            "dt", "single", "layout", F.posexplode("day_rows").alias("row_no", "day")
        )
        .withColumns(
            {"date": parse_date_prefix("day.stamp"), "cells": F.col("day.cells")}
        )
        .filter(F.col("date").isNotNull())
    )
    ohlcv_cols = {
        field: finite_or_null(F.try_element_at("cells", F.col("positions")[index]))
        for index, field in enumerate(OHLCV)
    }
    return (
        daily_rows.select("dt", "single", "row_no", "date", "cells", F.inline("layout"))
        .withColumns(ohlcv_cols)
        .filter(F.col("single") | F.coalesce(*OHLCV).isNotNull())
        .select("dt", "ticker", "date", *OHLCV, "row_no")
    )


def compute_download_outcomes(
    responses: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Return the attempt counts and download outcome per run date and requested ticker.

    ``outcome`` is 'failed' (no successful response), 'empty' (no day rows), 'absent' (no columns
    for the ticker), 'incomplete' (a field is missing) or 'delivered'.
    """
    headers = parse_headers(responses) if headers is None else headers
    attempts = headers.drop("positions").distinct()
    first_outcome = F.min_by("outcome", F.when(~F.col("failed"), F.col("response_id")))
    return attempts.groupBy("dt", "ticker").agg(
        F.count("*").alias("attempts"),
        F.count_if("failed").alias("failed_attempts"),
        F.coalesce(first_outcome, F.lit("failed")).alias("outcome"),
    )


def _is_single_ticker_request() -> Column:
    return F.array_size("requested") == 1


def _explode_requested_tickers(responses: DataFrame) -> DataFrame:
    """Return one row per response and ticker, with each field's 1-based position (0 if absent)."""

    def resolve_symbol(ticker: Column) -> Column:
        has_exact_match = F.array_contains("col_heads.symbol", ticker)
        symbol = F.when(has_exact_match, ticker).otherwise(F.upper(ticker))
        return F.struct(ticker.alias("ticker"), symbol.alias("symbol"))

    def get_ticker_field(header: Column) -> Column:
        matches_ticker = F.col("single") | (header["symbol"] == F.col("symbol"))
        return F.when(matches_ticker, F.coalesce(F.lower(header["field"]), F.lit("")))

    tickers = F.transform(
        F.array_distinct(F.array_compact("requested")), resolve_symbol
    )
    requests = responses.select(
        "dt",
        "response_id",
        "col_heads",
        F.col("error_text").isNotNull().alias("failed"),
        F.coalesce(F.array_size("day_rows.stamp") > 0, F.lit(False)).alias("has_days"),
        _is_single_ticker_request().alias("single"),
        F.inline(tickers),
    ).withColumn("fields", F.transform("col_heads", get_ticker_field))
    return requests.withColumns(
        {
            "has_columns": F.coalesce(F.exists("fields", F.isnotnull), F.lit(False)),
            "positions": F.array(
                *(F.array_position("fields", f).cast("int") for f in OHLCV)
            ),
        }
    )
