"""DuckDB SQL equivalents of the :mod:`candlemill.queries.quality` queries."""

from candlemill.queries.shared_sql import not_nan
from candlemill.schemas import OHLC

_BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]
_PICK_COLUMNS = ["ticker", "predicted_probability", "rank", "as_of_date"]
_NULL_COUNTS = ", ".join(f"count(*) - count({not_nan(name)})" for name in OHLC)

NEGATIVE_VOLUME = "coalesce(volume < 0, false)"
NULL_PRICE = " OR ".join(f"{not_nan(name)} IS NULL" for name in OHLC)
HIGH_BELOW_LOW = f"coalesce({not_nan('high')} < {not_nan('low')}, false)"


def _check_result_sql(
    check_name: str, observed: str, label: str, at_least: int | None = None
) -> str:
    condition, suffix = (
        ("= 0", "") if at_least is None else (f">= {at_least}", f", {at_least} needed")
    )
    return f"""struct_pack(check_name := '{check_name}', passed := ({observed}) {condition},
        observed := ({observed})::BIGINT, message := ({observed}) || ' {label}{suffix}')"""


def _count_columns_sql(table: str, condition: str) -> str:
    columns_sql = f"SELECT lower(column_name) AS name FROM (DESCRIBE {table})"
    return f"(SELECT count(*) FROM ({columns_sql}) WHERE {condition})"


def _check_required_columns(check_name: str, table: str, columns: list[str]) -> str:
    missing_count_sql = (
        f"{len(columns)} - {_count_columns_sql(table, f'name IN {columns}')}"
    )
    return _check_result_sql(check_name, missing_count_sql, "missing columns")


def _count_outside_unit_range(column: str) -> str:
    return f"count(*) FILTER ({not_nan(column)} NOT BETWEEN 0 AND 1)"


def _quality_report_sql(source: str, group_by: str, *checks: str) -> str:
    results_sql = f"SELECT {group_by}, [{', '.join(checks)}] AS findings FROM {source} GROUP BY {group_by}"
    return (
        f"SELECT {group_by}, unnest(findings, recursive := true) FROM ({results_sql})"
    )


_NO_NEGATIVE_VOLUME = _check_result_sql(
    "no_negative_volume", "count(*) FILTER (volume < 0)", "rows with negative volume"
)
_NO_DUPLICATE_BARS = _check_result_sql(
    "no_duplicate_ticker_date",
    "count(*) - count(DISTINCT (ticker, date))",
    "rows repeat a ticker and date",
)

_PRICE_CHECK_RESULTS = _quality_report_sql(
    "price_bars",
    "dt",
    _check_required_columns("required_columns", "price_bars", _BAR_COLUMNS),
    _NO_NEGATIVE_VOLUME,
    _NO_DUPLICATE_BARS,
    _check_result_sql("ohlc_non_null", f"list_sum([{_NULL_COUNTS}])", "missing prices"),
    _check_result_sql(
        "high_gte_low",
        f"count(*) FILTER ({HIGH_BELOW_LOW})",
        "rows with high below low",
    ),
    _check_result_sql("minimum_rows", "count(*)", "rows", at_least=10),
)

DQ_BRONZE_PRICES = f"""
SELECT dt, check_name, passed, observed,
    CASE WHEN check_name = 'ohlc_non_null' THEN counts END AS null_counts, message
FROM ({_PRICE_CHECK_RESULTS})
JOIN (SELECT dt, [{_NULL_COUNTS}] AS counts FROM price_bars GROUP BY dt) USING (dt)
WHERE check_name <> 'high_gte_low' OR list_sum(counts) = 0
"""

DQ_SILVER_FEATURES = _quality_report_sql(
    "(SELECT *, count(*) OVER (PARTITION BY dt, ticker) AS own_rows FROM feature_archive)",
    "dt",
    _check_required_columns("required_columns", "feature_archive", _BAR_COLUMNS),
    _check_result_sql(
        "feature_columns_exist",
        _count_columns_sql(
            "feature_archive", "regexp_matches(name, '^(rsi|atr|sma|vol_spike|return)')"
        ),
        "indicators",
        at_least=5,
    ),
    _NO_DUPLICATE_BARS,
    _check_result_sql(
        "sufficient_lookback",
        "count(DISTINCT ticker) FILTER (own_rows < 60)",
        "tickers with under 60 rows",
    ),
    _NO_NEGATIVE_VOLUME,
)

DQ_SHORT_HISTORIES = """
SELECT dt, ticker, count(*) AS row_count FROM feature_archive GROUP BY ALL HAVING count(*) < 60
"""

DQ_GOLD_PREDICTIONS = _quality_report_sql(
    """(SELECT *, count(*) OVER (PARTITION BY list_id, dt, as_of_date) AS day_rows
        FROM pick_history)""",
    "list_id, dt",
    _check_required_columns("required_columns", "pick_history", _PICK_COLUMNS),
    _check_result_sql(
        "no_duplicate_ranks",
        "count(as_of_date) - count(DISTINCT (as_of_date, rank)) FILTER (as_of_date IS NOT NULL)",
        "repeated ranks",
    ),
    _check_result_sql(
        "probability_range",
        _count_outside_unit_range("predicted_probability"),
        "probabilities outside 0 to 1",
    ),
    _check_result_sql(
        "top_k_picks",
        "count(DISTINCT as_of_date) FILTER (day_rows < 5)",
        "days with under 5 picks",
    ),
)

DQ_GOLD_METRICS = _quality_report_sql(
    "metric_history",
    "list_id, dt",
    _check_required_columns("required_columns", "metric_history", ["as_of_date"]),
    _check_required_columns(
        "metric_columns", "metric_history", ["precision_at_5", "hit_rate"]
    ),
    *(
        _check_result_sql(
            f"{name}_range", _count_outside_unit_range(name), "values outside 0 to 1"
        )
        for name in ("precision_at_5", "hit_rate")
    ),
)

DQ_SUMMARY = f"""
WITH findings AS (
    SELECT 'bronze/prices' AS layer, dt, check_name, passed FROM ({DQ_BRONZE_PRICES})
    UNION ALL SELECT 'silver/features', dt, check_name, passed FROM ({DQ_SILVER_FEATURES})
    UNION ALL SELECT 'gold/predictions', dt, check_name, passed FROM ({DQ_GOLD_PREDICTIONS})
    UNION ALL SELECT 'gold/model_metrics', dt, check_name, passed FROM ({DQ_GOLD_METRICS})
),
verdicts AS (SELECT layer, dt, check_name, bool_and(passed) AS passed FROM findings GROUP BY ALL)
SELECT layer, dt, count(*) AS checks, count(*) FILTER (passed) AS checks_passed,
    coalesce(list(check_name ORDER BY check_name) FILTER (NOT passed), []) AS failed_checks,
    bool_and(passed) AS all_passed,
    '[' || upper(layer) || '] Validation: ' || checks_passed || '/' || checks
        || ' checks passed — '
        || CASE WHEN all_passed THEN 'ALL PASSED' ELSE (checks - checks_passed) || ' FAILED' END
        AS summary
FROM verdicts GROUP BY layer, dt
"""

DQ_BAD_BARS = f"""
SELECT DISTINCT bar_id, ticker, date, dt, {NEGATIVE_VOLUME} AS negative_volume,
    {NULL_PRICE} AS null_price, {HIGH_BELOW_LOW} AS high_below_low,
    count(*) OVER (PARTITION BY dt, ticker, date) > 1 AS repeated_key
FROM price_bars QUALIFY negative_volume OR null_price OR high_below_low OR repeated_key
"""
