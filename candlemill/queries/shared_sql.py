"""Shared DuckDB SQL fragments for the ``*_sql`` modules, mostly CTEs.

They deliberately use full-partition windows and correlated subqueries, so that they serve as an
independent reference for the Spark plans. Each input table is a view of the same name.
"""

from __future__ import annotations


def finite(expr: str) -> str:
    """Build an expression that replaces NaN and infinities with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def not_nan(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def finite_columns(*names: str) -> str:
    """Build a select list that replaces NaN and infinities with null in each column."""
    return ", ".join(f"{finite(name)} AS {name}" for name in names)


def rolling(agg_func: str, expr: str, length: int, series: str) -> str:
    """Build a rolling aggregate that is null unless the window has ``length`` non-null values."""
    window = f"(PARTITION BY {series} ORDER BY date ROWS {length - 1} PRECEDING)"
    is_full_window = f"count({expr}) OVER {window} = {length}"
    return f"CASE WHEN {is_full_window} THEN {agg_func}({expr}) OVER {window} END"


def build_indicators_cte(
    bars_table: str,
    series: str = "ticker",
    windows: tuple[int, ...] = (5, 10, 20, 50, 14, 14),
    move: float = 1.0,
) -> str:
    """Build the ``indicators`` CTE: each bar with its indicators, label and row number."""
    short, medium, long, extra_long, rsi, atr = windows
    return f"""
neighbours AS (
    SELECT *, lag(close) OVER w AS previous,
        close / nullif(lag(close) OVER w, 0) - 1 AS return_1d,
        close / nullif(lag(close, 3) OVER w, 0) - 1 AS return_3d,
        close / nullif(lag(close, {short}) OVER w, 0) - 1 AS return_5d,
        lead(date) OVER w AS next_date, lead(high - open) OVER w AS next_move,
        lead(open) OVER w AS next_open, lead(close) OVER w AS next_close,
        row_number() OVER w AS bar_no, count(*) OVER (PARTITION BY {series}) AS bar_count
    FROM {bars_table} WINDOW w AS (PARTITION BY {series} ORDER BY date)
),
steps AS (
    SELECT *, greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range,
        CASE WHEN close > previous THEN close - previous ELSE 0 END AS gain,
        CASE WHEN close < previous THEN previous - close ELSE 0 END AS loss
    FROM neighbours
),
rolled AS (
    SELECT *,
        {rolling("avg", "volume", short, series)} AS vol_avg_5d,
        {rolling("avg", "volume", long, series)} AS vol_avg_20d,
        {rolling("avg", "close", short, series)} AS sma_5d,
        {rolling("avg", "close", medium, series)} AS sma_10d,
        {rolling("avg", "close", long, series)} AS sma_20d,
        {rolling("avg", "close", extra_long, series)} AS sma_50d,
        {rolling("stddev_samp", "return_1d", long, series)} AS volatility_20d,
        {rolling("avg", "true_range", atr, series)} AS atr_14d,
        {rolling("avg", "gain", rsi, series)} AS mean_gain,
        {rolling("avg", "loss", rsi, series)} AS mean_loss
    FROM steps
),
indicators AS (
    SELECT *, return_1d AS daily_return,
        volume / nullif(vol_avg_20d, 0) AS vol_spike_ratio,
        atr_14d / nullif(close, 0) AS atr_pct,
        100 - 100 / (1 + mean_gain / nullif(mean_loss, 0)) AS rsi_14d,
        close / nullif(sma_5d, 0) - 1 AS price_vs_sma5,
        close / nullif(sma_20d, 0) - 1 AS price_vs_sma20,
        close / nullif(sma_50d, 0) - 1 AS price_vs_sma50,
        (open - previous) / nullif(previous, 0) AS gap,
        high - low AS intraday_range,
        (high - low) / nullif(open, 0) AS intraday_range_pct,
        CASE WHEN next_date IS NULL THEN NULL WHEN next_move >= {move} THEN 1 ELSE 0 END::DOUBLE
            AS target,
        rsi_14d + atr_14d + sma_20d + vol_avg_20d IS NOT NULL AS usable
    FROM rolled
)"""


def build_picks_cte(cte_name: str, top_k: int = 5, quotas: bool = True) -> str:
    """Build a CTE that adds the ``by_quota`` and ``is_pick`` flags to ``scores``."""
    quota_expr = """CASE sector WHEN 'Technology' THEN 2 WHEN 'Healthcare' THEN 2
        WHEN 'Communication Services' THEN 1 ELSE 0 END"""
    return f"""
{cte_name} AS (
    SELECT *, by_quota OR
        row_number() OVER (PARTITION BY list_id, as_of_date, by_quota {ORDER_BY_PROBABILITY})
        <= {top_k} - sum(by_quota::INT) OVER (PARTITION BY list_id, as_of_date) AS is_pick
    FROM (
        SELECT *, row_number() OVER (PARTITION BY list_id, as_of_date, sector {ORDER_BY_PROBABILITY})
            <= {quota_expr if quotas else 0} AS by_quota
        FROM scores
    )
)"""


ORDER_BY_PROBABILITY = "ORDER BY predicted_probability DESC, ticker"
LATEST_RUN_DATE = "(SELECT max(dt) FROM price_bars)"
IN_LOOKBACK = f"date BETWEEN {LATEST_RUN_DATE} - 180 AND {LATEST_RUN_DATE} - 1"
FINITE_OHLCV_COLUMNS = finite_columns("open", "high", "low", "close", "volume")

BARS_CTE = f"""
bars AS (
    SELECT ticker, date, {FINITE_OHLCV_COLUMNS} FROM price_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1
)"""

IS_COMMON_STOCK_SYMBOL = """(ticker <> '' AND NOT regexp_matches(ticker, '[/^-]')
    AND right(ticker, 1) NOT IN ('W', 'R', 'U', 'P'))"""

MARKET_CAP_EXPR = f"""
CASE WHEN regexp_full_match(market_cap, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
    THEN {finite("try_cast(market_cap AS DOUBLE)")} END"""

PROFILE_CTES = f"""
screened AS (
    SELECT *, coalesce(quote_type IN ('EQUITY', ''), false) AS quote_type_ok,
        {IS_COMMON_STOCK_SYMBOL} AND NOT regexp_matches(
            lower(coalesce(name, '')), ' (warrant|right|unit|preferred)') AS instrument_ok,
        coalesce(sector IN ('Technology', 'Healthcare', 'Communication Services')
            OR industry IN ('Electronic Gaming & Multimedia', 'Interactive Media & Services'),
            false) AS sector_ok,
        coalesce(exchange, '') IN ('NMS', 'NGM', 'NCM', 'NAS', 'NASDAQ', '') AS exchange_ok,
        quote_type_ok AND instrument_ok AND sector_ok AND exchange_ok AS in_universe
    FROM ticker_profiles
),
profiles AS (
    SELECT * FROM screened
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY profile_id DESC) = 1
),
snapshots AS (
    SELECT * FROM screened
    QUALIFY row_number() OVER (PARTITION BY dt, ticker ORDER BY profile_id DESC) = 1
),
universe AS (
    SELECT * FROM profiles WHERE in_universe AND ticker IN (SELECT ticker FROM price_bars)
)"""

SCORE_CTES = """
current_scores AS (
    SELECT * FROM (
        SELECT * REPLACE (coalesce(as_of_date, dt) AS as_of_date), as_of_date IS NULL AS backfilled
        FROM score_history
    )
    QUALIFY row_number() OVER (
        PARTITION BY list_id, as_of_date, ticker ORDER BY dt DESC, score_id DESC) = 1
),
scores AS (SELECT * FROM current_scores WHERE isfinite(predicted_probability))"""

PUBLISHED_PICKS_CTE = """
published AS (
    SELECT * FROM (SELECT * REPLACE (coalesce(as_of_date, dt) AS as_of_date) FROM pick_history)
    QUALIFY row_number() OVER (
        PARTITION BY list_id, as_of_date, ticker ORDER BY dt DESC, pick_id DESC) = 1
)"""

METRICS_CTE = f"""
metrics AS (
    SELECT list_id, as_of_date, num_tickers_scored,
        {finite_columns("precision_at_5", "hit_rate", "positive_rate")}
    FROM metric_history
    QUALIFY row_number() OVER (
        PARTITION BY list_id, as_of_date ORDER BY dt DESC, metric_id DESC) = 1
)"""
