"""DuckDB reference SQL for :mod:`candlemill.queries.features`."""

from candlemill.queries.ingest_sql import DOWNLOADED_BARS
from candlemill.queries.shared_sql import (
    BARS_CTE,
    IN_LOOKBACK,
    LATEST_RUN_DATE,
    FINITE_OHLCV_COLUMNS,
    PROFILE_CTES,
    build_indicators_cte,
)
from candlemill.schemas import INDICATORS

_INDICATOR_CTES = f"WITH {BARS_CTE}, {build_indicators_cte('bars')}"

FEAT_VOLUME = f"""
{_INDICATOR_CTES} SELECT ticker, date, vol_avg_5d, vol_avg_20d, vol_spike_ratio FROM indicators
"""

FEAT_ATR = f"{_INDICATOR_CTES} SELECT ticker, date, true_range, atr_14d, atr_pct FROM indicators"

FEAT_RETURNS = f"""
{_INDICATOR_CTES} SELECT ticker, date, daily_return, return_1d, return_3d, return_5d FROM indicators
"""

FEAT_VOLATILITY = (
    f"{_INDICATOR_CTES} SELECT ticker, date, volatility_20d FROM indicators"
)

FEAT_RSI = f"{_INDICATOR_CTES} SELECT ticker, date, rsi_14d FROM indicators"

FEAT_SMA = f"""
{_INDICATOR_CTES}
SELECT ticker, date, sma_5d, sma_10d, sma_20d, sma_50d,
    price_vs_sma5, price_vs_sma20, price_vs_sma50
FROM indicators
"""

FEAT_GAP_RANGE = f"""
{_INDICATOR_CTES} SELECT ticker, date, gap, intraday_range, intraday_range_pct FROM indicators
"""

LABEL_NEXT_DAY_MOVE = f"""
{_INDICATOR_CTES} SELECT ticker, date, next_date, next_move, target FROM indicators
"""

FEAT_CUSTOM_SETTINGS = f"""
WITH {BARS_CTE}, {build_indicators_cte("bars", windows=(3, 7, 15, 30, 9, 10), move=0.5)}
SELECT ticker, date, sma_5d AS sma_short, sma_10d AS sma_medium, sma_20d AS sma_long,
    sma_50d AS sma_extra_long, vol_avg_20d AS vol_avg_long, volatility_20d AS volatility,
    return_5d AS return_short, rsi_14d AS rsi, atr_14d AS atr, target
FROM indicators WHERE bar_count >= 40 AND usable
"""

CORE_FEATURE_DROPOUT = f"""
{_INDICATOR_CTES}
SELECT ticker, count(*) AS bars, count(*) FILTER (bar_no <= 19) AS warmup_rows,
    count(*) FILTER (bar_no > 19 AND atr_14d + sma_20d + vol_avg_20d IS NULL) AS missing_rows,
    count(*) FILTER (atr_14d + sma_20d + vol_avg_20d IS NOT NULL AND NOT usable) AS no_loss_rows,
    count(*) FILTER (usable) AS kept_rows, last(usable ORDER BY date) AS last_bar_kept
FROM indicators GROUP BY ticker
"""

LABEL_RATE_BY_PRICE_BAND = f"""
{_INDICATOR_CTES}
SELECT CASE WHEN close >= 100 THEN 100 WHEN close >= 50 THEN 50 WHEN close >= 20 THEN 20
        WHEN close >= 5 THEN 5 ELSE 0 END AS band_from,
    count(*) AS bars, avg((next_move >= 1)::INT) AS dollar_rate,
    avg((next_move / next_open >= 0.02::DOUBLE)::INT) AS percent_rate
FROM indicators WHERE close > 0 AND next_open > 0 AND next_move IS NOT NULL GROUP BY ALL
"""

SILVER_WITH_NEXT_BAR = f"""
WITH {BARS_CTE}, {PROFILE_CTES},
recent AS (SELECT * FROM bars WHERE {IN_LOOKBACK}),
{build_indicators_cte("recent")}
SELECT indicators.*, name, sector, industry, {LATEST_RUN_DATE} AS dt
FROM indicators LEFT JOIN universe USING (ticker)
WHERE bar_count >= 60 AND usable AND (in_universe OR NOT EXISTS (SELECT 1 FROM universe))
"""

SILVER_FEATURES_JOB = f"""
SELECT ticker, date, open, high, low, close, volume, {", ".join(INDICATORS)}, target,
    name, sector, industry, dt
FROM ({SILVER_WITH_NEXT_BAR})
"""

SILVER_FROM_DOWNLOADS = f"""
WITH {PROFILE_CTES},
downloaded AS ({DOWNLOADED_BARS}),
members AS (
    SELECT DISTINCT d.dt, ticker, name, sector, industry
    FROM downloaded d JOIN profiles USING (ticker) WHERE in_universe
),
recent AS (
    SELECT * FROM downloaded WHERE date BETWEEN dt - 180 AND dt - 1
    QUALIFY row_number() OVER (PARTITION BY dt, ticker, date ORDER BY row_no DESC) = 1
),
{build_indicators_cte("recent", series="dt, ticker")}
SELECT i.*, name, sector, industry FROM indicators i LEFT JOIN members m USING (dt, ticker)
WHERE bar_count >= 60 AND usable AND (m.ticker IS NOT NULL OR i.dt NOT IN (SELECT dt FROM members))
"""

SILVER_BACKFILL = f"""
WITH {PROFILE_CTES},
runs AS (SELECT DISTINCT dt AS run FROM price_bars ORDER BY run DESC LIMIT 5),
known_bars AS (
    SELECT run, ticker, date, {FINITE_OHLCV_COLUMNS}
    FROM price_bars JOIN runs ON dt <= run AND date BETWEEN run - 180 AND run - 1
    QUALIFY row_number() OVER (PARTITION BY run, ticker, date ORDER BY bar_id DESC) = 1
),
members AS (
    SELECT run, ticker FROM screened p JOIN runs ON dt <= run
    WHERE EXISTS (SELECT 1 FROM price_bars b WHERE b.ticker = p.ticker AND b.dt <= run)
    QUALIFY row_number() OVER (PARTITION BY run, ticker ORDER BY profile_id DESC) = 1
        AND in_universe
),
{build_indicators_cte("known_bars", series="run, ticker")}
SELECT run AS dt, ticker, count(*) AS feature_rows, count(*) FILTER (target = 1) AS positives,
    min(date) AS first_date, max(date) AS last_date, last(close ORDER BY date) AS close,
    last(rsi_14d ORDER BY date) AS rsi_14d, last(sma_20d ORDER BY date) AS sma_20d
FROM indicators i
WHERE bar_count >= 60 AND usable AND (run NOT IN (SELECT run FROM members)
    OR EXISTS (SELECT 1 FROM members m WHERE m.run = i.run AND m.ticker = i.ticker))
GROUP BY run, ticker
"""
