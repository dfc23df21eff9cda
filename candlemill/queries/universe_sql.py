"""DuckDB SQL equivalents of the queries in :mod:`candlemill.queries.universe`."""

from candlemill.queries.shared_sql import (
    BARS_CTE,
    IN_LOOKBACK,
    LATEST_RUN_DATE,
    MARKET_CAP_EXPR,
    PROFILE_CTES,
)

TICKER_ENRICH_JOB = f"""
WITH {PROFILE_CTES}
SELECT ticker, name, sector, industry, {MARKET_CAP_EXPR} AS market_cap, exchange, quote_type,
    {LATEST_RUN_DATE} AS dt
FROM universe
"""

MARKET_CAP_PARSE = f"""
SELECT DISTINCT profile_id, ticker, {MARKET_CAP_EXPR} AS market_cap_value,
    coalesce(market_cap_value, 0) AS market_cap_or_zero
FROM ticker_profiles
"""

UNIVERSE_SCREEN = f"""
WITH {PROFILE_CTES}
SELECT ticker, quote_type_ok, instrument_ok, sector_ok, exchange_ok, in_universe FROM profiles
"""

UNIVERSE_FUNNEL = f"""
WITH {PROFILE_CTES},
counts AS (
    SELECT dt, unnest([0, 1, 2, 3, 4]) AS step_no,
        unnest(['all', 'quote_type', 'instrument', 'sector', 'exchange']) AS step,
        unnest([
            count(*),
            count(*) FILTER (quote_type_ok),
            count(*) FILTER (quote_type_ok AND instrument_ok),
            count(*) FILTER (quote_type_ok AND instrument_ok AND sector_ok),
            count(*) FILTER (in_universe)
        ]) AS remaining
    FROM snapshots GROUP BY dt
)
SELECT *, coalesce(lag(remaining) OVER (PARTITION BY dt ORDER BY step_no) - remaining, 0) AS removed
FROM counts
"""

UNIVERSE_SECTOR_COUNTS = f"""
WITH {PROFILE_CTES}
SELECT dt, sector, count(*) AS tickers
FROM snapshots WHERE in_universe AND sector IS NOT NULL GROUP BY ALL
"""

UNIVERSE_CHANGES = f"""
WITH {PROFILE_CTES},
members AS (SELECT dt, ticker, sector FROM snapshots WHERE in_universe),
pairs AS (
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt FROM ticker_profiles GROUP BY dt
    QUALIFY previous_dt IS NOT NULL
),
involved AS (
    SELECT DISTINCT p.dt, ticker, previous_dt
    FROM pairs p JOIN members m ON m.dt IN (p.dt, p.previous_dt)
)
SELECT i.*,
    CASE WHEN a.ticker IS NULL THEN 'entered' WHEN b.ticker IS NULL THEN 'left' ELSE 'moved' END
        AS change,
    a.sector AS old_sector, b.sector AS new_sector
FROM involved i
LEFT JOIN members a ON a.dt = i.previous_dt AND a.ticker = i.ticker
LEFT JOIN members b ON b.dt = i.dt AND b.ticker = i.ticker
WHERE a.ticker IS NULL OR b.ticker IS NULL OR a.sector IS DISTINCT FROM b.sector
"""

UNIVERSE_BARS = f"""
WITH {BARS_CTE}, {PROFILE_CTES}
SELECT bars.*, name, sector, industry FROM bars LEFT JOIN universe USING (ticker)
WHERE in_universe OR NOT EXISTS (SELECT 1 FROM universe)
"""

TICKERS_WITHOUT_PROFILE = """
SELECT ticker, count(DISTINCT date) AS bars, max(date) AS last_date,
    (SELECT max(dt) FROM ticker_profiles p WHERE p.ticker = b.ticker) AS last_profile_dt
FROM price_bars b
WHERE ticker NOT IN (
    SELECT ticker FROM ticker_profiles WHERE dt = (SELECT max(dt) FROM ticker_profiles))
GROUP BY ticker
"""

LOOKBACK_ELIGIBILITY = f"""
SELECT ticker, count(DISTINCT recent) AS bars, min(recent) AS first_date, max(recent) AS last_date,
    count(DISTINCT recent) >= 60 AS eligible
FROM (SELECT ticker, CASE WHEN {IN_LOOKBACK} THEN date END AS recent FROM price_bars)
GROUP BY ticker
"""

WATCHLIST_FUNNEL = f"""
WITH {PROFILE_CTES}, histories AS ({LOOKBACK_ELIGIBILITY})
SELECT list_id, count(*) AS entries, count(DISTINCT nullif(e.ticker, '')) AS tickers,
    count(DISTINCT nullif(h.ticker, '')) AS priced, count(DISTINCT u.ticker) AS in_universe,
    count(DISTINCT u.ticker) FILTER (h.eligible) AS eligible
FROM watchlist_entries e
LEFT JOIN histories h ON h.ticker = e.ticker
LEFT JOIN universe u ON u.ticker = e.ticker
GROUP BY list_id
"""
