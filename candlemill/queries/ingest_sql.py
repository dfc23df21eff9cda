"""DuckDB reference SQL for :mod:`candlemill.queries.ingest`."""

from candlemill.queries.shared_sql import IS_COMMON_STOCK_SYMBOL, FINITE_OHLCV_COLUMNS

_RESPONSE_CTES = """
responses AS (
    SELECT * FROM quote_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
),
requests AS (
    SELECT dt, ticker, count(DISTINCT response_id) AS attempts,
        count(DISTINCT response_id) FILTER (error_text IS NOT NULL) AS failed_attempts,
        min(response_id) FILTER (error_text IS NULL) AS response_id
    FROM (SELECT dt, response_id, error_text, unnest(requested) AS ticker FROM responses)
    WHERE ticker IS NOT NULL GROUP BY dt, ticker
),
heads AS (
    SELECT response_id, len(requested) = 1 AS single, unnest(col_heads).symbol AS symbol,
        lower(unnest(col_heads).field) AS field, generate_subscripts(col_heads, 1) AS place
    FROM responses
),
layouts AS (
    SELECT dt, ticker, response_id, single,
        min(place) FILTER (field = 'open') AS o, min(place) FILTER (field = 'high') AS h,
        min(place) FILTER (field = 'low') AS l, min(place) FILTER (field = 'close') AS c,
        min(place) FILTER (field = 'volume') AS v
    FROM requests r JOIN heads USING (response_id)
    WHERE single OR symbol = ticker OR (symbol = upper(ticker) AND NOT EXISTS (
        SELECT 1 FROM heads same WHERE same.response_id = r.response_id AND same.symbol = r.ticker))
    GROUP BY ALL
)"""

DOWNLOADED_BARS = f"""
WITH {_RESPONSE_CTES},
days AS (
    SELECT response_id, unnest(day_rows).stamp AS stamp, unnest(day_rows).cells AS cells,
        generate_subscripts(day_rows, 1) AS row_no
    FROM responses
),
cells AS (
    SELECT dt, ticker, single, row_no, try_cast(left(stamp, 10) AS DATE) AS date,
        cells[o] AS open, cells[h] AS high, cells[l] AS low, cells[c] AS close, cells[v] AS volume
    FROM layouts JOIN days USING (response_id)
    WHERE o + h + l + c + v IS NOT NULL AND regexp_matches(stamp, '^\\d{{4}}-\\d\\d-\\d\\d')
)
SELECT * EXCLUDE (single) FROM (SELECT dt, ticker, date, single, row_no, {FINITE_OHLCV_COLUMNS} FROM cells)
WHERE date IS NOT NULL AND (single OR coalesce(open, high, low, close, volume) IS NOT NULL)
"""

BRONZE_INGEST_JOB = f"SELECT * EXCLUDE (row_no) FROM ({DOWNLOADED_BARS})"

DOWNLOAD_COVERAGE = f"""
WITH {_RESPONSE_CTES}
SELECT r.dt, r.ticker, attempts, failed_attempts,
    CASE WHEN r.response_id IS NULL THEN 'failed'
        WHEN coalesce(len(day_rows), 0) = 0 THEN 'empty'
        WHEN layouts.ticker IS NULL THEN 'absent'
        WHEN o + h + l + c + v IS NULL THEN 'incomplete'
        ELSE 'delivered' END AS outcome
FROM requests r
LEFT JOIN responses ON responses.response_id = r.response_id
LEFT JOIN layouts ON layouts.dt = r.dt AND layouts.ticker = r.ticker
"""

DOWNLOAD_RETRY_PLAN = f"""
SELECT dt, ticker, outcome, attempts, row_number() OVER w AS position,
    CASE WHEN attempts < 3 THEN (row_number() OVER w + 49) // 50 END AS batch_no,
    attempts >= 3 AS exhausted
FROM ({DOWNLOAD_COVERAGE}) WHERE outcome <> 'delivered'
WINDOW w AS (PARTITION BY dt ORDER BY attempts, ticker)
"""

WATCHLIST_FIRST_SEEN = f"""
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY list_id, ticker) AS occurrences
    FROM watchlist_entries WHERE ticker <> ''
    QUALIFY row_number() OVER (PARTITION BY list_id, ticker ORDER BY entry_id) = 1
)
SELECT list_id, ticker, theme, occurrences, row_number() OVER w AS position,
    (row_number() OVER w + 49) // 50 AS batch_no, {IS_COMMON_STOCK_SYMBOL} AS is_valid
FROM mentions WINDOW w AS (PARTITION BY list_id ORDER BY entry_id)
"""

BAR_REVISION_AUDIT = f"""
WITH versions AS (SELECT DISTINCT bar_id, ticker, date, dt, {FINITE_OHLCV_COLUMNS} FROM price_bars)
SELECT ticker, date, count(*) AS versions,
    first(dt ORDER BY bar_id) AS first_dt, last(dt ORDER BY bar_id) AS last_dt,
    first(close ORDER BY bar_id) AS first_close, last(close ORDER BY bar_id) AS last_close,
    last_close / nullif(first_close, 0) AS close_ratio
FROM versions GROUP BY ticker, date
HAVING count(DISTINCT [open, high, low, close, volume]) > 1
"""

MISSING_TRADING_DAYS = """
WITH spans AS (SELECT min(date) AS since, max(date) AS till FROM price_bars GROUP BY ticker),
days AS (SELECT date, count(DISTINCT ticker) AS tickers FROM price_bars GROUP BY date),
market AS (
    SELECT date FROM days WHERE isodow(date) <= 5
        AND 2 * tickers >= (SELECT count(*) FROM spans WHERE date BETWEEN since AND till)
),
steps AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS last_seen, date AS resumed
    FROM price_bars GROUP BY ticker, date
)
SELECT ticker, last_seen, resumed, count(*) AS missing_days
FROM steps JOIN market ON last_seen < date AND date < resumed GROUP BY ALL
"""

RUN_TRADING_DATES = """
SELECT strftime(dt - CASE isodow(dt) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END, '%Y-%m-%d')
        AS trading_date,
    count(DISTINCT dt) AS runs, count(DISTINCT dt) FILTER (isodow(dt) > 5) AS weekend_runs,
    count(*) AS row_count, count(DISTINCT ticker) AS tickers
FROM price_bars GROUP BY ALL
"""
