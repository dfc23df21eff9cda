"""DuckDB SQL equivalents of the non-approximate :mod:`candlemill.queries.reports` queries."""

from candlemill.queries.shared_sql import (
    METRICS_CTE,
    PUBLISHED_PICKS_CTE,
    SCORE_CTES,
    finite,
)

_PROBABILITY = finite("predicted_probability")
_PRECISION = finite("precision_at_5")


def _round_sql(value: str, digits: int = 3) -> str:
    return (
        f"sign({value}) * floor((abs({value}) + 1e-9) * 1e{digits} + 0.5) / 1e{digits}"
    )


REPORT_PICKS_ON_DATE = """
SELECT list_id, rank, ticker, sector, industry, predicted_probability, last_close, top_features,
    as_of_date
FROM pick_history WHERE dt = DATE '2024-06-13' AND rank <= 5
"""

REPORT_LATEST_PICKS = """
SELECT list_id, rank, ticker, sector, industry, predicted_probability, last_close, as_of_date, dt
FROM pick_history QUALIFY dt = max(dt) OVER (PARTITION BY list_id) AND rank <= 5
"""

REPORT_SECTOR_PERFORMANCE = f"""
SELECT sector, count(*) AS times_in_top5, avg({_PROBABILITY}) AS avg_probability,
    min({_PROBABILITY}) AS min_probability, max({_PROBABILITY}) AS max_probability,
    count(DISTINCT as_of_date) AS unique_days
FROM pick_history WHERE rank <= 5 GROUP BY ALL
"""

REPORT_MOST_PICKED = f"""
SELECT ticker, sector, count(*) AS times_in_top5, avg({_PROBABILITY}) AS avg_probability,
    avg({finite("last_close")}) AS avg_close_price,
    min(as_of_date) AS first_picked, max(as_of_date) AS last_picked
FROM pick_history WHERE rank <= 5 GROUP BY ALL
ORDER BY times_in_top5 DESC, ticker, sector NULLS LAST LIMIT 20
"""

REPORT_DAILY_STATS = f"""
WITH both_datasets AS (
    SELECT 'picks' AS dataset, as_of_date, {_PROBABILITY} AS p FROM pick_history
    UNION ALL SELECT 'scores', as_of_date, {_PROBABILITY} FROM score_history
)
SELECT dataset, as_of_date, count(*) AS tickers_scored,
    avg(p) AS avg_probability, max(p) AS max_probability, min(p) AS min_probability
FROM both_datasets GROUP BY dataset, as_of_date
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY as_of_date DESC NULLS LAST) <= 30
"""

REPORT_METRICS_HISTORY = f"""
WITH {METRICS_CTE}
SELECT list_id, as_of_date, {_round_sql("precision_at_5")} AS precision_at_5,
    {_round_sql("hit_rate")} AS hit_rate, num_tickers_scored,
    {_round_sql("positive_rate")} AS positive_rate
FROM metrics QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY as_of_date DESC) <= 30
"""

REPORT_METRICS_AVERAGE = f"""
WITH {METRICS_CTE}
SELECT list_id, count(*) AS unique_days_evaluated,
    {_round_sql("avg(precision_at_5)")} AS avg_precision_at_5,
    {_round_sql("avg(hit_rate)")} AS avg_hit_rate,
    {_round_sql("min(precision_at_5)")} AS min_precision,
    {_round_sql("max(precision_at_5)")} AS max_precision,
    {_round_sql("avg(num_tickers_scored)", 0)} AS avg_tickers_scored
FROM metrics GROUP BY list_id
"""

REPORT_MODEL_DRIFT = f"""
SELECT list_id,
    avg({_PRECISION}) FILTER (as_of_date >= (SELECT max(dt) - 7 FROM metric_history))
        AS last_7d_precision,
    avg({_PRECISION}) AS overall_precision,
    avg({_PRECISION}) FILTER (as_of_date >= (SELECT max(dt) - 7 FROM metric_history))
        - avg({_PRECISION}) AS drift
FROM metric_history GROUP BY list_id
"""

REPORT_FEATURE_STATS = f"""
SELECT sector, count(DISTINCT ticker) AS unique_tickers,
    avg({finite("rsi_14d")}) AS avg_rsi, avg({finite("atr_14d")}) AS avg_atr,
    avg({finite("vol_spike_ratio")}) AS avg_vol_spike,
    avg({finite("volatility_20d")}) AS avg_volatility
FROM feature_archive WHERE dt = (SELECT max(dt) FROM feature_archive) GROUP BY ALL
"""

DASH_AVAILABLE_DATES = """
SELECT list_id, day AS as_of_date,
    row_number() OVER (PARTITION BY list_id ORDER BY day DESC) AS position,
    count(DISTINCT dt) AS runs
FROM (SELECT list_id, dt, coalesce(as_of_date, dt) AS day FROM pick_history) GROUP BY list_id, day
"""

DASH_PICK_TABLE = f"""
WITH {PUBLISHED_PICKS_CTE}
SELECT list_id, as_of_date, ticker, rank, sector, industry, predicted_probability, last_close,
    top_features
FROM published
"""

DASH_KPIS = f"""
WITH {PUBLISHED_PICKS_CTE}, {SCORE_CTES}, {METRICS_CTE}
SELECT list_id, as_of_date,
    (SELECT count(*) FROM current_scores s
        WHERE s.list_id = p.list_id AND s.as_of_date = p.as_of_date) AS tickers_scored,
    max({_PROBABILITY}) AS top_probability,
    (SELECT count(*) FROM metrics m WHERE m.list_id = p.list_id) AS days_evaluated,
    (SELECT avg(precision_at_5) FROM metrics m WHERE m.list_id = p.list_id) AS avg_precision,
    (SELECT max(precision_at_5) FROM metrics m WHERE m.list_id = p.list_id) AS best_precision,
    (SELECT avg(hit_rate) FROM metrics m WHERE m.list_id = p.list_id) AS avg_hit_rate
FROM published p GROUP BY list_id, as_of_date
"""

DASH_PROBABILITY_HISTOGRAM = f"""
WITH {SCORE_CTES},
binned AS (
    SELECT list_id, as_of_date, ticker, least(floor(predicted_probability * 30), 29)::INT AS bin_no
    FROM scores WHERE predicted_probability BETWEEN 0 AND 1
),
grid AS (
    SELECT *, unnest(range(30))::INT AS bin_no
    FROM (SELECT DISTINCT list_id, as_of_date FROM binned)
)
SELECT list_id, as_of_date, bin_no, bin_no / 30 AS bin_from, count(ticker) AS tickers
FROM grid LEFT JOIN binned USING (list_id, as_of_date, bin_no) GROUP BY ALL
"""

DASH_PICK_SECTORS = f"""
WITH {PUBLISHED_PICKS_CTE}
SELECT list_id, as_of_date, sector, count(*) AS picks,
    count(*) / sum(count(*)) OVER (PARTITION BY list_id, as_of_date) AS share
FROM published WHERE sector IS NOT NULL GROUP BY list_id, as_of_date, sector
"""

DASH_SECTOR_PROBABILITIES = f"""
WITH {SCORE_CTES}
SELECT list_id, as_of_date, sector, count(*) AS tickers,
    avg({_PROBABILITY}) AS avg_prob, max({_PROBABILITY}) AS max_prob
FROM current_scores WHERE sector IS NOT NULL GROUP BY ALL
"""

DASH_METRICS_TREND = f"""
WITH {METRICS_CTE}
SELECT list_id, as_of_date, precision_at_5, hit_rate, num_tickers_scored,
    CASE WHEN count(*) OVER days >= 5 THEN avg(precision_at_5) OVER five END AS precision_5d_avg,
    CASE WHEN count(*) OVER days >= 5 THEN avg(hit_rate) OVER five END AS hit_rate_5d_avg
FROM metrics
WINDOW days AS (PARTITION BY list_id),
    five AS (PARTITION BY list_id ORDER BY as_of_date ROWS 4 PRECEDING)
"""
