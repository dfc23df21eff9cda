"""DuckDB SQL equivalents of the :mod:`candlemill.queries.picks` queries."""

from candlemill.queries.shared_sql import (
    BARS_CTE,
    ORDER_BY_PROBABILITY,
    PUBLISHED_PICKS_CTE,
    SCORE_CTES,
    build_picks_cte,
)

_FLAGGED_SCORE_CTES = f"WITH {SCORE_CTES}, {build_picks_cte('flagged')}"
_RANK_EXPR = (
    f"row_number() OVER (PARTITION BY list_id, as_of_date {ORDER_BY_PROBABILITY})"
)

_LABELLED_SCORE_CTES = f"""
{_FLAGGED_SCORE_CTES}, {BARS_CTE},
labelled AS (
    SELECT s.*,
        CASE WHEN date IS NULL THEN NULL WHEN high - open >= 1 THEN 1 ELSE 0 END::DOUBLE AS target
    FROM flagged s ASOF LEFT JOIN bars b ON b.ticker = s.ticker AND s.as_of_date < b.date
),
days AS (
    SELECT list_id, as_of_date, count(*) AS num_tickers_scored,
        avg(target) FILTER (is_pick) AS precision_at_5, max(target) FILTER (is_pick) AS hit_rate,
        avg(target) AS random_precision
    FROM labelled GROUP BY ALL
)"""

RANK_SCORES = f"""
WITH {SCORE_CTES}
SELECT list_id, as_of_date, ticker, sector, predicted_probability, {_RANK_EXPR} AS rank,
    row_number() OVER (PARTITION BY list_id, as_of_date, sector {ORDER_BY_PROBABILITY}) AS sector_rank
FROM scores
"""

TOPK_SECTOR_QUOTA = f"""
{_FLAGGED_SCORE_CTES}
SELECT list_id, as_of_date, ticker, sector, predicted_probability, by_quota, {_RANK_EXPR} AS rank
FROM flagged WHERE is_pick
"""

TOPK_SETTING_SWEEP = f"""
WITH {SCORE_CTES}, {build_picks_cte("three", 3)}, {build_picks_cte("eight", 8)}, {build_picks_cte("plain", quotas=False)}
SELECT setting, list_id, as_of_date, ticker, predicted_probability,
    row_number() OVER (PARTITION BY setting, list_id, as_of_date {ORDER_BY_PROBABILITY}) AS rank
FROM (
    SELECT 'quota_3' AS setting, * FROM three
    UNION ALL SELECT 'quota_8', * FROM eight
    UNION ALL SELECT 'plain_5', * FROM plain
)
WHERE is_pick
"""

PICKS_FIRST_ORDER = f"""
{_FLAGGED_SCORE_CTES}
SELECT list_id, as_of_date, ticker, predicted_probability, is_pick,
    row_number() OVER (
        PARTITION BY list_id, as_of_date ORDER BY is_pick DESC, predicted_probability DESC, ticker
    ) AS rank
FROM flagged
"""

DASH_TOP_SCORES_WITH_CUTOFF = f"""
{_FLAGGED_SCORE_CTES}
SELECT list_id, as_of_date, ticker, {_RANK_EXPR} AS position, predicted_probability,
    min(predicted_probability) FILTER (is_pick) OVER (PARTITION BY list_id, as_of_date) AS cutoff
FROM flagged QUALIFY position <= 20
"""

PRECISION_HIT_BY_DATE = (
    f"{_LABELLED_SCORE_CTES} SELECT * EXCLUDE (random_precision) FROM days"
)

PICKS_VS_RANDOM_BASELINE = f"""
{_LABELLED_SCORE_CTES}
SELECT list_id, count(*) AS days, avg(precision_at_5) AS avg_precision,
    avg(random_precision) AS avg_random_precision,
    avg_precision / nullif(avg_random_precision, 0) AS lift,
    count(*) FILTER (precision_at_5 > random_precision) AS days_better
FROM days WHERE precision_at_5 IS NOT NULL GROUP BY list_id
"""

PICKS_NET_RETURN = f"""
WITH {PUBLISHED_PICKS_CTE}, {BARS_CTE},
days AS (
    SELECT list_id, as_of_date, count(*) AS trades, avg(close / open - 1) AS gross_return,
        gross_return - 0.001 AS net_return
    FROM published p ASOF JOIN bars b ON b.ticker = p.ticker AND p.as_of_date < b.date
    WHERE rank <= 5 AND open > 0 AND close > 0 GROUP BY list_id, as_of_date
)
SELECT *, sum(net_return) OVER (PARTITION BY list_id ORDER BY as_of_date) AS total_net_return
FROM days
"""

SCORE_CALIBRATION = f"""
{_LABELLED_SCORE_CTES}
SELECT least(floor(predicted_probability * 10), 9)::INT AS bin_no, count(*) AS scores,
    avg(predicted_probability) AS avg_probability, avg(target) AS observed_rate,
    avg(pow(predicted_probability - target, 2)) AS brier
FROM labelled WHERE target IS NOT NULL AND predicted_probability BETWEEN 0 AND 1 GROUP BY ALL
"""
