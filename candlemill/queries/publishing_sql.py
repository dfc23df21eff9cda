"""DuckDB SQL equivalents of :mod:`candlemill.queries.publishing` queries that need no fitting."""

from candlemill.queries.shared_sql import not_nan

GOLD_CSV_EXPORT = f"""
SELECT pick_id, list_id, nullif(ticker, '') AS ticker, nullif(name, '') AS name,
    nullif(sector, '') AS sector, nullif(industry, '') AS industry,
    {not_nan("predicted_probability")} AS predicted_probability, as_of_date, rank,
    {not_nan("last_close")} AS last_close, nullif(top_features, '') AS top_features, dt
FROM pick_history
"""

BI_FILE_FEED = f"""
SELECT 'gold_csv/predictions/dt=' || dt || '/data.csv' AS path,
    row_number() OVER (PARTITION BY dt ORDER BY list_id, rank, pick_id) AS record_no,
    pick_id AS row_id, list_id, as_of_date, rank, nullif(ticker, '') AS ticker,
    nullif(name, '') AS name, {not_nan("predicted_probability")} AS predicted_probability,
    NULL::DOUBLE AS precision_at_5, NULL::DOUBLE AS hit_rate
FROM pick_history
UNION ALL
SELECT 'gold_csv/model_metrics/dt=' || dt || '/data.csv',
    row_number() OVER (PARTITION BY dt ORDER BY list_id, as_of_date, metric_id),
    metric_id, list_id, as_of_date, NULL, NULL, NULL, NULL,
    {not_nan("precision_at_5")}, {not_nan("hit_rate")}
FROM metric_history
"""
