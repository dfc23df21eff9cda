"""DuckDB SQL equivalents of the :mod:`candlemill.queries.model` queries that need no fitting."""

from candlemill.queries.shared_sql import finite, finite_columns
from candlemill.schemas import MODEL_INPUTS

_INPUT_COLUMNS = ", ".join(MODEL_INPUTS)

_ARCHIVE_CTES = f"""
cleaned AS (
    SELECT feature_id, dt, ticker, date, CASE WHEN target IN (0, 1) THEN target END AS target,
        {finite_columns(*MODEL_INPUTS)}
    FROM (
        SELECT *, {finite("atr_14d")} / nullif({finite("close")}, 0) AS atr_pct FROM feature_archive
    )
),
archive AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY dt, ticker, date ORDER BY feature_id DESC) = 1
),
newest AS (SELECT * FROM archive WHERE dt = (SELECT max(dt) FROM archive)),
cells AS (SELECT * FROM newest UNPIVOT INCLUDE NULLS (value FOR feature IN ({_INPUT_COLUMNS})))"""

_STATISTICS_CTES = """
training AS (
    SELECT test_date, feature, value,
        median(value) OVER (PARTITION BY test_date, feature) AS fill_value,
        coalesce(value, fill_value) AS filled
    FROM cells JOIN folds ON date < test_date WHERE target IS NOT NULL
),
scaling AS (
    SELECT test_date, feature, count(*) - count(value) AS null_rows, fill_value,
        avg(filled) AS center,
        CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS spread
    FROM training WHERE fill_value IS NOT NULL GROUP BY ALL
)"""

_LAST_DAY_FOLD_CTE = "folds AS (SELECT max(date) AS test_date FROM newest)"

TRAIN_PREDICT_SPLIT = f"""
WITH {_ARCHIVE_CTES},
chosen AS (
    SELECT dt, coalesce(max(date) FILTER (date = DATE '2022-07-29'), max(date)) AS prediction_date
    FROM archive GROUP BY dt
)
SELECT dt, prediction_date, count(*) FILTER (date = prediction_date) AS predict_rows,
    count(target) FILTER (date < prediction_date) AS train_rows,
    count(*) FILTER (date < prediction_date AND target = 1) AS positives,
    positives / nullif(train_rows, 0) AS positive_rate,
    train_rows / nullif(2 * positives, 0) AS weight_positive,
    train_rows / nullif(2 * (train_rows - positives), 0) AS weight_negative
FROM archive JOIN chosen USING (dt) GROUP BY dt, prediction_date
"""

BACKTEST_FOLD_PLAN = f"""
WITH {_ARCHIVE_CTES},
days AS (
    SELECT dt, date AS test_date, count(*) AS test_rows FROM archive GROUP BY dt, date
    QUALIFY CASE WHEN count(*) OVER (PARTITION BY dt) > 30
        THEN row_number() OVER (PARTITION BY dt ORDER BY date DESC) <= 30
        ELSE row_number() OVER (PARTITION BY dt ORDER BY date) > 10 END
)
SELECT d.dt, test_date, test_rows, count(target) AS train_rows,
    count(*) FILTER (target = 1) AS positives, avg(target) AS positive_rate,
    CASE WHEN train_rows < 50 THEN 'too_few_rows'
        WHEN min(target) = max(target) THEN 'one_class' ELSE 'ok' END AS status
FROM days d LEFT JOIN archive a ON a.dt = d.dt AND a.date < d.test_date
GROUP BY d.dt, test_date, test_rows
"""

FEATURE_SCALING_STATS = f"""
WITH {_ARCHIVE_CTES}, {_LAST_DAY_FOLD_CTE}, {_STATISTICS_CTES} SELECT * EXCLUDE (test_date) FROM scaling
"""

BACKTEST_FOLD_STATS = f"""
WITH {_ARCHIVE_CTES},
folds AS (
    SELECT test_date FROM ({BACKTEST_FOLD_PLAN})
    WHERE status = 'ok' AND dt = (SELECT max(dt) FROM feature_archive)
),
{_STATISTICS_CTES}
SELECT * FROM scaling
"""

_SCALED_COLUMNS = ", ".join(
    f"max((coalesce(value, fill_value) - center) / spread) FILTER (feature = '{name}') AS {name}"
    for name in MODEL_INPUTS
)

MODEL_INPUT_MATRIX = f"""
WITH {_ARCHIVE_CTES}, {_LAST_DAY_FOLD_CTE}, {_STATISTICS_CTES},
sided AS (SELECT *, date < (SELECT test_date FROM folds) AS is_train FROM cells)
SELECT ticker, date, is_train, max(target) FILTER (is_train) AS target, {_SCALED_COLUMNS}
FROM sided LEFT JOIN scaling USING (feature)
WHERE target IS NOT NULL OR NOT is_train
GROUP BY ticker, date, is_train
"""

SCORE_FIXED_MODEL = f"""
WITH {_ARCHIVE_CTES},
weighted AS (
    SELECT DISTINCT feature_id, ticker, date,
        coalesce(0.5 * (atr_pct - 0.035) / 0.02, 0) AS a,
        coalesce(0.25 * (volatility_20d - 0.025) / 0.015, 0) AS b,
        coalesce(0.15 * (vol_spike_ratio - 1) / 0.45, 0) AS c,
        coalesce(0.1 * (rsi_14d - 50) / 17, 0) AS d,
        coalesce(-0.05 * gap / 0.01, 0) AS e,
        greatest(abs(a), abs(b), abs(c), abs(d), abs(e)) - 1e-9 AS bar
    FROM cleaned
)
SELECT feature_id, ticker, date, 1 / (1 + exp(0.1 - a - b - c - d - e)) AS predicted_probability,
    CASE WHEN abs(a) >= bar THEN 'atr_pct' WHEN abs(b) >= bar THEN 'volatility_20d'
        WHEN abs(c) >= bar THEN 'vol_spike_ratio' WHEN abs(d) >= bar THEN 'rsi_14d'
        ELSE 'gap' END AS top_input
FROM weighted
"""
