"""Explicit table and dataset schemas, used for reads, writes and catalog registration."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
FLAG = BooleanType()

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
COMPANY_COLUMNS = ("name", "sector", "industry")

# Silver-layer indicator columns. Names are fixed regardless of the configured window lengths.
INDICATORS = (
    "vol_avg_5d",
    "vol_avg_20d",
    "vol_spike_ratio",
    "atr_14d",
    "atr_pct",
    "daily_return",
    "volatility_20d",
    "rsi_14d",
    "sma_5d",
    "sma_10d",
    "sma_20d",
    "sma_50d",
    "price_vs_sma5",
    "price_vs_sma20",
    "price_vs_sma50",
    "return_1d",
    "return_3d",
    "return_5d",
    "gap",
    "intraday_range",
    "intraday_range_pct",
)

# Indicators used as classifier features.
MODEL_INPUTS = (
    "vol_spike_ratio",
    "atr_pct",
    "volatility_20d",
    "rsi_14d",
    "price_vs_sma5",
    "price_vs_sma20",
    "price_vs_sma50",
    "return_1d",
    "return_3d",
    "return_5d",
    "gap",
    "intraday_range_pct",
    "daily_return",
)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def double_fields(*names: str) -> dict[str, DataType]:
    """Map column names to ``DoubleType``, for unpacking into :func:`schema`."""
    return dict.fromkeys(names, DOUBLE)


_BAR_FIELDS = {"ticker": TEXT, "date": DATE, **double_fields(*OHLCV)}
_COMPANY_FIELDS = dict.fromkeys(COMPANY_COLUMNS, TEXT)
_METRIC_FIELDS = {
    "as_of_date": DATE,
    "precision_at_5": DOUBLE,
    "hit_rate": DOUBLE,
    "num_tickers_scored": LONG,
    "positive_rate": DOUBLE,
}

# Input tables. The first column is a write sequence number: higher is newer, equal is a duplicate.
PRICE_BARS = schema(bar_id=LONG, **_BAR_FIELDS, dt=DATE)
QUOTE_RESPONSES = schema(
    response_id=LONG,
    batch_id=LONG,
    attempt=INT,
    fetched_at=TimestampType(),
    requested=ArrayType(TEXT),
    error_text=TEXT,
    col_heads=ArrayType(schema(symbol=TEXT, field=TEXT)),
    day_rows=ArrayType(schema(stamp=TEXT, cells=ArrayType(DOUBLE))),
    dt=DATE,
)
TICKER_PROFILES = schema(
    profile_id=LONG,
    ticker=TEXT,
    **_COMPANY_FIELDS,
    market_cap=TEXT,
    exchange=TEXT,
    quote_type=TEXT,
    dt=DATE,
)
WATCHLIST_ENTRIES = schema(entry_id=LONG, list_id=LONG, theme=TEXT, ticker=TEXT)
FEATURE_ARCHIVE = schema(
    feature_id=LONG,
    **_BAR_FIELDS,
    **double_fields(
        "atr_14d", *(name for name in MODEL_INPUTS if name != "atr_pct"), "target"
    ),
    **_COMPANY_FIELDS,
    dt=DATE,
)
SCORE_HISTORY = schema(
    score_id=LONG,
    list_id=LONG,
    ticker=TEXT,
    sector=TEXT,
    predicted_probability=DOUBLE,
    as_of_date=DATE,
    last_close=DOUBLE,
    dt=DATE,
)
PICK_HISTORY = schema(
    pick_id=LONG,
    list_id=LONG,
    ticker=TEXT,
    **_COMPANY_FIELDS,
    predicted_probability=DOUBLE,
    as_of_date=DATE,
    rank=LONG,
    last_close=DOUBLE,
    top_features=TEXT,
    dt=DATE,
)
METRIC_HISTORY = schema(metric_id=LONG, list_id=LONG, **_METRIC_FIELDS, dt=DATE)

# Output datasets. `row_no` is a bar's position in its source quote response.
PRICES = schema(**_BAR_FIELDS, row_no=INT, dt=DATE)
TICKERS = schema(
    ticker=TEXT,
    **_COMPANY_FIELDS,
    market_cap=DOUBLE,
    exchange=TEXT,
    quote_type=TEXT,
    dt=DATE,
)
FEATURES = schema(
    **_BAR_FIELDS, **double_fields(*INDICATORS, "target"), **_COMPANY_FIELDS, dt=DATE
)
PREDICTIONS = schema(
    **_BAR_FIELDS,
    **_COMPANY_FIELDS,
    predicted_probability=DOUBLE,
    as_of_date=DATE,
    is_pick=FLAG,
    rank=LONG,
    sector_rank=LONG,
    last_close=DOUBLE,
    top_features=TEXT,
    dt=DATE,
)
MODEL_METRICS = schema(**_METRIC_FIELDS, dt=DATE)
FAILED_DOWNLOADS = schema(
    ticker=TEXT, attempts=LONG, failed_attempts=LONG, outcome=TEXT, dt=DATE
)
UNIVERSE_FUNNEL = schema(step_no=INT, step=TEXT, remaining=LONG, removed=LONG, dt=DATE)
SECTOR_COUNTS = schema(sector=TEXT, tickers=LONG, dt=DATE)
SHORT_HISTORIES = schema(ticker=TEXT, row_count=LONG, dt=DATE)

# One row per fitted classifier, which scores `as_of_date` and is trained on earlier dates.
# `terms` is in feature order; a dropped feature has only its name populated.
TERM = schema(
    feature=TEXT, **double_fields("fill_value", "center", "spread", "coefficient")
)
_MODEL_FIELDS = {
    "as_of_date": DATE,
    "train_rows": LONG,
    "positives": LONG,
    "objective": DOUBLE,
    "iterations": INT,
    "intercept": DOUBLE,
    "terms": ArrayType(TERM),
}
MODEL = schema(**_MODEL_FIELDS)
LIST_MODEL = schema(list_id=LONG, **_MODEL_FIELDS)
STORED_MODEL = schema(**_MODEL_FIELDS, dt=DATE)
