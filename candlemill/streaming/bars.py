"""Streaming jobs that consume the daily bars feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.frames import materialize
from candlemill.functions.numeric import nan_to_null
from candlemill.operators import indicators
from candlemill.operators.bar_numbers import (
    TICKER_MONTH_KEY,
    build_month_masks,
    get_changed_ticker_months,
    number_bars,
)
from candlemill.operators.bars import BAR_KEY
from candlemill.operators.quality import count_violations
from candlemill.plans.running import run_concurrently
from candlemill.schemas import (
    DATE,
    INDICATORS,
    LONG,
    OHLCV,
    TEXT,
    double_fields,
    schema,
)
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.datasets import DELIVERIES
from candlemill.sources.keyed_table import SegmentScope
from candlemill.sources.lake import Lake
from candlemill.streaming.job import StreamJob

LIVE_FEATURES = schema(
    ticker=TEXT, date=DATE, **double_fields(*OHLCV, *INDICATORS, "target")
)
LATEST_INDICATORS = schema(
    ticker=TEXT, date=DATE, bars=LONG, **double_fields(*OHLCV, *INDICATORS)
)
MONTH_MASKS = schema(ticker=TEXT, month=DATE, days=LONG)
QUALITY_COUNTS = schema(
    date=DATE,
    row_count=LONG,
    negative_volume=LONG,
    null_price=LONG,
    high_below_low=LONG,
    late_rows=LONG,
)


class BronzeLanding(StreamJob):
    """Writes each delivery from an at-least-once feed to ``bronze/deliveries`` exactly once.

    Duplicates of a delivery share its ``dt``, so deduplicating against that partition is enough,
    no matter how late a duplicate arrives.
    """

    name = "bronze_landing"
    feeds = ("price_bars",)

    def apply(self, batch_df: DataFrame) -> None:
        self.lake.append_unseen(DELIVERIES, batch_df, "bar_id")

    def result(self) -> DataFrame:
        return self.lake.read(DELIVERIES)


class BarQualityMonitor(StreamJob):
    """Maintains running counts of invalid and late rows per trading day.

    Incrementing a count is not idempotent, so the counts are held in Spark's aggregation state,
    with one row per day. Each micro-batch contains the new totals for the days that changed.
    """

    name = "fault_monitor"
    feeds = ("price_bars",)
    output_mode = "update"
    state_partitions = 4

    def __init__(self, lake: Lake, tables: str, settings: Settings = DEFAULTS) -> None:
        super().__init__(lake, tables, settings)
        self.counts = self.table("counts", QUALITY_COUNTS, ["date"], month_of="date")

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        return count_violations(*feeds)

    def apply(self, batch_df: DataFrame) -> None:
        # Totals only increase, so row_count can serve as the version column.
        self.counts.upsert(materialize(batch_df), version=["row_count"])

    def result(self) -> DataFrame:
        return self.counts.read()


class IndicatorJob(StreamJob):
    """Base class for jobs that store bars and monthly bitmasks of each ticker's bar dates.

    The masks identify the dates covered by a micro-batch's windows, so other months are pruned
    and very few unneeded bars are shuffled.
    """

    feeds = ("price_bars",)

    def __init__(self, lake: Lake, tables: str, settings: Settings = DEFAULTS) -> None:
        super().__init__(lake, tables, settings)
        self.store = self.bar_store()
        self.masks = self.table("days", MONTH_MASKS, TICKER_MONTH_KEY, hash_of="ticker")

    def take_in(self, batch_df: DataFrame) -> DataFrame:
        """Ingest a micro-batch and return all month masks for its tickers."""
        if self.masks.is_new() and not self.store.is_new():
            # Build masks for bars loaded outside this job, e.g. by a backfill before its first run.
            self.masks.upsert(build_month_masks(self.store.read()), version=["days"])
        months = materialize(
            get_changed_ticker_months(self.masks.read(near=batch_df), batch_df)
        )
        run_concurrently(
            self.lake.spark,
            lambda: self.store.load(
                batch_df, outline=months.filter(F.isnotnull("row_count"))
            ),
            # Bits are never cleared, so the mask can serve as the version column.
            lambda: self.masks.upsert(months, version=["days"]),
        )
        return months

    def bars_of(
        self, months: DataFrame, scope: SegmentScope | None = None
    ) -> DataFrame:
        """Read the bars selected by ``months``, numbered by position in each ticker's history."""
        return number_bars(
            self.store.bars(
                _explode_boundary_dates(months) if scope is None else scope
            ),
            months,
        )


class SilverRefresh(IndicatorJob):
    """Updates the features and labels of all tickers as new, late or corrected bars arrive.

    Only rows that a micro-batch could affect are recomputed, and only changed rows are written.
    Row-level indicators are not stored; :meth:`result` derives them on read.
    """

    name = "silver_refresh"

    def __init__(self, lake: Lake, tables: str, settings: Settings = DEFAULTS) -> None:
        super().__init__(lake, tables, settings)
        derived_cols = indicators.row_level_indicators()
        stored_schema = StructType(
            [field for field in LIVE_FEATURES if field.name not in derived_cols]
        )
        self.features = self.table(
            "features", stored_schema, BAR_KEY, "date", "ticker", series="ticker"
        )

    def apply(self, batch_df: DataFrame) -> None:
        feature_settings = self.settings.features
        months = indicators.get_months_to_recompute(
            self.take_in(batch_df), feature_settings
        )
        scope = self.store.locate(_explode_boundary_dates(months))
        recomputed_df = indicators.recompute_features(
            self.bars_of(months, scope), feature_settings
        )
        is_valid = F.least(
            *(nan_to_null(name).isNotNull() for name in indicators.CORE_INDICATORS)
        )
        self.features.revise(recomputed_df, is_valid, scope)

    def result(self) -> DataFrame:
        features = self.features.read().withColumns(indicators.row_level_indicators())
        return features.select(LIVE_FEATURES.names)


class LatestIndicators(IndicatorJob):
    """Maintains the latest bar for each ticker with all indicators, ready for scoring."""

    name = "latest_indicators"

    def __init__(self, lake: Lake, tables: str, settings: Settings = DEFAULTS) -> None:
        super().__init__(lake, tables, settings)
        self.latest = self.table(
            "latest", LATEST_INDICATORS, ["ticker"], hash_of="ticker"
        )

    def apply(self, batch_df: DataFrame) -> None:
        feature_settings = self.settings.features
        months = indicators.get_latest_months(self.take_in(batch_df), feature_settings)
        latest_df = indicators.compute_latest_indicators(
            self.bars_of(months), feature_settings
        )
        self.latest.replace(months.select("ticker"), latest_df)

    def result(self) -> DataFrame:
        return self.latest.read()


def _explode_boundary_dates(months: DataFrame) -> DataFrame:
    return months.select(
        "ticker", F.explode(F.array("first_day", "last_day")).alias("date")
    )
