"""Deduplicated price bar table, with upserts for late-arriving and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.numeric import nullify_non_finite
from candlemill.operators.bars import BAR_KEY
from candlemill.schemas import OHLCV, PRICE_BARS
from candlemill.sources.keyed_table import KeyedTable, SegmentLayout, SegmentScope


class BarStore(KeyedTable):
    """Keyed table storing the raw record with the highest ``bar_id`` per ticker and date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = 1,
        remove_superseded: bool = False,
    ) -> None:
        layout = SegmentLayout("date", "ticker", buckets)
        super().__init__(
            spark, path, PRICE_BARS, BAR_KEY, layout, remove_superseded, "ticker"
        )

    def load(self, deliveries: DataFrame, outline: DataFrame | None = None) -> None:
        """Upsert incoming bars, writing only those newer than the stored version."""
        self.upsert(deliveries, ["bar_id"], outline)

    def bars(self, scope: SegmentScope | None = None) -> DataFrame:
        """Read bars by ticker for indicator computation, replacing NaN and infinities with null."""
        return nullify_non_finite(
            self.read_by_series(scope).select(*BAR_KEY, *OHLCV), *OHLCV
        )
