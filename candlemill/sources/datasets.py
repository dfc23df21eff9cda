"""Dataset definitions for the data lake: location, schema and storage format."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from candlemill import schemas


@dataclass(frozen=True)
class Dataset:
    """A dataset partitioned by run date and stored at ``<layer>/<name>/dt=YYYY-MM-DD``.

    If ``csv_order`` is set, each partition of the CSV copy is one file sorted by those columns.
    ``bulky`` marks datasets large enough to justify slower, stronger Parquet compression.
    """

    layer: str
    name: str
    schema: StructType
    format: str = "parquet"
    csv_order: tuple[str, ...] = ()
    bulky: bool = False

    @property
    def key(self) -> str:
        """The dataset path relative to the lake root."""
        return f"{self.layer}/{self.name}"

    @property
    def csv_copy(self) -> Dataset:
        """The CSV copy of this dataset, in a separate layer to isolate it from Parquet readers."""
        return replace(self, layer=f"{self.layer}_csv", format="csv")

    @property
    def is_single_file(self) -> bool:
        """Whether each partition is a single file with a fixed name."""
        return self.format == "csv" and bool(self.csv_order)

    def with_schema(self, schema: StructType, *csv_order: str) -> Dataset:
        """Return a dataset at the same path with a different schema and CSV sort order."""
        return replace(self, schema=schema, csv_order=csv_order)


# A PRICES partition holds one run's full download; a DELIVERIES partition holds one day of a feed.
PRICES = Dataset("bronze", "prices", schemas.PRICES)
DELIVERIES = Dataset("bronze", "deliveries", schemas.PRICE_BARS)
RESPONSES = Dataset("bronze", "responses", schemas.QUOTE_RESPONSES)
RAW_TICKERS = Dataset("bronze", "raw_tickers", schemas.TICKERS)
TICKERS = Dataset("bronze", "tickers", schemas.TICKERS)

FEATURES = Dataset("silver", "features", schemas.FEATURES, bulky=True)

PICKS = Dataset(
    "gold", "predictions", schemas.PREDICTIONS, csv_order=("rank", "ticker")
)
ALL_PREDICTIONS = Dataset("gold", "all_predictions", schemas.PREDICTIONS)
MODEL_METRICS = Dataset(
    "gold", "model_metrics", schemas.MODEL_METRICS, csv_order=("as_of_date",)
)
MODELS = Dataset("gold", "models", schemas.STORED_MODEL)

FAILED_DOWNLOADS = Dataset("audit", "failed_downloads", schemas.FAILED_DOWNLOADS)
UNIVERSE_FUNNEL = Dataset("audit", "universe_funnel", schemas.UNIVERSE_FUNNEL)
SECTOR_COUNTS = Dataset("audit", "sector_counts", schemas.SECTOR_COUNTS)
SHORT_HISTORIES = Dataset("audit", "short_histories", schemas.SHORT_HISTORIES)

# Historical silver and gold data, with write sequence numbers and multiple watchlists.
FEATURE_ARCHIVE = FEATURES.with_schema(schemas.FEATURE_ARCHIVE)
PICK_HISTORY = PICKS.with_schema(schemas.PICK_HISTORY, "list_id", "rank", "pick_id")
SCORE_HISTORY = ALL_PREDICTIONS.with_schema(schemas.SCORE_HISTORY)
METRIC_HISTORY = MODEL_METRICS.with_schema(
    schemas.METRIC_HISTORY, "list_id", "as_of_date", "metric_id"
)
