"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas

TABLE_SCHEMAS = {
    "price_bars": schemas.PRICE_BARS,
    "quote_responses": schemas.QUOTE_RESPONSES,
    "ticker_profiles": schemas.TICKER_PROFILES,
    "watchlist_entries": schemas.WATCHLIST_ENTRIES,
    "feature_archive": schemas.FEATURE_ARCHIVE,
    "score_history": schemas.SCORE_HISTORY,
    "pick_history": schemas.PICK_HISTORY,
    "metric_history": schemas.METRIC_HISTORY,
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_table_with_inferred_schema(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for schema validation."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")
