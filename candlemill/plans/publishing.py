"""Publish lake datasets to external consumers as CSV exports and SQL tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.plans.running import run_concurrently
from candlemill.sources.catalog import Catalog
from candlemill.sources.datasets import (
    ALL_PREDICTIONS,
    FEATURES,
    MODEL_METRICS,
    PICKS,
    Dataset,
)
from candlemill.sources.lake import Lake

GOLD_DATASETS = (PICKS, ALL_PREDICTIONS, MODEL_METRICS)
SQL_DATASETS = (FEATURES, *GOLD_DATASETS)


def export_csv(lake: Lake, dfs_by_dataset: Mapping[Dataset, DataFrame]) -> None:
    """Export datasets as CSV for BI tools, overwriting the partitions present in the input."""
    exports = (
        partial(lake.write, dataset.csv_copy, df, regroup=True)
        for dataset, df in dfs_by_dataset.items()
    )
    run_concurrently(lake.spark, *exports)


def read_exported_records(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a dataset's CSV export, adding each row's file ``path`` and ``record_no``.

    Multiline CSV files are not splittable, so a single task reads each file in order.
    """
    export = dataset.csv_copy
    df = lake.read(export)
    file_name = F.col("_metadata.file_name") if df.inputFiles() else F.lit("")
    path = F.concat(
        F.lit(f"{export.key}/dt="), F.col("dt").cast("string"), F.lit("/"), file_name
    )
    file_window = Window.partitionBy("path").orderBy("_serial")
    return (
        df.select(
            "*", path.alias("path"), F.monotonically_increasing_id().alias("_serial")
        )
        .withColumn("record_no", F.row_number().over(file_window).cast("long"))
        .drop("_serial")
    )


def register_tables(
    lake: Lake,
    database: str,
    datasets: Sequence[Dataset] = SQL_DATASETS,
    adopt: bool = False,
) -> Catalog:
    """Create or update an external table for each dataset, with all its complete partitions.

    If ``adopt`` is set, also register partitions that other Spark jobs wrote to its directory.
    """
    catalog = Catalog(lake, database)
    for dataset in datasets:
        catalog.register(dataset, adopt)
    return catalog
