"""Migrate and incrementally import a lake written by pandas or another tool.

The source lake has the same directory layout but no completion markers, and its schema may vary
between partitions: dates can be strings and volumes integers. A large Parquet file may be stored
as a directory of the same name containing part files. The source lake is never modified.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candlemill.functions.numeric import finite_or_null
from candlemill.plans.gold import run_gold
from candlemill.plans.running import run_concurrently
from candlemill.plans.silver import run_silver
from candlemill.schemas import DATE
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources import datasets
from candlemill.sources.datasets import Dataset
from candlemill.sources.files import HadoopFileSystem, parallel_map
from candlemill.sources.lake import Lake

log = logging.getLogger(__name__)

# Datasets to import, each mapped to the column averaged for its control totals.
IMPORTED_DATASETS = {
    datasets.PRICES: "close",
    datasets.RAW_TICKERS: None,
    datasets.TICKERS: None,
    datasets.FEATURES: "close",
    datasets.PICKS: "predicted_probability",
    datasets.ALL_PREDICTIONS: "predicted_probability",
    datasets.MODEL_METRICS: "positive_rate",
}

# Single-node writers use one file per partition and store some datasets in another's directory.
MAIN_FILE = "data.parquet"
SIDECAR_FILES = {
    datasets.RAW_TICKERS: (datasets.TICKERS, "raw_metadata.parquet"),
    datasets.ALL_PREDICTIONS: (datasets.PICKS, "all_predictions.parquet"),
}
# Captures the run date and, for part files, the file name from the end of a path.
FILE_PATH_PATTERN = r"/dt=([\d-]+)/[^/]+\.parquet(?:/([^/]+))?$"


@dataclass(frozen=True)
class ImportReport:
    """The run dates imported for each dataset and the source paths that were skipped."""

    imported: Mapping[Dataset, list[date]]
    skipped: list[str]


def import_lake(lake: Lake, source: Lake, refresh: bool = False) -> ImportReport:
    """Copy missing partitions from the source, or all partitions if ``refresh`` is set.

    By default, partitions rebuilt since an earlier import are therefore preserved. Source files
    and directories that contain data but belong to no dataset are reported as skipped.
    """
    fs = HadoopFileSystem(lake.spark, source.root)
    if not fs.exists(source.root):
        raise FileNotFoundError(source.root)
    files = {
        dataset: _list_partition_files(source, dataset) for dataset in IMPORTED_DATASETS
    }
    imported = {}

    def import_dataset(dataset: Dataset) -> None:
        existing = [] if refresh else lake.partitions(dataset)
        pending = {
            dt: paths for dt, paths in files[dataset].items() if dt not in existing
        }
        imported[dataset] = _copy_partitions(lake, dataset, pending)
        log.info("%s: %d partitions imported", dataset.key, len(imported[dataset]))

    run_concurrently(
        lake.spark, *(partial(import_dataset, dataset) for dataset in IMPORTED_DATASETS)
    )
    used_paths = {
        path for partitions in files.values() for path in chain(*partitions.values())
    }
    skipped = list(_find_unused_paths(fs, source.root, used_paths))
    for path in skipped:
        log.warning("%s holds data but was not imported", path)
    return ImportReport(imported, skipped)


def migrate_lake(
    lake: Lake, source: Lake, settings: Settings = DEFAULTS, refresh: bool = False
) -> None:
    """Import the source, then run silver and gold on the latest bronze partition, if any."""
    import_lake(lake, source, refresh)
    for run_date in lake.partitions(datasets.PRICES)[-1:]:
        run_silver(lake, run_date, settings)
        run_gold(lake, run_date, settings)


def compute_control_totals(lake: Lake) -> DataFrame:
    """Compute row count, ticker count and a mean per dataset and run date for reconciliation."""

    def summarize(dataset: Dataset, measure_col: str | None) -> DataFrame:
        ticker_count = (
            F.count_distinct("ticker") if "ticker" in dataset.schema.names else F.lit(0)
        )
        mean = F.avg(finite_or_null(measure_col)) if measure_col else F.lit(None)
        return (
            lake.read(dataset)
            .groupBy(F.lit(dataset.key).alias("dataset"), "dt")
            .agg(
                F.count("*").alias("row_count"),
                ticker_count.cast("long").alias("tickers"),
                mean.cast("double").alias("mean_value"),
            )
        )

    return reduce(
        DataFrame.unionByName, (summarize(*item) for item in IMPORTED_DATASETS.items())
    )


def _list_partition_files(source: Lake, dataset: Dataset) -> dict[date, list[str]]:
    """List a dataset's Parquet files by run date, preferring its own directory over sidecars."""
    fs = HadoopFileSystem(source.spark, source.root)

    def list_part_files(path: str) -> list[str]:
        if not fs.is_folder(path):
            return [path]
        names = (entry.name for entry in fs.data_entries(path) if not entry.is_folder)
        return [f"{path}/{name}" for name in names if name.endswith(".parquet")]

    def iter_partitions(
        source_dataset: Dataset,
    ) -> Iterator[tuple[date, str, list[str]]]:
        for dt in sorted(source.folder_dates(source_dataset)):
            if not source.is_hidden_on_purpose(source_dataset, dt):
                yield dt, source.path(source_dataset, dt), source.file_names(
                    source_dataset, dt
                )

    paths_by_date = {}
    if dataset in SIDECAR_FILES:
        parent, name = SIDECAR_FILES[dataset]
        paths_by_date = {
            dt: [f"{folder}/{name}"]
            for dt, folder, names in iter_partitions(parent)
            if name in names
        }
    sidecar_names = {name for _, name in SIDECAR_FILES.values()}
    for dt, folder, names in iter_partitions(dataset):
        parts = [
            name
            for name in names
            if name.endswith(".parquet") and name not in sidecar_names
        ]
        if selected := [MAIN_FILE] if MAIN_FILE in parts else parts:
            paths_by_date[dt] = [f"{folder}/{name}" for name in selected]
    files = {
        dt: list(chain(*map(list_part_files, paths)))
        for dt, paths in paths_by_date.items()
    }
    return {dt: paths for dt, paths in files.items() if paths}


def _find_unused_paths(
    fs: HadoopFileSystem, folder: str, used_paths: set[str]
) -> Iterator[str]:
    """Yield the topmost paths under ``folder`` that contain data but none of ``used_paths``."""
    for entry in fs.data_entries(folder):
        path = f"{folder}/{entry.name}"
        if entry.is_folder and (
            nested := {p for p in used_paths if p.startswith(f"{path}/")}
        ):
            yield from _find_unused_paths(fs, path, nested)
        elif path not in used_paths and fs.size(path):
            yield path


def _copy_partitions(
    lake: Lake, dataset: Dataset, files: Mapping[date, list[str]]
) -> list[date]:
    """Copy partitions with one write per distinct source schema, and return the dates written."""

    def infer_schema(paths: list[str]) -> StructType:
        return lake.spark.read.parquet(*paths, mergeSchema=True).drop("dt").schema

    paths_by_schema = defaultdict(list)
    for schema, paths in zip(
        parallel_map(infer_schema, list(files.values())), files.values()
    ):
        paths_by_schema[schema] += paths
    written_dates = []
    for schema, paths in paths_by_schema.items():
        df = _conform_to_schema(lake.spark.read.schema(schema).parquet(*paths), dataset)
        written_dates += lake.write(dataset.with_schema(df.schema), df)
    return sorted(written_dates)


def _conform_to_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast columns to the dataset's schema and append any extra columns unchanged."""
    source_cols = {name.lower(): F.col(f"`{name}`") for name in df.columns}
    df = df.selectExpr(
        "*", "_metadata.file_path AS _path", "_metadata.row_index AS _row"
    )
    derived_cols = {"dt": F.regexp_extract("_path", FILE_PATH_PATTERN, 1).cast(DATE)}
    if "row_no" in dataset.schema.names and "row_no" not in source_cols:
        # Preserve file order: deduplication keeps the last bar in the file for each day.
        df = df.join(
            F.broadcast(_compute_file_row_offsets(df, derived_cols["dt"])), "_path"
        )
        derived_cols = {
            "dt": F.col("_dt"),
            "row_no": F.col("_earlier_rows") + F.col("_row"),
        }

    def conform_column(field: StructField) -> Column:
        value = source_cols.pop(field.name, derived_cols.get(field.name, F.lit(None)))
        return value.try_cast(field.dataType).alias(field.name)

    schema_cols = [conform_column(field) for field in dataset.schema]
    return df.select(*schema_cols, *source_cols.values())


def _compute_file_row_offsets(df: DataFrame, run_date: Column) -> DataFrame:
    """Return each file's run date and the total rows in the part files preceding it by name."""
    file_counts = df.groupBy("_path").count().withColumn("_dt", run_date)
    part_name = F.regexp_extract("_path", FILE_PATH_PATTERN, 2)
    window = (
        Window.partitionBy("_dt")
        .orderBy("_path")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_offset = F.when(part_name != "", F.sum("count").over(window))
    return file_counts.select(
        "_path", "_dt", F.zeroifnull(row_offset).alias("_earlier_rows")
    )
