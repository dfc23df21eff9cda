"""Read and write datasets partitioned by run date."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterable
from contextlib import suppress
from datetime import date
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from candlemill.frames import create_literal_df
from candlemill.functions.numeric import nan_to_null
from candlemill.schemas import DOUBLE, INDICATORS, TEXT
from candlemill.sources.datasets import Dataset
from candlemill.sources.files import HadoopFileSystem, parallel_map, create_temp_dir

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_SUCCESS"
WITHDRAWN_MARKER = "_WITHDRAWN"
PARTITION_DIR_PATTERN = re.compile(r"dt=\d{4}-\d{2}-\d{2}")
# File name prefixes that distinguish this library's output from that of other writers.
OWN_FILES, SINGLE_FILE = "candlemill", "data.csv"

WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.output.basename": OWN_FILES,
    # The dataset-level _SUCCESS marker is reserved for commits by external writers.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
FORMAT_OPTIONS = {
    "parquet": {},
    # Use RFC 4180 quoting, which BI tools expect, and do not trim whitespace.
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# Means and ratios have too many distinct values for dictionary encoding, but some values repeat
# within a large page.
HIGH_CARDINALITY_COLUMNS = [name for name in INDICATORS if name != "intraday_range"]
LARGE_DATASET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.page.size": str(2 << 20),
    "parquet.page.row.count.limit": "250000",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in HIGH_CARDINALITY_COLUMNS
    },
}


class MissingPartitionError(LookupError):
    """Raised when the lake has no complete partition for the requested run date."""


class Lake:
    """Datasets under a common root, which can be a local path or any URI that Spark can access.

    A partition is visible only once it has a completion marker. Spark stages new files
    elsewhere and the marker is written last, so an interrupted run leaves either the previous
    partition or one that readers skip, even on file systems without atomic renames. Each
    skipped directory that contains data is logged once.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root).rstrip("/")
        self._reported: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake on shared storage that is deleted when the application exits."""
        return cls(spark, create_temp_dir(spark))

    def path(self, dataset: Dataset, run_date: date | None = None) -> str:
        """Return the path of a dataset or of one of its partitions."""
        dataset_dir = f"{self.root}/{dataset.key}"
        return (
            dataset_dir
            if run_date is None
            else f"{dataset_dir}/dt={run_date.isoformat()}"
        )

    def folder_dates(self, dataset: Dataset) -> set[date]:
        """Return the run dates that have a partition directory, whether complete or not."""
        run_dates = set()
        for name in filter(
            PARTITION_DIR_PATTERN.fullmatch, self._files.names(self.path(dataset))
        ):
            with suppress(ValueError):
                run_dates.add(date.fromisoformat(name.removeprefix("dt=")))
        return run_dates

    def file_names(self, dataset: Dataset, run_date: date) -> list[str]:
        """List the entry names in a partition directory, excluding marker and hidden files."""
        return [
            entry.name
            for entry in self._files.data_entries(self.path(dataset, run_date))
        ]

    def partitions(
        self, dataset: Dataset, candidates: Iterable[date] | None = None
    ) -> list[date]:
        """Return the sorted run dates of complete partitions, without opening any data files."""
        run_dates = sorted(
            self.folder_dates(dataset) if candidates is None else set(candidates)
        )
        valid_mask = parallel_map(partial(self._is_valid, dataset), run_dates)
        return list(compress(run_dates, valid_mask))

    def is_hidden_on_purpose(self, dataset: Dataset, run_date: date) -> bool:
        """Return whether a partition was withdrawn or only partially written by this library."""
        path = self.path(dataset, run_date)
        exists = self._files.exists
        if exists(f"{path}/{COMPLETE_MARKER}"):
            return exists(f"{path}/{WITHDRAWN_MARKER}")
        return any(
            name.startswith(OWN_FILES) for name in self.file_names(dataset, run_date)
        )

    def adopt(self, dataset: Dataset) -> list[date]:
        """Mark partitions committed by an external job as complete and return their dates.

        Spark and Hadoop jobs write one dataset-level marker on commit, so a partition qualifies if
        none of its files is newer than that marker. The files must have the dataset's column types.
        """
        marker = f"{self.path(dataset)}/{COMPLETE_MARKER}"
        if not self._files.exists(marker):
            return []
        committed_at = self._files.modified(marker)

        def is_committed(run_date: date) -> bool:
            path = self.path(dataset, run_date)
            if self._files.exists(f"{path}/{COMPLETE_MARKER}"):
                return False
            mtimes = [entry.modified for entry in self._files.data_entries(path)]
            predates_commit = bool(mtimes) and max(mtimes) <= committed_at
            return predates_commit and not self.is_hidden_on_purpose(dataset, run_date)

        run_dates = sorted(self.folder_dates(dataset))
        committed_dates = list(
            compress(run_dates, parallel_map(is_committed, run_dates))
        )
        self.mark_complete(dataset, committed_dates)
        for run_date in committed_dates:
            log.info("%s was adopted from another writer", self.path(dataset, run_date))
        return committed_dates

    def read(
        self, dataset: Dataset, run_dates: Iterable[date] | None = None
    ) -> DataFrame:
        """Read all complete partitions, optionally limited to ``run_dates``.

        Returns an empty DataFrame if there are none. Parquet columns are resolved by name, so
        columns missing from older files are read as null. Files in other formats are ignored.
        """
        return self._load(dataset, self.partitions(dataset, run_dates))

    def read_partition(self, dataset: Dataset, run_date: date) -> DataFrame:
        """Read one run's partition. Raises :class:`MissingPartitionError` if there is none."""
        if not self.partitions(dataset, [run_date]):
            raise MissingPartitionError(
                f"{dataset.key} has no partition for {run_date}"
            )
        return self.read(dataset, [run_date])

    def read_latest(self, dataset: Dataset) -> DataFrame:
        """Read the latest partition. Raises :class:`MissingPartitionError` if there is none."""
        run_dates = self.partitions(dataset)
        if not run_dates:
            raise MissingPartitionError(f"{dataset.key} has no partitions")
        return self.read(dataset, run_dates[-1:])

    def write(
        self, dataset: Dataset, df: DataFrame, *, regroup: bool = False
    ) -> list[date]:
        """Overwrite the ``dt`` partitions present in ``df`` and return their dates.

        Use ``regroup`` when every task holds many run dates. It rebalances by date to produce
        well-sized files and splits large dates across multiple tasks.
        """
        return self._save(dataset, df, "overwrite", regroup)

    def append_unseen(self, dataset: Dataset, df: DataFrame, id_col: str) -> list[date]:
        """Deduplicate on ``id_col``, append rows with new IDs, and return all dates in ``df``.

        Only ``id_col`` is read from the affected partitions, within the ID range of ``df``. Files
        from an interrupted append are checked too, so retrying the call completes the append.
        """
        stats_df = df.select(F.collect_set("dt"), F.min(id_col), F.max(id_col))
        run_dates, min_id, max_id = stats_df.first()
        stored_df = self._load(
            dataset, self.folder_dates(dataset).intersection(run_dates)
        )
        existing_df = stored_df.filter(F.col(id_col).between(min_id, max_id))
        new_df = df.dropDuplicates([id_col]).join(existing_df, id_col, "left_anti")
        written_dates = self._save(dataset, new_df, "append", regroup=True)
        self.mark_complete(dataset, set(run_dates) - set(written_dates))
        return sorted(run_dates)

    def replace(
        self, dataset: Dataset, df: DataFrame, run_dates: Iterable[date]
    ) -> list[date]:
        """Like :meth:`write`, for runs where an empty result is valid.

        If a rerun produces no rows for one of ``run_dates``, the previous partition is withdrawn
        so that it is not mistaken for the new result.
        """
        written_dates = self.write(dataset, df)
        self.withdraw(dataset, set(run_dates) - set(written_dates))
        return written_dates

    def withdraw(self, dataset: Dataset, run_dates: Iterable[date]) -> None:
        """Soft-delete stale partitions: hide them from readers but keep their files."""
        for run_date in self.partitions(dataset, run_dates):
            log.warning(
                "%s is outdated and was withdrawn", self.path(dataset, run_date)
            )
            self._files.touch(f"{self.path(dataset, run_date)}/{WITHDRAWN_MARKER}")

    def mark_complete(self, dataset: Dataset, run_dates: Iterable[date]) -> None:
        """Write completion markers to make partitions visible, e.g. after an external write."""
        markers = [
            f"{self.path(dataset, run_date)}/{COMPLETE_MARKER}"
            for run_date in run_dates
        ]
        parallel_map(self._files.touch, markers)

    def _is_valid(self, dataset: Dataset, run_date: date) -> bool:
        path = self.path(dataset, run_date)
        exists = self._files.exists
        if exists(f"{path}/{COMPLETE_MARKER}"):
            return not exists(f"{path}/{WITHDRAWN_MARKER}")
        if path not in self._reported and self.file_names(dataset, run_date):
            self._reported.add(path)
            log.warning(
                "%s is skipped: it is unfinished, or must be adopted or imported", path
            )
        return False

    def _load(self, dataset: Dataset, run_dates: Collection[date]) -> DataFrame:
        if not run_dates:
            return create_literal_df(self.spark, [], dataset.schema)
        return self.spark.read.load(
            [self.path(dataset, run_date) for run_date in run_dates],
            format=dataset.format,
            schema=dataset.schema,
            basePath=self.path(dataset),
            pathGlobFilter=f"*.{dataset.format}",
            **FORMAT_OPTIONS[dataset.format],
        )

    def _save(
        self, dataset: Dataset, df: DataFrame, mode: str, regroup: bool
    ) -> list[date]:
        if missing_cols := sorted(set(dataset.schema.names) - set(df.columns)):
            raise ValueError(
                f"the rows for {dataset.key} lack the columns {missing_cols}"
            )
        df = df.to(dataset.schema)
        if dataset.format == "csv":
            df = df.select([_normalize_csv_nulls(field) for field in dataset.schema])
        if dataset.is_single_file:
            df = df.repartition("dt").sortWithinPartitions("dt", *dataset.csv_order)
        elif regroup:
            df = df.hint("rebalance", "dt")
        observation = Observation()
        df.observe(observation, F.collect_set("dt").alias("run_dates")).write.save(
            self.path(dataset),
            format=dataset.format,
            mode=mode,
            partitionBy="dt",
            **WRITE_OPTIONS,
            **FORMAT_OPTIONS[dataset.format],
            **(
                LARGE_DATASET_OPTIONS
                if dataset.bulky and dataset.format == "parquet"
                else {}
            ),
            **({"maxRecordsPerFile": 0} if dataset.is_single_file else {}),
        )
        run_dates = sorted(observation.get["run_dates"])
        if dataset.is_single_file:
            parallel_map(partial(self._name_single_file, dataset), run_dates)
        self.mark_complete(dataset, run_dates)
        return run_dates

    def _name_single_file(self, dataset: Dataset, run_date: date) -> None:
        path, (file_name,) = self.path(dataset, run_date), self.file_names(
            dataset, run_date
        )
        self._files.rename(f"{path}/{file_name}", f"{path}/{SINGLE_FILE}")


def _normalize_csv_nulls(field: StructField) -> Column:
    """Convert NaN and empty strings to null, so all missing values become empty CSV fields."""
    column = F.col(field.name)
    if field.dataType == DOUBLE:
        column = nan_to_null(column)
    elif field.dataType == TEXT:
        column = F.nullif(column, F.lit(""))
    return column.alias(field.name)
