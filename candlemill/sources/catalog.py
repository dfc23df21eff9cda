"""Register data lake directories as external tables so they can be queried with SQL."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.sources.datasets import Dataset
from candlemill.sources.lake import Lake

log = logging.getLogger(__name__)


def table_name(dataset: Dataset) -> str:
    """Return a dataset's catalog table name, such as ``gold_predictions``."""
    return f"{dataset.layer}_{dataset.name}"


class Catalog:
    """A Spark catalog database of external tables backed by a data lake."""

    def __init__(self, lake: Lake, database: str) -> None:
        self.lake = lake
        self.spark = lake.spark
        self.database = database

    def qualified_name(self, dataset: Dataset) -> str:
        """Return a dataset's quoted ``database.table`` identifier for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table_name(dataset))}"

    def register(self, dataset: Dataset, adopt: bool = False) -> None:
        """Create or replace a dataset's external table, partitioned by the string column ``dt``."""
        table = self.qualified_name(dataset)
        database_location = _quote_string_literal(
            f"{self.lake.root}/databases/{self.database}"
        )
        database = _quote_identifier(self.database)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}"
        )
        if self.spark.catalog.tableExists(table):
            self._require_external(table)
            self.spark.sql(f"DROP TABLE {table}")
        columns_ddl = ", ".join(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in dataset.schema
            if field.name != "dt"
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}, dt STRING) USING parquet "
            f"PARTITIONED BY (dt) LOCATION {_quote_string_literal(self.lake.path(dataset))}"
        )
        self.discover_partitions(dataset, adopt)

    def discover_partitions(self, dataset: Dataset, adopt: bool = False) -> None:
        """Register committed partitions, including externally written ones if ``adopt`` is set.

        ``MSCK REPAIR TABLE`` also works, but would add partially written partitions. Only this
        library's own partial writes and withdrawn partitions are ever dropped from the catalog.
        """
        table = self.qualified_name(dataset)
        if adopt:
            self.lake.adopt(dataset)
        if committed_dates := self.lake.partitions(dataset):
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {_format_partition_specs(committed_dates, ' ')}"
            )
        uncommitted_dates = sorted(
            self.lake.folder_dates(dataset).difference(committed_dates)
        )
        if hidden_dates := [
            run_date
            for run_date in uncommitted_dates
            if self.lake.is_hidden_on_purpose(dataset, run_date)
        ]:
            self._require_external(table)
            log.warning("%s leaves out %s", table, ", ".join(map(str, hidden_dates)))
            self.spark.sql(
                f"ALTER TABLE {table} DROP IF EXISTS {_format_partition_specs(hidden_dates, ', ')}"
            )
        self.spark.catalog.refreshTable(table)

    def row_counts(self, datasets: Iterable[Dataset]) -> DataFrame:
        """Count the rows visible through the catalog per table and run date."""
        counts = (
            self.spark.table(self.qualified_name(dataset))
            .groupBy(
                F.lit(table_name(dataset)).alias("table_name"),
                F.col("dt").cast("date").alias("dt"),
            )
            .agg(F.count("*").alias("row_count"))
            for dataset in datasets
        )
        return reduce(DataFrame.unionByName, counts)

    def _require_external(self, table: str) -> None:
        """Raise unless the table is external, so that drops remove only metadata, not files."""
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; changing it could lose data"
            )


def _format_partition_specs(run_dates: Iterable[date], separator: str) -> str:
    return separator.join(f"PARTITION (dt = '{run_date}')" for run_date in run_dates)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
