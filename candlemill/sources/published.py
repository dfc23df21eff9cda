"""Read the published output of previous runs from current and legacy lake layouts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.history import current_scores
from candlemill.sources.datasets import PICKS, SCORE_HISTORY, Dataset
from candlemill.sources.lake import Lake, MissingPartitionError

log = logging.getLogger(__name__)


def read_scores(lake: Lake) -> DataFrame:
    """Read all scores, falling back to the picks dataset, where legacy lakes store them."""
    if lake.partitions(SCORE_HISTORY):
        return lake.read(SCORE_HISTORY)
    return lake.read(PICKS.with_schema(SCORE_HISTORY.schema))


def load_current_scores(lake: Lake) -> DataFrame:
    """Return the latest score per watchlist, date and ticker.

    ``backfilled`` flags rows that had no ``as_of_date`` and use the run date instead.
    """
    return current_scores(
        read_scores(lake).withColumn("backfilled", F.isnull("as_of_date"))
    )


def read_requested_partitions(
    lake: Lake, dataset: Dataset, requests: Mapping[str, date | None]
) -> DataFrame:
    """Read the partition for each named request's run date, or the latest if the date is None.

    Missing partitions are logged and skipped so that the other requests still succeed.
    """
    dfs = [lake.read(dataset, []).withColumn("request", F.lit(""))]
    for name, run_date in requests.items():
        try:
            df = (
                lake.read_partition(dataset, run_date)
                if run_date
                else lake.read_latest(dataset)
            )
        except MissingPartitionError as exc:
            log.warning("request '%s': %s", name, exc)
        else:
            dfs.append(df.withColumn("request", F.lit(name)))
    return reduce(DataFrame.unionByName, dfs)


def read_as_history(lake: Lake, dataset: Dataset, sequence_col: str) -> DataFrame:
    """Read a gold dataset from the daily run in the history schema that the reports expect.

    The daily run covers one watchlist and writes each row once, so both added columns are constant.
    """
    default_id = F.lit(0).cast("long")
    return lake.read(dataset).withColumns(
        {"list_id": default_id, sequence_col: default_id}
    )
