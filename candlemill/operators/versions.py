"""Deduplicate redelivered, corrected and reprocessed records to their latest version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date"}
# Skew threshold: a series with more rows is deduplicated before it is shuffled to a single task.
CROWDED_ROWS = 100_000


def latest(frame: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` per key. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window: map-side partial aggregation leaves one row per key
    in each task, so heavily duplicated keys do not skew the shuffle.
    """
    value_types = {name: dtype for name, dtype in frame.dtypes if name not in keys}
    grouped = frame.groupBy(*keys)
    if len(version) == 1 and set(value_types.values()) <= FIXED_WIDTH_TYPES:
        # Per-column aggregates let Spark use hash instead of sort aggregation and prune columns.
        latest_df = grouped.agg(
            *(F.max_by(name, version[0]).alias(name) for name in value_types)
        )
    else:
        latest_row = F.max_by(F.struct(*value_types), F.struct(*version))
        latest_df = grouped.agg(latest_row.alias("_winner")).select(*keys, "_winner.*")
    return latest_df.select(frame.columns)


def latest_within_partitions(
    frame: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`latest`, for input already partitioned by a subset of the keys.

    Preserves the partitioning and sorts by key, which downstream windows can reuse.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, version))
    ranked = frame.withColumn("_place", F.row_number().over(newest_first))
    return ranked.filter(F.col("_place") == 1).drop("_place")


def thinned(
    frame: DataFrame,
    series: str,
    keys: Sequence[str],
    version: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Drop superseded rows from oversized series to avoid skew when shuffling by ``series``.

    All other rows pass through without a shuffle. The driver collects one hash per skewed series.
    Detecting skew takes one scan of ``frame``, or of ``counts`` if given, whose ``row_count`` must
    sum to the number of rows in each series.
    """
    series_hash = F.xxhash64(series)
    source, row_count = (
        (frame, F.count("*")) if counts is None else (counts, F.sum("row_count"))
    )
    sizes = source.groupBy(series_hash.alias("code")).agg(row_count.alias("count"))
    skewed_hashes = [
        row.code for row in sizes.filter(F.col("count") > CROWDED_ROWS).collect()
    ]
    if not skewed_hashes:
        return frame
    deduplicated = latest(frame.filter(series_hash.isin(skewed_hashes)), keys, version)
    return frame.filter(~series_hash.isin(skewed_hashes)).unionByName(deduplicated)


def latest_run_date_subquery(frame: DataFrame) -> Column:
    """Return the latest ``dt`` as a scalar subquery, which scans can use for partition pruning."""
    return frame.select(F.max("dt")).scalar()


def filter_latest_run(frame: DataFrame) -> DataFrame:
    """Return the rows with the latest ``dt``."""
    return frame.filter(F.col("dt") == latest_run_date_subquery(frame))


def collect_run_dates(frame: DataFrame) -> list[date]:
    """Collect the distinct ``dt`` values, ascending. The result is small: at most one per day."""
    return sorted(row.dt for row in frame.select("dt").distinct().collect())


def get_latest_run_date(frame: DataFrame) -> date:
    """Return the latest ``dt``, or today's date if the DataFrame is empty."""
    return frame.select(F.max("dt")).first()[0] or date.today()
