"""Ranks and running totals within groups that may be far too large for one task.

A window sends a whole group to one task. Here rows are range-partitioned on the full sort key
instead, so a large group spans many partitions, even with ties in the leading columns. Each
partition's running total starts from an offset: the group's total over all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import materialize

SLICE, OPENING = "_slice", "_opening"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    totals: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add cumulative sums of ``value`` within each ``keys`` group, sorted by ``order_by``.

    ``totals`` maps each output column name to its additional grouping columns. All totals share
    the same two shuffles.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE, F.spark_partition_id()
        )
    )
    increments = partitioned.withColumns(
        {OPENING: F.lit(False), **dict.fromkeys(totals, value)}
    )
    offsets = _compute_partition_offsets(partitioned, keys, value, totals)
    increments = increments.unionByName(offsets, allowMissingColumns=True)
    total_cols = {}
    for name, subkeys in totals.items():
        window = Window.partitionBy(SLICE, *keys, *subkeys).orderBy(
            F.desc(OPENING), *order_by
        )
        total_cols[name] = F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
    summed = increments.repartition(SLICE, *keys).withColumns(total_cols)
    return summed.filter(~F.col(OPENING)).drop(SLICE, OPENING)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_cols: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add 1-based row numbers per group, sorted by ``order_by``; see :func:`running_totals`."""
    return running_totals(df, keys, order_by, F.lit(1).cast("long"), output_cols)


def _compute_partition_offsets(
    partitioned: DataFrame,
    keys: Sequence[str],
    value: Column,
    totals: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute the offsets for all totals in one aggregation, nulling each total's unused keys."""
    total_name = F.col("_total_name")
    offset = F.col("_balance")

    def null_if_unused(column: str) -> Column:
        dependent_totals = [
            name for name, subkeys in totals.items() if column in subkeys
        ]
        return F.when(total_name.isin(dependent_totals), F.col(column))

    subkey_cols = {
        key: null_if_unused(key) for subkeys in totals.values() for key in subkeys
    }
    all_keys = ["_total_name", *keys, *subkey_cols]
    window = (
        Window.partitionBy(*all_keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.withColumn("_total_name", F.explode(F.lit(list(totals))))
        .withColumns({"_balance": value, **subkey_cols})
        .groupBy(SLICE, *all_keys)
        .agg(F.sum(offset).alias("_balance"))
        .withColumn("_balance", F.sum(offset).over(window))
        .filter(offset.isNotNull())
        .withColumns({name: F.when(total_name == name, offset) for name in totals})
        .withColumn(OPENING, F.lit(True))
        .drop("_total_name", "_balance")
    )
