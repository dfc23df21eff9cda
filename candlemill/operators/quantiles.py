"""Quantiles for groups of any size: mergeable sketches and exact weighted medians."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.operators.ordering import running_totals

# Allowed rank error of a quantile estimate, as a fraction of the value count.
RANK_ERROR = 0.001

# Each group's per-task sketches are merged into this many buckets before the final merge.
MERGE_BUCKETS = 256


def build_partial_sketches(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Build a KLL ``sketch`` per group, ``feature`` and merge bucket in a single scan.

    Sketches are sized so that ``rank_error`` is seven standard errors. At the default that is
    about 200 kB each, regardless of the number of input values.
    """
    sketch_size = max(math.ceil(8 / rank_error), 8)
    sketches = ", ".join(
        f"'{name}', kll_sketch_agg_double(`{name}`, {sketch_size})" for name in columns
    )
    return (
        df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy(*by, "_lane")
        .agg(F.expr(f"map({sketches})").alias("sketches"))
        .select(*by, F.explode("sketches").alias("feature", "sketch"))
    )


def merge_sketches() -> Column:
    """Return the aggregate expression that merges KLL sketches."""
    return F.kll_merge_agg_double("sketch")


def read_sketches(sketches: DataFrame, ranks: Mapping[str, float]) -> DataFrame:
    """Replace each ``sketch`` with its ``value_count`` and named quantiles, dropping empty ones."""
    count = F.kll_sketch_get_n_double("sketch")
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(map(float, ranks.values())))
    )
    return (
        sketches.withColumns(
            {"value_count": count, "_estimates": F.when(count > 0, estimates)}
        )
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("_estimates")[index] for index, name in enumerate(ranks)}
        )
        .drop("sketch", "_estimates")
    )


def approximate_quantiles(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], ranks: Mapping[str, float]
) -> DataFrame:
    """Return the exact count and approximate quantiles per group and non-empty ``feature``."""
    partials = build_partial_sketches(df, by, columns)
    return read_sketches(
        partials.groupBy(*by, "feature").agg(merge_sketches().alias("sketch")), ranks
    )


def medians_in_one_task(
    tallies: DataFrame, by: Sequence[str], *others: Column
) -> DataFrame:
    """Compute each group's exact ``median`` of ``value`` weighted by ``weight``, plus ``others``.

    All distinct values of a group go to one task, so the caller must ensure low cardinality.
    """
    median = F.percentile("value", 0.5, F.col("weight"))
    return tallies.groupBy(*by).agg(median.alias("median"), *others)


def medians_by_ranges(
    tallies: DataFrame, by: Sequence[str], *others: Column
) -> DataFrame:
    """Compute the same result as :func:`medians_in_one_task` for groups of any cardinality."""
    weight = F.col("weight")
    cumulative = F.col("_through")
    total = F.col("_total")
    tallies = materialize(tallies)
    totals = tallies.groupBy(*by).agg(F.sum(weight).alias("_total"), *others)
    spans_midpoint = (2 * (cumulative - weight) <= total) & (total <= 2 * cumulative)
    values = tallies.select(*by, "value", weight)
    return (
        running_totals(values, by, ["value"], weight, {"_through": []})
        .join(totals.select(*by, total), list(by))
        .filter(spans_midpoint)
        .groupBy(*by)
        .agg((2 * F.avg(F.col("value") / 2)).alias("median"))
        .join(totals.drop("_total"), list(by))
    )
