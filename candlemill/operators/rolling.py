"""Rolling means and standard deviations over the rows of a series, in date order.

A sliding window frame makes Spark re-aggregate the whole frame for every row, and subtracting two
cumulative sums would propagate an old outlier's rounding error indefinitely. Means are therefore
built from block sums: one window sums the trailing ``BLOCK_SIZE`` rows, and a second adds those
sums at a stride of ``BLOCK_SIZE``. A null value or missing row makes its sums null, as intended.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 5

# Output column name -> (source column, window size in rows).
RollingWindowSpecs = Mapping[str, tuple[str, int]]


def with_rolling(
    rows: DataFrame,
    series: Sequence[str],
    means: RollingWindowSpecs,
    deviations: RollingWindowSpecs,
) -> DataFrame:
    """Add rolling means and sample standard deviations, null if any window value is missing."""
    window_spec = f"PARTITION BY {', '.join(series)} ORDER BY date"

    def build_lags(column: str, offsets: Iterable[int]) -> list[str]:
        return [
            f"lag({column}, {n}) OVER ({window_spec})" if n else column for n in offsets
        ]

    def build_mean(column: str, length: int) -> str:
        aligned_length = length - length % BLOCK_SIZE
        blocks = build_lags(f"_block_{column}", range(0, aligned_length, BLOCK_SIZE))
        return f"({' + '.join(blocks + build_lags(column, range(aligned_length, length)))}) / {length}"

    def build_stddev(column: str, length: int) -> str:
        frame = f"OVER ({window_spec} ROWS {length - 1} PRECEDING)"
        return f"IF(count({column}) {frame} = {length}, stddev_samp({column}) {frame}, NULL)"

    block_sums = {
        f"_block_{column}": F.expr(" + ".join(build_lags(column, range(BLOCK_SIZE))))
        for column, _ in means.values()
    }
    statistics = {name: F.expr(build_mean(*window)) for name, window in means.items()}
    statistics |= {
        name: F.expr(build_stddev(*window)) for name, window in deviations.items()
    }
    return rows.withColumns(block_sums).withColumns(statistics).drop(*block_sums)
