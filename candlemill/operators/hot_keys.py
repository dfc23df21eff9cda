"""Salted joins and group aggregates for skewed keys.

A window or an unsalted join sends a whole group to one task. Here each row is salted with a hash
of its own columns. Each group's aggregate records the salts in use and is replicated only to
those, so a hot key is spread over all salts while a small group adds no overhead. Both sides of
the join are plain shuffles, which adaptive query execution (AQE) can split further.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64  # one bit per salt in a 64-bit mask
LANE, LANES_IN_USE = "_lane", "_lanes_in_use"


def with_salt(df: DataFrame, *salt_cols: Column | str) -> DataFrame:
    """Add a deterministic, retry-safe salt by hashing columns that vary within a group."""
    return df.withColumn(LANE, F.pmod(F.hash(*salt_cols), F.lit(NUM_SALTS)))


def aggregate_salted(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate salted rows to one row per group, with a salt bitmask for :func:`salted_join`."""
    salt_mask = F.bit_or(F.expr(f"shiftleft(1L, {LANE})")).alias(LANES_IN_USE)
    return df.groupBy(*keys).agg(
        salt_mask, *(expr.alias(name) for name, expr in aggs.items())
    )


def salted_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to aggregates derived from :func:`aggregate_salted`. Null keys match."""
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.bit_get(LANES_IN_USE, salt) == 1,
    )
    aliases = {key: f"_group_{key}" for key in (*keys, LANE)}
    replicated = (
        agg_df.withColumn(LANE, F.explode(salts))
        .drop(LANES_IN_USE)
        .withColumnsRenamed(aliases)
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(replicated, join_conditions, how).drop(LANE, *aliases.values())


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    aggs: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, dropping groups that do not satisfy ``having``.

    ``df`` is read twice.
    """
    df = with_salt(df, *salt_cols)
    agg_df = aggregate_salted(df, keys, aggs)
    return salted_join(df, agg_df if having is None else agg_df.filter(having), keys)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join to a lookup table with unique keys. ``df`` is read twice."""
    df = with_salt(df, *salt_cols)
    return salted_join(
        df, aggregate_salted(df, keys, {}).join(lookup, list(keys)), keys, how
    )
