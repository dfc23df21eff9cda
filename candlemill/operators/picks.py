"""Rank scored tickers and select daily picks subject to sector quotas.

Scores must have one row per ``keys`` group and ticker, with a non-null ``predicted_probability``.
They are ranked by probability descending, then ticker ascending. Without a ``sector`` column every
sector is treated as unknown, and selection reduces to a plain top-k.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.operators.ordering import number_rows
from candlemill.settings import DEFAULTS, PickSettings

RANK_PARTITIONS = {"rank": [], "sector_rank": ["sector"]}
WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def score_sort_order() -> list[Column]:
    """Return the deterministic sort order for scores within a group."""
    return [F.desc("predicted_probability"), F.asc("ticker")]


def select_picks(
    scores: DataFrame, keys: Sequence[str], rules: PickSettings = DEFAULTS.picks
) -> DataFrame:
    """Return each group's picks with a ``by_quota`` flag and a 1-based ``rank``.

    Each sector quota is filled with that sector's top tickers; remaining slots up to ``top_k`` go
    to the highest remaining scores. Quota picks are kept even if their total exceeds ``top_k``.
    """
    picks = _select_candidates(scores, keys, rules).filter("is_pick").drop("is_pick")
    return picks.withColumn("rank", _place(keys).cast("long"))


def flag_picks(
    scores: DataFrame, keys: Sequence[str], rules: PickSettings = DEFAULTS.picks
) -> DataFrame:
    """Add ``is_pick`` to every score. The input is materialized because it is read twice."""
    join_keys = [*keys, "ticker"]
    scores = materialize(scores)
    picks = (
        _select_candidates(scores, keys, rules)
        .filter("is_pick")
        .select(*join_keys, "is_pick")
    )
    return scores.join(picks, join_keys, "left").fillna({"is_pick": False})


def rank_all(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each score's ``rank`` and ``sector_rank`` within its group."""
    return number_rows(_with_sector(scores), keys, score_sort_order(), RANK_PARTITIONS)


def rank_picks_first(
    scores: DataFrame,
    keys: Sequence[str],
    rules: PickSettings = DEFAULTS.picks,
    sector_rank: bool = True,
) -> DataFrame:
    """Add ``is_pick``, a ``rank`` that puts the picks first, and optionally ``sector_rank``.

    A sector's picks are always its top tickers, so both ranks can share one sort order.
    """
    order_by = [F.desc("is_pick"), *score_sort_order()]
    rank_cols = RANK_PARTITIONS if sector_rank else {"rank": []}
    return number_rows(
        flag_picks(_with_sector(scores), keys, rules), keys, order_by, rank_cols
    )


def top_scores_with_cutoff(
    scores: DataFrame,
    keys: Sequence[str],
    leaders: int = 20,
    rules: PickSettings = DEFAULTS.picks,
) -> DataFrame:
    """Return each group's top scores with ``position`` and ``cutoff`` (lowest pick probability)."""
    pick_probability = F.when(F.col("is_pick"), F.col("predicted_probability"))
    return (
        _select_candidates(scores, keys, rules, depth=leaders)
        .withColumn("position", _place(keys).cast("long"))
        .withColumn("cutoff", F.min(pick_probability).over(Window.partitionBy(*keys)))
        .filter(F.col("position") <= leaders)
    )


def compare_rules(
    scores: DataFrame, keys: Sequence[str], rule_sets: Mapping[str, PickSettings]
) -> DataFrame:
    """Return each rule set's picks, tagged by ``setting``, from a single pass over the scores."""
    sectors = {sector for rules in rule_sets.values() for sector in rules.quotas}
    depth = max(_required_depth(rules) for rules in rule_sets.values())
    candidates = materialize(
        _top_n_per_sector(scores, keys, sectors, depth).select(scores.columns)
    )
    picks = (
        select_picks(candidates, keys, rules).withColumn("setting", F.lit(name))
        for name, rules in rule_sets.items()
    )
    return reduce(DataFrame.unionByName, picks)


def _with_sector(scores: DataFrame) -> DataFrame:
    if "sector" in scores.columns:
        return scores
    return scores.withColumn("sector", F.lit(None).cast("string"))


def _place(keys: Sequence[str], *sort_prefix: Column) -> Column:
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_prefix, *score_sort_order())
    )


def _required_depth(rules: PickSettings) -> int:
    return max([rules.top_k, *rules.quotas.values()])


def _top_n_per_sector(
    scores: DataFrame, keys: Sequence[str], sectors: Iterable[str], depth: int
) -> DataFrame:
    """Return the top ``depth`` scores per group and sector, pooling sectors not in ``sectors``.

    Spark applies row number limits in each task before the shuffle (WindowGroupLimit), so each
    task shuffles only a few rows per group, regardless of group size. If ``depth`` exceeds the
    threshold for that optimization, range-partitioned ranking is used instead.
    """
    bucket = F.when(F.col("sector").isin(sorted(sectors)), F.col("sector"))
    bucketed = _with_sector(scores).withColumn("_lane", bucket)
    bucket_keys = [*keys, "_lane"]
    if depth <= int(scores.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF)):
        ranked = bucketed.withColumn("_lane_place", _place(bucket_keys))
    else:
        ranked = number_rows(
            bucketed, bucket_keys, score_sort_order(), {"_lane_place": []}
        )
    return ranked.filter(F.col("_lane_place") <= depth).drop("_lane")


def _select_candidates(
    scores: DataFrame, keys: Sequence[str], rules: PickSettings, depth: int = 0
) -> DataFrame:
    """Return a superset of the picks and top ``depth`` scores, with ``by_quota`` and ``is_pick``."""
    quota = F.coalesce(
        *(
            F.when(F.col("sector") == sector, slots)
            for sector, slots in rules.quotas.items()
        ),
        F.lit(0),
    )
    in_top_k = _place(keys, F.desc("by_quota")) <= rules.top_k
    return (
        _top_n_per_sector(
            scores, keys, rules.quotas, max(depth, _required_depth(rules))
        )
        .withColumn("by_quota", F.col("_lane_place") <= quota)
        .withColumn("is_pick", F.col("by_quota") | in_top_k)
        .drop("_lane_place")
    )
