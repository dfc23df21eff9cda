"""Mix sources to target weights by upsampling or downsampling their documents.

All steps are DataFrame expressions. Aggregation produces just one row per source, and the texts
are not shuffled as long as that table is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.llm.columns import (
    WORD_PATTERN,
    literal_struct_array,
    pack_row,
    text_or_empty,
    uniform,
    unpack_row,
)
from candlemill.operators.hot_keys import (
    LANES_IN_USE,
    salted_join,
    aggregate_salted,
    with_salt,
)
from candlemill.operators.ordering import number_rows

BROADCAST_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class MixSpec:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, weights
    are assigned round-robin to the sources in code-point order, nulls last. A total of ``budget``
    times the corpus size is allocated by weight. Each source is capped at ``max_repeats`` times its
    own size, and the excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(documents: DataFrame, spec: MixSpec) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds or replaces ``size`` (word count), ``source_size``, ``target`` (the source's target word
    count), ``taken`` (words the document contributes) and ``copies``. With a sampling rate of
    target / source_size, a document gets floor(rate) copies, plus one more with probability equal
    to the fractional part. Sampling hashes the seed, id and text, so it is deterministic across
    reruns and duplicate rows.

    A null source is treated as a separate source. A null or blank text has size 0, and a source
    with no words has target 0 and is not sampled.
    """
    text = text_or_empty()
    sized_docs = documents.select(
        pack_row(),
        "source",
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        uniform(F.lit(spec.seed), "doc_id", text).alias("draw"),
    )
    sized_docs = with_salt(sized_docs, "draw")
    sources = materialize(
        aggregate_salted(sized_docs, ["source"], {"source_size": F.sum("size")})
    )
    targets = _with_targets(materialize(_with_weights(sources, spec.weights)), spec)

    name_bytes = F.coalesce(F.octet_length("source"), F.lit(0))
    if (
        sources.select(F.sum(name_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    ) <= BROADCAST_BYTES:
        lookup = F.broadcast(
            targets.drop(LANES_IN_USE).withColumnRenamed("source", "name")
        )
        joined = sized_docs.join(lookup, F.col("source").eqNullSafe(F.col("name")))
    else:
        joined = salted_join(sized_docs, targets, ["source"])

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    size_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row(
        joined, {**size_cols, "taken": copies * F.col("size"), "copies": copies}
    )


def mix_sources(documents: DataFrame, spec: MixSpec) -> DataFrame:
    """Repeat each row by its copy count from :func:`plan_mix`, leaving the columns unchanged."""
    plan = plan_mix(
        documents.select("doc_id", "text", "source", F.struct("*").alias("all")), spec
    )
    repeated = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return plan.select("all", repeated).select("all.*")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            {"name": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        weights_expr = F.inline(
            literal_struct_array(rows, "name string, weight double")
        )
        weights_df = sources.sparkSession.range(1).select(weights_expr)
        joined = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": 0.0})
    ranked = number_rows(sources, [], [F.asc_nulls_last("source")], {"rank": []})
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_idx]
    ).drop("rank")


def _with_targets(sources: DataFrame, spec: MixSpec) -> DataFrame:
    """Add each source's target word count, allocating the budget by water-filling.

    The words per unit of weight are raised until the uncapped sources absorb the remaining budget.
    The set of capped sources can only grow, and each iteration collects just four aggregates.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(spec.max_repeats)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        corpus_size, num_capped, capped_size, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            # Sum as decimals so that the total does not depend on row order.
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = (
            spec.budget * corpus_size - spec.max_repeats * capped_size
        ) / float(uncapped_weight)
        prev_num_capped = num_capped
