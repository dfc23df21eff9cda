"""Tests for source mixing: capped weighted targets and hash-based resampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlemill.llm.mixing import MixSpec, mix_sources, plan_mix
from candlemill.llm.queries import DEFAULT_MIX, source_mix
from tests.llm import brute_force
from tests.llm.corpora import (
    bag,
    documents,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)


def compute_mix_targets(rows) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    return sizes, brute_force.mix_targets(sizes, (5, 2, 1), 1.5, 2)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_plans_edge_cases_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("candlemill.llm.mixing.BROADCAST_BYTES", broadcast_bytes)
    rows = make_edge_case_documents()
    sizes, targets = compute_mix_targets(rows)
    plan = plan_mix(
        with_conflicting_columns(documents(spark, rows)), DEFAULT_MIX
    ).collect()
    assert bag(row[:3] for row in plan) == bag(rows)
    for row in plan:
        assert (row.size, row.source_size) == (
            len(brute_force.words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        assert row.taken == row.copies * row.size <= 2 * row.size


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [(1, "w " * 10, "a"), (2, "w " * 40, "b"), (3, "w " * 50, None)]
    plan_df = plan_mix(documents(spark, rows), DEFAULT_MIX).orderBy("doc_id")
    assert [row.target for row in plan_df.collect()] == [20, 80, 50]


def test_sampling_approximates_targets_and_is_deterministic(spark):
    source = F.element_at(
        F.lit(["hot", "hot", "hot", "b", "c"]), (F.col("id") % 5 + 1).cast("int")
    )
    df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("one two"), source
    )
    df = df.toDF("doc_id", "text", "source")
    spec = MixSpec({"hot": 1, "b": 1}, budget=0.6)
    plan_df = plan_mix(df, spec)
    sampled_words = dict(plan_df.groupBy("source").sum("taken").collect())
    assert sampled_words == pytest.approx(
        {"hot": 12_000, "b": 12_000, "c": 0}, rel=0.03
    )
    assert bag(plan_df) == bag(plan_mix(df.repartition(3), spec))


def test_mix_replicates_full_rows_according_to_plan(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    plan = (
        plan_mix(df, DEFAULT_MIX).select("doc_id", "text", "source", "copies").collect()
    )
    mixed_df = mix_sources(df, DEFAULT_MIX)
    assert mixed_df.columns == df.columns
    expected = [row[:3] for row in plan for _ in range(row.copies)]
    assert bag(mixed_df) == bag(with_conflicting_columns(documents(spark, expected)))


def test_handles_empty_input_and_rejects_empty_weights(spark):
    assert mix_sources(documents(spark, []), DEFAULT_MIX).collect() == []
    with pytest.raises(ValueError):
        MixSpec([])


def test_query_matches_reference_on_sample_data(spark, sample_tables):
    rows = read_sample_rows(sample_tables, "documents", "doc_id", "text", "source")
    targets = compute_mix_targets(rows)[1]
    actual = {
        row.doc_id: row.target for row in source_mix(spark, sample_tables).collect()
    }
    assert actual == pytest.approx(
        {doc_id: targets[source] for doc_id, _, source in rows}
    )
