"""Tests for the quality classifier, measuring accuracy on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.quality_classifier import (
    ClassifierSpec,
    hash_ngram_features,
    keep_quality,
    score_quality,
    train_classifier,
)
from candlemill.llm.queries import quality_scores, train_quality_weights, read_documents
from tests.building import make_df
from tests.llm.corpora import (
    bag,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
SPEC = ClassifierSpec(hash_bits=16, shard_examples=150)


def example(number: int) -> tuple[int, str]:
    """Generate a row: prose for even ids, one of three kinds of low-quality text for odd ids."""
    words = generate_text(number, 30 + number % 90).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return number, low_quality_texts[number % 3] if number % 2 else " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, map(example, range(500)))


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(
        spark, LABELS_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def weights(corpus, labels):
    return train_classifier(corpus, labels, SPEC)


def test_classifies_unseen_documents(corpus, weights):
    filtered_df = keep_quality(corpus.filter("doc_id >= 400"), weights, 0.7)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(400, 500, 2)
    )


def test_learns_from_word_order_alone(spark):
    df = documents(spark, [(n, ["ka lo mi", "mi lo ka"][n % 2]) for n in range(60)])
    fitted_weights = train_classifier(
        df, make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)]), SPEC
    )
    assert {row.text for row in keep_quality(df, fitted_weights, 0.7).collect()} == {
        "mi lo ka"
    }


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, corpus, labels, weights
):
    invalid_df = make_df(
        spark, LABELS_SCHEMA, [(None, 1), (450, None), (451, 7), (9999, 0)]
    )
    duplicated_df = with_conflicting_columns(corpus.union(corpus)).repartition(5)
    refit_weights = train_classifier(
        duplicated_df, labels.union(labels).union(invalid_df), SPEC
    )
    assert np.array_equal(refit_weights, weights)


def test_max_examples_and_l1_penalty_increase_sparsity(corpus, labels, weights):
    for overrides in ({"max_examples": 5}, {"l1": 2.0}):
        sparse_weights = train_classifier(
            corpus, labels, ClassifierSpec(**vars(SPEC) | overrides)
        )
        assert 0 < np.count_nonzero(sparse_weights) < np.count_nonzero(weights)


def test_scores_each_edge_case_on_its_full_text(spark, weights):
    scored = score_quality(
        with_conflicting_columns(documents(spark, make_edge_case_documents())), weights
    ).collect()
    assert bag(row[:3] for row in scored) == bag(make_edge_case_documents())
    for row in scored:
        ((features, values),) = hash_ngram_features(
            pa.array([row.text], pa.string()), SPEC.hash_bits
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-weights[features] @ values)))
    noisy_suffix_df = documents(spark, [(1, generate_text(1, 3000) + " | x" * 30_000)])
    assert score_quality(noisy_suffix_df, weights).first().score < 0.5


def test_score_is_one_half_without_training_examples(spark, labels, caplog):
    untrained_weights = train_classifier(documents(spark, []), labels, SPEC)
    assert "no document has a label" in caplog.text
    assert (
        score_quality(documents(spark, [(1, "ka")]), untrained_weights).first().score
        == 0.5
    )
    assert score_quality(documents(spark, []), untrained_weights).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, sample_tables):
    quality = dict(read_sample_rows(sample_tables, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    test_rows = [row for row in rows if row.held_out and row.doc_id in quality]
    assert sum(row.predicted == quality[row.doc_id] for row in test_rows) >= 0.9 * len(
        test_rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables, tmp_path):
    flipped = [
        (doc_id, 1 - quality if zlib.crc32(b"%d" % doc_id) % 4 == 2 else quality)
        for doc_id, quality in read_sample_rows(
            sample_tables, "labels", "doc_id", "quality"
        )
    ]
    make_df(spark, "doc_id long, quality int", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    df = read_documents(spark, sample_tables)
    assert np.array_equal(
        *(train_quality_weights(df, str(path)) for path in (sample_tables, tmp_path))
    )
