"""Tests for duplicate span removal against a brute-force reference that counts every window."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import bwt
from candlemill.llm.anchors import STRETCH, chunk_by_anchor
from candlemill.llm.arrays import flatten_bytes
from candlemill.llm.queries import repeated_passages
from candlemill.llm.repeats import remove_duplicate_spans, deduplicate_text
from tests.llm import brute_force
from tests.llm.corpora import (
    bag,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def assert_matches_reference(spark, rows, length, **options):
    deduplicated = remove_duplicate_spans(
        documents(spark, rows), length, **options
    ).collect()
    expected = brute_force.repeats([row[1] for row in rows], length)
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in deduplicated
    ]
    assert bag(actual) == bag((row[0], *result) for row, result in zip(rows, expected))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 20))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(text, limit):
    text = [*text, bwt.END]
    symbols = np.array(text, np.uint16)
    suffix_array = bwt.build_suffix_array(symbols)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert list(bwt.build_lcp_array(symbols[suffix_array - 1], limit)) == [
        min(n, limit) for n in lcp_lengths
    ]


def test_identical_windows_share_anchor_regardless_of_position():
    shared_text = generate_text(1, 6000)
    texts = [shared_text, "", generate_text(2, 500) + shared_text, "ab" * STRETCH * 2]
    chunks = chunk_by_anchor(*flatten_bytes(pa.array(texts)), 50)
    encoded = [text.encode() for text in texts]
    anchors = {}
    window_count = 0
    for text_index, offset, count, anchor in zip(
        chunks.text, chunks.start, chunks.windows, chunks.anchor
    ):
        for start in range(offset, offset + count):
            assert (
                anchors.setdefault(encoded[text_index][start : start + 50], anchor)
                == anchor
            )
            window_count += 1
    assert window_count == sum(max(len(data) - 49, 0) for data in encoded)
    assert (
        chunks.text == 3
    ).sum() == 4, "periodic text gives few pieces of bounded length"


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("crowded_bytes", [0, 600, 1 << 20])
def test_edge_cases_match_reference_at_any_skew_threshold(spark, crowded_bytes):
    assert_matches_reference(
        spark, make_edge_case_documents(), 200, crowded_bytes=crowded_bytes
    )


@pytest.mark.parametrize("length", [1, 9, 14])
def test_overlapping_duplicate_spans_match_reference(spark, length, monkeypatch):
    monkeypatch.setattr("candlemill.llm.repeats.BLOCK_BYTES", 300)
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aab", k=rng.randint(0, 70)))) for n in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert_matches_reference(spark, [*rows, (99, "z")], length)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_length_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    texts = [
        "1abcde2",
        "3abcde4",
        "5wxyz6",
        "7wxyz8",
        "pq",
        "rst",
        "pqrst",
        "mmmmmm",
        "nnnnn",
    ]
    result_df = remove_duplicate_spans(documents(spark, enumerate(texts)), 5).orderBy(
        "doc_id"
    )
    assert [row.kept_text for row in result_df.collect()] == [
        "12",
        "34",
        *texts[2:7],
        "",
        "nnnnn",
    ]


def test_splitting_multibyte_character_leaves_valid_text(spark):
    result_df = remove_duplicate_spans(
        documents(spark, [(1, "1shareé!"), (2, "2shareè?")]), 5
    ).sort("doc_id")
    assert result_df.select("kept_bytes", "kept_text").first() == (b"1\xa9!", "1!")


def test_preserves_other_columns_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "only this"),
        (4, "only this"),
        (5, "not only this!"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    result_df = deduplicate_text(input_df, 9)
    assert result_df.columns == input_df.columns
    assert bag(result_df) == bag(
        with_conflicting_columns(documents(spark, [*rows[:2], (5, "not !")]))
    )
    assert remove_duplicate_spans(input_df, 9).columns.count("kept_text") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_repeated_passages_matches_reference_and_reuses_exchange(
    spark, sample_tables, capsys
):
    ids, texts = zip(*read_sample_rows(sample_tables, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, brute_force.repeats(texts, 200)
        )
        for size in [len(text.encode())]
    ]
    result_df = repeated_passages(spark, sample_tables)
    assert bag(result_df) == bag(expected)
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
