"""Tests for sequence packing against exhaustive bin packing and the reference tokenizer."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from candlemill.llm.packing import assemble_sequences, pack_chunks, tokenize_and_chunk
from candlemill.llm.queries import sequence_packing, load_default_tokenizer
from candlemill.llm.tokenizing import Encoder, TokenizerSpec
from tests.building import make_df
from tests.llm.corpora import (
    bag,
    documents,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def spec() -> TokenizerSpec:
    return load_default_tokenizer()


def min_bin_count(sizes: list[int], capacity: int) -> int:
    """Compute the optimal bin count by bitmask DP over (bin count, load of the last bin)."""
    dp = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        steps = (
            (*dp[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        dp.append(
            min(
                (n, load + s) if load + s <= capacity else (n + 1, s)
                for n, load, s in steps
            )
        )
    return dp[-1][0]


def split_into_chunks(rows, spec: TokenizerSpec, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(spec.definition)
    chunks = []
    for doc_id, text, *_ in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            spec.end_id,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_gapless_sequences(packed_chunks: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), min_size=1, max_size=10))
def test_pack_bins_finds_optimal_packing(sizes):
    bins = pack_bins(sizes, 30, max_steps=10**6)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert max(map(sum, bins)) <= 30
    assert lower_bound(sizes, 30) <= len(bins) == min_bin_count(sizes, 30)


def test_pack_bins_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(best_fit_decreasing(sizes, 100)) == 110
    assert len(pack_bins(sizes, 100, max_steps=10**5)) == 90
    assert pack_bins(sizes, 100, max_steps=3) == best_fit_decreasing(sizes, 100)


@pytest.mark.parametrize("cached_words", [10, 10**6])
def test_per_word_encoding_matches_full_text_encoding(spec, monkeypatch, cached_words):
    monkeypatch.setattr("candlemill.llm.tokenizing.CACHED_WORDS", cached_words)
    rng = random.Random(1)
    fragments = [
        *"abZ.,!?:;' \n\t-7éİΣ́ \x85\x1c株😀",
        "'S",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    )
    per_word = Encoder(spec)
    full_text = Encoder(TokenizerSpec(spec.definition, spec.end_id))
    for batch in (pa.array(["", None]), texts[:3000], texts[2000:]):
        assert all(map(np.array_equal, per_word.encode(batch), full_text.encode(batch)))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        TokenizerSpec.from_file(path, 50256, by_word=True)
    full_text_spec = TokenizerSpec.from_file(path, 50256)
    rows = make_edge_case_documents()[:8]
    chunks_df = tokenize_and_chunk(documents(spark, rows), full_text_spec, 64)
    assert bag(chunks_df) == bag(split_into_chunks(rows, full_text_spec, 64))


def test_edge_cases_round_trip_through_packed_sequences(spark, spec):
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, make_edge_case_documents())),
        spec,
        300,
    )
    packed_df = pack_chunks(chunks_df, 300, shard_pieces=200)
    packed_chunks = packed_df.collect()
    assert bag(row[:5] for row in packed_chunks) == bag(
        split_into_chunks(make_edge_case_documents(), spec, 300)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(packed_chunks, 300)
    for chunk in packed_chunks:
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_splits_only_documents_exceeding_capacity(spark, spec):
    df = tokenize_and_chunk(documents(spark, [(1, "a " * 9), (2, "a " * 10)]), spec, 10)
    assert bag(df.select("doc_id", "start", "length")) == [
        (1, 0, 10),
        (2, 0, 10),
        (2, 10, 1),
    ]


def test_distributes_duplicate_rows_across_shards(spark):
    df = make_df(
        spark, "length int, shard string, serial string", [(5, "extra", "extra")] * 1000
    )
    packed_chunks = pack_chunks(df, 10, shard_pieces=100).collect()
    assert 500 <= count_gapless_sequences(packed_chunks, 10) <= 505
    assert len({row.sequence_id >> 32 for row in packed_chunks}) == 10


def test_handles_empty_input_and_rejects_oversized_chunks(spark, spec):
    assert pack_chunks(tokenize_and_chunk(documents(spark, []), spec)).collect() == []
    with pytest.raises(Exception, match="length from 1 to 10"):
        pack_chunks(make_df(spark, "length int", [(11,)]), 10)


def test_query_minimizes_sequence_count_on_sample_data(spark, sample_tables, spec):
    chunks = split_into_chunks(
        read_sample_rows(sample_tables, "documents", "doc_id", "text"), spec, 4096
    )
    packed_chunks = sequence_packing(spark, sample_tables).collect()
    assert bag(row[:5] for row in packed_chunks) == bag(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    assert count_gapless_sequences(packed_chunks, 4096) == lower_bound(
        [c[3] for c in chunks], 4096
    )
