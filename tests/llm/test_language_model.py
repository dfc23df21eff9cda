"""Tests for the HMM language model against a brute-force sum over all state paths."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from candlemill.llm import hmm
from candlemill.llm.arrays import sizes_to_offsets
from candlemill.llm.hmm import Hmm
from candlemill.llm.language_model import (
    END,
    FIRST_WORD,
    RARE,
    LanguageModelSpec,
    score_documents,
    train_language_model,
)
from candlemill.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)

SEQUENCES = [[0], [2, 1, 1, 3, 0], [3, 3, 0], [1, 2, 3, 1, 2, 0]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), sizes_to_offsets(
    [len(sequence) for sequence in SEQUENCES]
)
MODEL = Hmm(np.random.default_rng(1).uniform(0, 30, (2 + 3 + 4, 3))).normalized()


def compute_path_probabilities(sequence: list[int]) -> dict[tuple, float]:
    return {
        path: MODEL.start[0, path[0]]
        * math.prod(MODEL.transition[step] for step in pairwise(path))
        * math.prod(MODEL.emission[step] for step in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def tokenize(text: str | None) -> list[str | None]:
    return [*brute_force.words(brute_force.lower(text)), None]


def compute_base_metrics(text: str | None, counts: Counter) -> tuple:
    tokens, total = tokenize(text), counts.total()
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, score


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(compute_path_probabilities(sequence).values()))
        for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(*FLATTENED_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_weight_paths_by_posterior():
    expected = Hmm(np.zeros_like(MODEL.table))
    for sequence in SEQUENCES:
        paths = compute_path_probabilities(sequence)
        for path, posterior in zip(
            paths, np.array([*paths.values()]) / sum(paths.values())
        ):
            expected.start[0, path[0]] += posterior
            for step in pairwise(path):
                expected.transition[step] += posterior
            for step in zip(sequence, path):
                expected.emission[step] += posterior
    assert MODEL.expected_counts(*FLATTENED_SEQUENCES).table == pytest.approx(
        expected.table, abs=1e-5
    )


def test_segmented_sequences_count_each_symbol_once(monkeypatch):
    monkeypatch.setattr(hmm, "STRETCH", 2)
    counts = MODEL.expected_counts(*FLATTENED_SEQUENCES)
    assert counts.emission.sum(axis=1) == pytest.approx(
        np.bincount(FLATTENED_SEQUENCES[0])
    )
    assert counts.start.sum(axis=1) == pytest.approx([4, 5])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_words", [40, 100_000])
def test_edge_case_scores_match_reference(spark, broadcast_words):
    rows = make_edge_case_documents()
    spec = LanguageModelSpec(3, 1, 40, broadcast_words=broadcast_words)
    model = train_language_model(
        with_conflicting_columns(documents(spark, rows[::2])), spec
    )
    counts = Counter(token for _, text, _ in rows[::2] for token in tokenize(text))
    hmm_words = model.vocabulary.frequent["word"].to_pylist()[
        : model.vocabulary.state_words
    ]
    symbols = {None: END} | {word: FIRST_WORD + n for n, word in enumerate(hmm_words)}
    rare_mass = (
        sum(count + 1 for token, count in counts.items() if token not in symbols) + 1
    )

    def compute_log_probability(text: str | None) -> float:
        state_probs, total = model.hmm.start[0], 0.0
        for token in tokenize(text):
            joint = state_probs * model.hmm.emission[symbols.get(token, RARE)]
            prob_given_symbol = (
                1 if token in symbols else (counts[token] + 1) / rare_mass
            )
            total += math.log10(joint.sum() * prob_given_symbol)
            state_probs = joint / joint.sum() @ model.hmm.transition
        return total

    def sort_results(results) -> list:
        return sorted(results, key=lambda row: (str(row[0]), row[-1]))

    scored = score_documents(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    expected = [
        (n, *compute_base_metrics(text, counts), compute_log_probability(text))
        for n, text, _ in rows
    ]
    assert 0 < len(hmm_words) <= 40
    assert sort_results(map(tuple, scored)) == [
        pytest.approx(row) for row in sort_results(expected)
    ]


def test_hmm_learns_context_that_unigram_baseline_misses(spark):
    rng = random.Random(1)
    languages = ["abcdefgh", "stuvwxyz"]
    rows = [(n, " ".join(rng.choices(languages[n % 2], k=80))) for n in range(201)]
    model = train_language_model(
        documents(spark, rows[1:]), LanguageModelSpec(states=4)
    )
    test_df = documents(
        spark, [rows[0], (999, " ".join(rng.choices("".join(languages), k=80)))]
    )
    single_language, mixed_language = sorted(score_documents(test_df, model).collect())
    assert single_language.score > single_language.base_score + 0.8 * 80 * math.log10(2)
    assert mixed_language.score < mixed_language.base_score


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(documents(spark, []), LanguageModelSpec(passes=1))
    (row,) = score_documents(documents(spark, [(1, "ka lo")]), model).collect()
    assert row == pytest.approx((1, 3, 0, 0, 0.0, 3 * math.log10(0.5)))
    assert score_documents(documents(spark, []), model).collect() == []


def test_query_beats_baseline_on_held_out_sample_data(spark, sample_tables):
    texts = dict(read_sample_rows(sample_tables, "documents", "doc_id", "text"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )
    rows = language_model_scores(spark, sample_tables).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out
    )
    for row in rows:
        assert row[2:6] == pytest.approx(
            compute_base_metrics(texts[row.doc_id], counts), rel=1e-12
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(
    "lengths", [[30_011], [1, 1024, 1025, 1033], [*range(1500, 1512), 7]]
)
def test_long_sequence_scores_match_sequential_forward_pass(lengths):
    rng = np.random.default_rng(3)
    model = Hmm(rng.lognormal(0.0, 4.0, (2 + 4 + 9, 4))).normalized()
    sequences = [rng.integers(0, 9, length) for length in lengths]

    def score_sequence(sequence: np.ndarray) -> float:
        state_probs, total = model.start[0], 0.0
        for symbol in sequence:
            joint = state_probs * model.emission[symbol]
            total += np.log10(joint.sum())
            state_probs = joint / joint.sum() @ model.transition
        return total

    actual = model.log10_likelihoods(
        np.concatenate(sequences), sizes_to_offsets(lengths)
    )
    assert actual == pytest.approx(
        [score_sequence(sequence) for sequence in sequences], rel=1e-11
    )
