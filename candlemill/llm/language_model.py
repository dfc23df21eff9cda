"""A hidden Markov language model, trained on a whole corpus and used to score documents.

Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended. The states
emit the end token, the most frequent words, and one shared symbol for all rarer words. Rare words
are weighted by their exact counts with add-one smoothing, so the model covers every possible text.

The full word counts stay in a distributed table. Only the most frequent words are broadcast, which
also removes the hot keys from the join that looks up the rest.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.llm.arrays import (
    TokenizedTexts,
    binary_array,
    byte_lengths,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    split_words,
    iter_text_slices,
)
from candlemill.llm.hmm import Hmm

END, RARE, FIRST_WORD = 0, 1, 2
SYMBOL_DTYPE = np.dtype("<u2")
# Longer words are keyed by their SHA-256 digest to bound the broadcast size in bytes.
MAX_WORD_LENGTH = 64
_BATCH_BYTES = 8 << 20

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModelSpec:
    """The size of the model and the number of Baum-Welch passes over the corpus.

    At most ``state_words`` words, each seen at least ``min_count`` times, get their own emission
    probability in each state. The counts of at most ``broadcast_words`` words are broadcast to
    every task; that limit does not affect the result.
    """

    states: int = 12
    passes: int = 6
    state_words: int = 30_000
    min_count: int = 5
    broadcast_words: int = 300_000
    seed: int = 0

    def __post_init__(self) -> None:
        max_state_words = min(
            self.broadcast_words, np.iinfo(SYMBOL_DTYPE).max - FIRST_WORD
        )
        if self.states < 1 or not 0 <= self.state_words <= max_state_words:
            raise ValueError(
                f"need a state, and from 0 to {max_state_words} state_words"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Word counts from the training corpus.

    ``counts`` covers every word, and ``frequent`` holds the top words in memory, by descending
    count. The first ``state_words`` of those have dedicated symbols.
    """

    counts: DataFrame
    frequent: pa.Table
    state_words: int
    texts: int
    words: int
    distinct_words: int

    @property
    def symbol_counts(self) -> np.ndarray:
        """The number of occurrences of each symbol in the training corpus."""
        word_counts = self.frequent["count"].to_numpy()[: self.state_words]
        return np.concatenate(
            [[self.texts, self.words - word_counts.sum()], word_counts]
        )


@dataclass(frozen=True)
class LanguageModel:
    """The result of :func:`train_language_model`."""

    vocabulary: Vocabulary
    hmm: Hmm


def train_language_model(
    documents: DataFrame, spec: LanguageModelSpec = LanguageModelSpec()
) -> LanguageModel:
    """Build the vocabulary, then fit the HMM on the full corpus with Baum-Welch.

    In each pass, expected counts are summed per task and then aggregated by Spark. Only ``text``
    is read, and rows are not deduplicated. An empty corpus gives a uniform model.
    """
    texts = documents.select("text")
    vocabulary = _build_vocabulary(texts, spec)
    frequent_bc = documents.sparkSession.sparkContext.broadcast(vocabulary.frequent)
    state_words = vocabulary.state_words

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, words in _tokenize_batches(batches):
            ranks = _lookup_word_ranks(words, frequent_bc.value[:state_words])
            yield pa.record_batch(
                {"symbols": binary_array(*_encode_symbols(words, ranks, state_words))}
            )

    encoded = materialize(texts.mapInArrow(encode_batches, "symbols binary"))
    hmm = Hmm.initial(vocabulary.symbol_counts, spec.states, spec.seed)
    for _ in range(spec.passes):
        hmm = _compute_expected_counts(encoded, hmm).normalized()
    return LanguageModel(vocabulary, hmm)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of every row, including rows with null or duplicate ids.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    two log10 probabilities: ``base_score`` under an add-one smoothed unigram baseline, and
    ``score`` under the hidden Markov model. A null or blank text is scored as just the end token.
    Other columns are ignored.
    """
    vocabulary = model.vocabulary
    # The generated row ids are only stable once materialized.
    row_id = F.monotonically_increasing_id()
    scored = materialize(
        _score_frequent_words(documents, model).withColumn("serial", row_id)
    )
    # An inner join is enough: out-of-vocabulary words have count 0, and log10(0 + 1) = 0.
    infrequent_totals = (
        scored.select("serial", F.inline("unlisted"))
        .join(vocabulary.counts, "word")
        .groupBy("serial")
        .agg(
            F.sum("times").alias("more_known"),
            F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more_logs"),
        )
    )
    joined = scored.drop("unlisted").join(infrequent_totals, "serial", "left")

    train_tokens = vocabulary.words + vocabulary.texts
    end_is_known = int(vocabulary.texts > 0)
    num_rare_words = vocabulary.distinct_words - vocabulary.state_words
    total_mass = train_tokens + vocabulary.distinct_words + end_is_known + 1
    rare_mass = vocabulary.symbol_counts[RARE] + num_rare_words + 1
    total_log_sum = (
        F.col("logs") + F.col("more_logs") + math.log10(vocabulary.texts + 1)
    )
    rare_log_sum = F.col("rare_logs") + F.col("more_logs")
    return joined.fillna(0, ["more_known", "more_logs"]).select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.col("more_known") + end_is_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (total_log_sum - F.col("n_tokens") * math.log10(total_mass)).alias(
            "base_score"
        ),
        (
            F.col("symbol_score") + rare_log_sum - F.col("rare") * math.log10(rare_mass)
        ).alias("score"),
    )


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _BATCH_BYTES):
            words = split_words(batch["text"][row_slice], lower=True)
            yield batch[row_slice], replace(
                words, vocabulary=_hash_long_words(words.vocabulary)
            )


def _hash_long_words(vocabulary: pa.Array) -> pa.Array:
    """Replace long words with digests, space-prefixed to avoid collisions with real words."""
    is_long = pa.array(byte_lengths(vocabulary) > MAX_WORD_LENGTH)
    if not is_long.true_count:
        return vocabulary
    long_words = vocabulary.filter(is_long).cast(pa.large_binary()).to_pylist()
    digests = [f" {hashlib.sha256(word).hexdigest()}" for word in long_words]
    return pc.replace_with_mask(vocabulary, is_long, pa.array(digests, vocabulary.type))


def _build_vocabulary(texts: DataFrame, spec: LanguageModelSpec) -> Vocabulary:
    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, words in _tokenize_batches(batches):
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.codes)}
            )

    counts = materialize(
        texts.mapInArrow(count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    num_words, num_distinct = counts.select(F.sum("count"), F.count("*")).first()

    # Derive the frequency cutoffs from a histogram of counts, so no task has to sort the words.
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(spec.broadcast_words).toArrow()
    frequencies = histogram["count"].to_numpy()
    cumulative_words = np.cumsum(histogram["words"].to_numpy())

    def get_cutoff(max_words: int) -> int:
        return int(
            frequencies[cumulative_words <= max_words].min(
                initial=np.iinfo(np.int64).max
            )
        )

    frequent = counts.filter(
        F.col("count") >= get_cutoff(spec.broadcast_words)
    ).toArrow()
    frequent = frequent.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()
    has_symbol = frequent["count"].to_numpy() >= max(
        spec.min_count, get_cutoff(spec.state_words)
    )
    return Vocabulary(
        counts,
        frequent,
        int(has_symbol.sum()),
        texts.count(),
        num_words or 0,
        num_distinct,
    )


def _lookup_word_ranks(words: TokenizedTexts, frequent: pa.Table) -> np.ndarray:
    """Return each word's index in ``frequent``, or ``len(frequent)`` if it is absent."""
    ranks = pc.index_in(words.vocabulary, value_set=frequent["word"].combine_chunks())
    return ranks.fill_null(len(frequent)).to_numpy()[words.codes]


def _encode_symbols(
    words: TokenizedTexts, ranks: np.ndarray, state_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the offsets that delimit each text."""
    symbols = np.where(ranks < state_words, ranks + FIRST_WORD, RARE).astype(
        SYMBOL_DTYPE
    )
    return np.insert(symbols, np.cumsum(words.per_text), END), sizes_to_offsets(
        words.per_text + 1
    )


def _compute_expected_counts(encoded: DataFrame, hmm: Hmm) -> Hmm:
    hmm_table_bc = encoded.sparkSession.sparkContext.broadcast(hmm.table)
    state_cols = [f"state_{state}" for state in range(hmm.table.shape[1])]

    def run_e_step(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(hmm_table_bc.value)
        for batch in batches:
            data, offsets = flatten_bytes(batch["symbols"])
            batch_counts = Hmm(hmm_table_bc.value).expected_counts(
                data.view(SYMBOL_DTYPE), offsets // SYMBOL_DTYPE.itemsize
            )
            counts += batch_counts.table
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {"row": rows, **dict(zip(state_cols, counts[rows].T.astype(np.float32)))}
        )

    schema = ", ".join(["row long", *(f"{name} float" for name in state_cols)])
    totals = (
        encoded.mapInArrow(run_e_step, schema).groupBy("row").sum(*state_cols).toArrow()
    )
    counts = np.zeros_like(hmm.table)
    counts[totals["row"].to_numpy()] = np.column_stack(totals.columns[1:])
    return Hmm(counts)


def _score_frequent_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores per text from the broadcast model, and list the words it lacks.

    ``logs`` sums log10(count + 1) over the words found in the broadcast vocabulary, and
    ``rare_logs`` over the subset that maps to the ``RARE`` symbol.
    """
    sc = documents.sparkSession.sparkContext
    frequent_bc = sc.broadcast(model.vocabulary.frequent)
    hmm_table_bc = sc.broadcast(model.hmm.table)
    state_words = model.vocabulary.state_words

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            ranks = _lookup_word_ranks(words, frequent_bc.value)
            text_idx = words.owners
            num_texts = len(batch)
            log_counts = np.log10(
                np.append(frequent_bc.value["count"].to_numpy(), 0) + 1.0
            )[ranks]
            is_rare = ranks >= state_words
            is_unlisted = ranks == len(frequent_bc.value)
            text_word_keys = text_idx[is_unlisted] << 32 | words.codes[is_unlisted]
            text_word_keys, term_counts = np.unique(text_word_keys, return_counts=True)
            unlisted_words = words.vocabulary.take(text_word_keys & 0xFFFFFFFF)
            entries = pa.StructArray.from_arrays(
                [unlisted_words, term_counts], ["word", "times"]
            )
            symbols, offsets = _encode_symbols(words, ranks, state_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.per_text + 1,
                    "known": words.per_text
                    - np.bincount(text_idx[is_unlisted], minlength=num_texts),
                    "rare": np.bincount(text_idx[is_rare], minlength=num_texts),
                    "logs": np.bincount(text_idx, log_counts, num_texts).astype(float),
                    "rare_logs": np.bincount(
                        text_idx[is_rare], log_counts[is_rare], num_texts
                    ).astype(float),
                    "symbol_score": Hmm(hmm_table_bc.value).log10_likelihoods(
                        symbols, offsets
                    ),
                    "unlisted": list_array(
                        entries, np.bincount(text_word_keys >> 32, minlength=num_texts)
                    ),
                }
            )

    schema = (
        "doc_id long, n_tokens long, known long, rare long, logs double, rare_logs double, "
        "symbol_score double, unlisted array<struct<word: string, times: long>>"
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(score_batches, schema)
