"""Document quality classifier using logistic regression on hashed word n-grams.

Features are unigrams and bigrams of words and of word shapes, which generalize to unseen words.
Training runs FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013)
on shards of the labelled rows in parallel, then averages the weights across shards.
Scoring is a sparse dot product with the broadcast weights and needs no shuffle.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.llm.arrays import (
    HASH_MULTIPLIER,
    run_start_mask,
    flatten_bytes,
    split_words,
    iter_text_slices,
)
from candlemill.llm.columns import text_or_empty

log = logging.getLogger(__name__)

BIAS_INDEX = 0
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ClassifierSpec:
    """Model size and training hyperparameters.

    ``max_examples`` caps the number of labelled documents; larger sets are sampled by a hash of the
    id. Each task trains on about ``shard_examples`` of them. ``alpha`` and ``beta`` control the
    per-coordinate learning rate, and ``l1`` and ``l2`` are the regularization strengths.
    """

    hash_bits: int = 20
    max_examples: int = 20_000
    shard_examples: int = 2_500
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.1


@dataclass(frozen=True)
class SparseRows:
    """One sparse vector per text, in CSR format: row ``i`` spans ``edges[i]:edges[i + 1]``."""

    edges: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        split_indices = self.edges[1:-1]
        return zip(
            np.split(self.features, split_indices), np.split(self.values, split_indices)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``. The bias term ensures no row is empty."""
        return np.add.reduceat(weights[self.features] * self.values, self.edges[:-1])


def train_classifier(
    documents: DataFrame, labels: DataFrame, spec: ClassifierSpec = ClassifierSpec()
) -> np.ndarray:
    """Fit ``2 ** hash_bits`` weights to ``labels``, which has ``doc_id`` and ``label`` columns.

    Features come from the text only. Labels other than 0 and 1, null ids and labels with no matching
    document are ignored. Duplicate ids are merged using the mean label and the lexicographically
    greatest text. With no examples, a warning is logged, all weights are 0, and every text scores 0.5.
    """
    id_hash = F.xxhash64("doc_id")
    sampled_labels = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash, "doc_id")
        .limit(spec.max_examples)
    )
    num_shards = math.ceil(sampled_labels.count() / spec.shard_examples)
    if not num_shards:
        log.warning("no document has a label, so every text will score 0.5")
        return np.zeros(1 << spec.hash_bits)
    examples = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select(
            F.pmod(id_hash, F.lit(num_shards)).alias("shard"),
            id_hash.alias("draw"),
            "label",
            "text",
        )
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = _fit_ftrl(shard.sort_by("draw"), spec)
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    # Sum the shard weights in sorted order so the result is bit-for-bit reproducible.
    weight_sum = F.aggregate(
        F.sort_array(F.collect_list("weight")), F.lit(0.0), lambda acc, x: acc + x
    )
    averaged_weights = (
        examples.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg((weight_sum / num_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(1 << spec.hash_bits)
    weights[averaged_weights["feature"].to_numpy()] = averaged_weights[
        "weight"
    ].to_numpy()
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 given the whole text.

    Identical texts get the same score. A null or blank text is scored using only the bias term.
    """
    return documents.withColumn("score", _probability(documents.sparkSession, weights))


def keep_quality(
    documents: DataFrame, weights: np.ndarray, min_score: float
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, leaving the columns unchanged."""
    return documents.filter(_probability(documents.sparkSession, weights) >= min_score)


def hash_ngram_features(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Build a sparse vector of hashed n-gram features for each text.

    Each value is ``sqrt(feature count / word count)``, which normalizes for text length.
    A word's shape encodes the classes of its first and last characters, and whether it repeats the
    previous word.
    """
    words = split_words(texts)
    row_indices = words.owners
    is_first_word = run_start_mask(row_indices)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    data, offsets = flatten_bytes(words.vocabulary)
    word_shapes = _character_classes(data[offsets[:-1]]) << np.uint64(
        8
    ) | _character_classes(data[offsets[1:] - 1])
    is_repeat = ~(run_start_mask(words.codes) | is_first_word)

    keys = [np.arange(len(texts)) << hash_bits | BIAS_INDEX]
    for unigrams in (
        hashes[words.codes],
        _mix_hash(word_shapes[words.codes] << np.uint64(1) | is_repeat),
    ):
        prev_unigrams = np.where(is_first_word, np.uint64(1), np.roll(unigrams, 1))
        for ngrams in (unigrams, _mix_hash(_mix_hash(prev_unigrams) + unigrams)):
            features = (ngrams >> np.uint64(64 - hash_bits)).view(np.int64)
            keys.append(row_indices << hash_bits | np.maximum(features, BIAS_INDEX + 1))

    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = (keys & ((1 << hash_bits) - 1)).astype(np.int32)
    values = np.sqrt(
        counts / np.maximum(words.per_text, 1)[keys >> hash_bits], dtype=np.float32
    )
    row_starts = np.flatnonzero(features == BIAS_INDEX)
    values[row_starts] = 1.0
    return SparseRows(np.append(row_starts, len(keys)), features, values)


def _probability(spark: SparkSession, weights: np.ndarray) -> Column:
    weights_broadcast = spark.sparkContext.broadcast(weights)
    hash_bits = len(weights).bit_length() - 1

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        margins = np.empty(len(texts))
        for row_slice in iter_text_slices(texts, _BATCH_BYTES):
            margins[row_slice] = hash_ngram_features(texts[row_slice], hash_bits).dot(
                weights_broadcast.value
            )
        return pa.array(_sigmoid(margins))

    return predict_probability("text")


def _character_classes(characters: np.ndarray) -> np.ndarray:
    """Classify bytes as lowercase/non-ASCII, uppercase or digit; other bytes map to themselves."""
    class_lookup = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        class_lookup[ord(first) : ord(last) + 1] = ord(first)
    class_lookup[128:] = ord("a")
    return class_lookup[characters]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _fit_ftrl(examples: pa.Table, spec: ClassifierSpec) -> np.ndarray:
    """Fit weights with FTRL-Proximal, minimizing the regularized cumulative loss at each step."""
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    row_slices = iter_text_slices(texts, _BATCH_BYTES)
    rows = [
        row
        for row_slice in row_slices
        for row in hash_ngram_features(texts[row_slice], spec.hash_bits)
    ]
    linear, grad_sq_sum = np.zeros((2, 1 << spec.hash_bits))

    def compute_weights(linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(linear) * np.maximum(np.abs(linear) - spec.l1, 0.0)
        return -soft_thresholded / (
            (spec.beta + np.sqrt(grad_sq_sum)) / spec.alpha + spec.l2
        )

    for epoch in range(spec.epochs):
        for example_index in np.random.default_rng(epoch).permutation(len(rows)):
            features, values = rows[example_index]
            old_sq_sum = grad_sq_sum[features]
            weights = compute_weights(linear[features], old_sq_sum)
            gradient = (
                _sigmoid((weights * values).sum()) - labels[example_index]
            ) * values
            grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
            linear[features] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / spec.alpha * weights
            )
    return compute_weights(linear, grad_sq_sum)
