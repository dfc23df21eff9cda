"""Queries that run each corpus operator with its default settings on the tables in a folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.columns import array_sum, in_fold
from candlemill.llm.language_model import score_documents, train_language_model
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.mixing import MixSpec, plan_mix
from candlemill.llm.neighbours import build_index, search_index
from candlemill.llm.packing import pack_chunks, tokenize_and_chunk
from candlemill.llm.quality_classifier import score_quality, train_classifier
from candlemill.llm.quality_rules import clean_documents
from candlemill.llm.repeats import remove_duplicate_spans
from candlemill.llm.simhash import cluster_near_duplicates
from candlemill.llm.tokenizing import TokenizerSpec
from candlemill.llm.warc import read_warc, write_warc
from candlemill.sources.files import create_temp_dir
from candlemill.sources.tables import read_table_with_inferred_schema

DEFAULT_MIX = MixSpec(weights=(5, 2, 1), budget=1.5, max_repeats=2.0)
MIN_QUALITY = 0.7
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
# Each pair is (number of folds to split the ids into, fold held out from training).
CLASSIFIER_FOLD = (4, 2)
LANGUAGE_MODEL_FOLD = (7, 2)
QUERY_EVERY, NEIGHBOURS = 20, 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table_with_inferred_schema(spark, folder, "documents")


def train_quality_weights(documents: DataFrame, folder: str) -> np.ndarray:
    """Train the quality classifier on labels outside the held-out fold and return its weights."""
    labels = read_table_with_inferred_schema(documents.sparkSession, folder, "labels")
    train_labels = labels.filter(~in_fold(*CLASSIFIER_FOLD))
    return train_classifier(
        documents, train_labels.select("doc_id", F.col("quality").alias("label"))
    )


def load_default_tokenizer(folder: str | None = None) -> TokenizerSpec:
    """Load the word-level tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TokenizerSpec.from_file(path, END_ID, by_word=True)


def build_default_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of at most 4096 tokens, each with a CRC32 checksum."""
    return tokenize_and_chunk(documents, load_default_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing duplicate spans of at least 200 bytes."""
    deduplicated = remove_duplicate_spans(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        array_sum(F.transform("removed", lambda span: span.stop - span.start)).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default data mix takes from each document."""
    plan = plan_mix(read_documents(spark, folder), DEFAULT_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, folder))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of explicit license mentions and all detected licenses per document."""
    explicit_labels = F.sort_array(F.array_distinct("places.label"))
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(explicit_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC to a temporary directory and read the records back."""
    archive_dir = create_temp_dir(spark)
    write_warc(read_table_with_inferred_schema(spark, folder, "pages"), archive_dir)
    records = read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's placement in 4096-token sequences, omitting the token ids."""
    return pack_chunks(build_default_chunks(read_documents(spark, folder)).drop("ids"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    documents = read_documents(spark, folder)
    return score_quality(documents, train_quality_weights(documents, folder)).select(
        "doc_id",
        in_fold(*CLASSIFIER_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table_with_inferred_schema(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search_index(build_index(embeddings), queries, NEIGHBOURS)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, pass/fail flags and words removed by rule-based cleaning."""
    return clean_documents(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lost_words",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    documents = read_documents(spark, folder)
    is_held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    scores = score_documents(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
