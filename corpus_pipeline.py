"""Convert raw documents into packed training sequences using five ``candlemill.llm`` stages.

Each stage takes a Spark session, the previous stage's documents and the input table directory.
All but the last return documents with the same columns. Each result is written to Parquet and read
back, so losing an executor never causes an earlier stage to be recomputed.

Every stage processes the full text, treats null text as empty and a null source as a separate
source, and handles rows with null or duplicate ids as ordinary documents. Extra columns are passed
through regardless of name, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES WORK_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.mixing import mix_sources
from candlemill.llm.packing import pack_chunks
from candlemill.llm.quality_classifier import keep_quality
from candlemill.llm.repeats import deduplicate_text
from candlemill.llm.simhash import drop_near_duplicates
from candlemill.session import build_session
from candlemill.sources.files import HadoopFileSystem, create_temp_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    If none of the documents has a label, no score reaches the threshold and all are dropped.
    """
    return keep_quality(
        docs, queries.train_quality_weights(docs, sf_dir), queries.MIN_QUALITY
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, drop documents left empty, and recompute ``n_chars``."""
    deduplicated_df = deduplicate_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Copies of a document keep its id."""
    return mix_sources(docs, queries.DEFAULT_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row separately, including copies, and pack the chunks into sequences."""
    return pack_chunks(queries.build_default_chunks(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the final result.

    Stage outputs go to a temporary directory under ``spark.checkpoint.dir``. Pass ``work_dir``
    to keep them; a later run with the same directory resumes after the last completed stage.
    """
    work_dir = work_dir or create_temp_dir(spark)
    fs = HadoopFileSystem(spark, work_dir)
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{work_dir}/{name}.parquet"
        if not fs.exists(path):
            fs.publish_folder(path, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("work_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.work_dir)
