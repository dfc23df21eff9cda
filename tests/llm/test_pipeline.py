"""Tests for the corpus pipeline: stage outputs on synthetic data and resuming a run."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from tests.building import make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    bag,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(900, 70)
ORIGINAL = generate_text(901, 3000)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(100, 200)}
# Synthetic low-quality documents, duplicates and documents that share a passage.
LOW_QUALITY_DOCS = {
    doc_id: " | ".join(generate_text(doc_id, 80).split()) for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: ORIGINAL, 301: ORIGINAL, 302: ORIGINAL + " ka."}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{generate_text(doc_id, 90)} {PASSAGE}" for doc_id in (400, 401)
}


def write_tables(spark, data_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    rows_with_length = [(*row, len(row[1] or "")) for row in rows]
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, f"{DOCUMENTS_SCHEMA}, n_chars long", rows_with_length)
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> str:
    """Run the pipeline and return the directory holding its input tables and stage outputs."""
    rows = [
        (n, text, "abc"[n % 3])
        for n, text in (
            CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
        ).items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(100, 240, 2)]
    tmp_dir = tmp_path_factory.mktemp("pipeline")
    data_dir = write_tables(spark, tmp_dir, rows + make_edge_case_documents(), labels)
    corpus_pipeline.run(spark, data_dir, work_dir=data_dir)
    return data_dir


@pytest.fixture(scope="module")
def results(spark, finished) -> list[list]:
    return [
        spark.read.parquet(f"{finished}/{name}.parquet").collect() for name, _ in STAGES
    ]


def ids(rows: list) -> set:
    return {row.doc_id for row in rows}


def test_drops_low_quality_and_keeps_clean_documents(results):
    assert not ids(results[0]) & LOW_QUALITY_DOCS.keys()
    assert ids(results[0]) >= (CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).keys()


def test_deduplicates_documents(results):
    assert ids(results[1]) & DUPLICATE_DOCS.keys() == {300}
    assert max(Counter(row.text for row in results[1]).values()) == 1


def test_removes_shared_passages_and_preserves_clean_texts(results):
    texts = {row.doc_id: row.text for row in results[2]}
    assert texts.items() >= (CLEAN_DOCS | {300: ORIGINAL}).items()
    assert all(
        generate_text(doc_id, 90).startswith(texts[doc_id])
        for doc_id in SHARED_PASSAGE_DOCS
    )
    assert all(
        row.n_chars == len(row.text) for row in results[2] if row.text is not None
    )


def test_packs_every_document_copy_in_mix(results):
    copy_counts = Counter(row.doc_id for row in results[3])
    assert {copy_counts[doc_id] for doc_id in CLEAN_DOCS} <= {
        0,
        1,
        2,
    } and 2 in copy_counts.values()
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == copy_counts


def test_all_stages_except_last_preserve_schema(spark, finished):
    names = ["documents", *(name for name, _ in STAGES[:-1])]
    assert (
        len({spark.read.parquet(f"{finished}/{name}.parquet").schema for name in names})
        == 1
    )


def test_rerun_reuses_completed_stages(spark, finished, results, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name, _ in STAGES])
    assert bag(corpus_pipeline.run(spark, finished, work_dir=finished)) == bag(
        results[-1]
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
