"""Tests for the license scan against a brute-force comparison of all blocks and templates."""

import random
import re
from fractions import Fraction

import pytest

from candlemill.llm.license_templates import PHRASES, TEMPLATES
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.queries import license_scan
from tests.llm import brute_force
from tests.llm.corpora import (
    bag,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.lower(text))


def places_in(text: str | None) -> list[tuple]:
    tokens = words(text)
    return sorted(
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    )


def find_matches(text: str | None, threshold: float) -> list[tuple]:
    tokens, matches = words(text), set()
    for label, template in TEMPLATES:
        template_words = set(words(template))
        stride = next(
            size for size in (4, 8, 16, 32, 64) if size >= len(words(template))
        )
        for start in range(0, len(tokens), stride):
            block = tokens[start : start + 2 * stride]
            overlap = len(template_words.intersection(block))
            if overlap and Fraction(overlap, len(template_words)) >= Fraction(
                str(threshold)
            ):
                matches.add(
                    (start, start + len(block), label, overlap / len(template_words))
                )
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.6, 0.9, 1.0])
def test_prefilters_keep_all_matching_blocks(spark, threshold):
    # Synthetic documents that quote the license notices with words dropped at random.
    rng = random.Random(1)
    rows = make_edge_case_documents()
    for i, (_, notice) in enumerate(TEMPLATES * 3):
        partial_notice = " ".join(
            word for word in notice.split() if rng.random() > 0.12
        )
        rows.append(
            (
                100 + i,
                f"{generate_text(i, rng.randint(1, 70))} {partial_notice} ka",
                None,
            )
        )
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), threshold=threshold
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.places)),
            list(map(tuple, row.matches)),
        )
        for row in scanned
    ]
    expected = [
        (n, len(words(t)), places_in(t), find_matches(t, threshold)) for n, t, _ in rows
    ]
    assert bag(actual) == bag(expected)


def test_labels_and_scores(spark):
    wrapped = TEMPLATES[0][1].replace(" of ", "\n * of ").replace("hereby ", "")
    texts = [
        "MIT_License; the Apache-LICENSE",
        wrapped,
        "commit license, mit licenses",
        None,
    ]
    scanned = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.labels for row in scanned] == [["apache", "mit"], ["mit"], [], []]
    assert [row.score for row in scanned] == [1, 23 / 24, 0, 0]


def test_detects_trailing_notice_at_every_offset(spark):
    notices = (
        "All rights reserved",
        "GNU Lesser General Public License",
        "mit mit license mit",
    )
    texts = ["ka " * offset + notice for notice in notices for offset in range(18)]
    scanned = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert all(row.labels for row in scanned)
    assert [list(map(tuple, row.places)) for row in scanned] == list(
        map(places_in, texts)
    )
    assert [list(map(tuple, row.matches)) for row in scanned] == [
        find_matches(t, 0.9) for t in texts
    ]


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), templates=[("blank", "...")])


def test_query_matches_reference_on_sample_data(spark, sample_tables):
    expected = []
    for doc_id, text in read_sample_rows(sample_tables, "documents", "doc_id", "text"):
        starts = [start for start, _ in places_in(text)]
        phrase_labels = dict(places_in(text)).values()
        labels = {*phrase_labels, *(match[2] for match in find_matches(text, 0.9))}
        start_bounds = min(starts, default=None), max(starts, default=None)
        label_strings = ",".join(sorted(set(phrase_labels))), ",".join(sorted(labels))
        expected.append(
            (doc_id, len(words(text)), len(starts), *start_bounds, *label_strings)
        )
    assert bag(license_scan(spark, sample_tables).drop("score")) == bag(expected)
