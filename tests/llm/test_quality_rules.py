"""Tests for rule-based cleaning: text metrics, line filters and post-cleaning document filters."""

from candlemill.llm.quality_rules import RULES, clean_documents
from candlemill.llm.queries import rule_verdicts
from tests.llm import brute_force
from tests.llm.corpora import (
    bag,
    documents,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_sentence(start: int, n_words: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n_words)) + "."


def cleaned(spark, *texts: str) -> list:
    return (
        clean_documents(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )


def test_edge_case_counts_match_reference(spark):
    rows = [
        *make_edge_case_documents(),
        (30, "a b c", None),
        (31, "a a a a", None),
        (32, "a b c x a b c", ""),
    ]
    result_df = clean_documents(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (doc_id, "extra", *brute_force.text_counts(text)) for doc_id, text, _ in rows
    ]
    assert bag(result_df.select("doc_id", "row", *COUNT_COLUMNS)) == bag(expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_removes_matching_lines(spark):
    # Synthetic page with two violations per rule, surrounding lines that must be preserved.
    valid_lines = [
        'He said: "It works!"',
        "",
        "Is a | b the same as b | a, one may well ask?",
        "終わり。\r",
    ]
    page_lines = [
        "Home | News | Sport.",
        "» Read more.",
        *valid_lines,
        "This site uses COOKIES.",
        "© 2020. All rights reserved.",
        "a line that just stops",
        "BUY!! NOW!! CHEAP!!",
    ]
    (row,) = cleaned(spark, "\n".join(page_lines))
    assert row.clean_text == "\n".join(valid_lines)
    assert [row[f"n_{rule}_lines"] for rule in RULES] == [2, 2, 2]
    assert row.n_lost_words == 5 + 3 + 4 + 5 + 5 + 3


def test_keeps_long_paragraph_containing_boilerplate_phrase(spark):
    (row,) = cleaned(spark, f"The privacy policy {make_sentence(0, 60)}")
    assert row.kept and row.n_lost_words == 0


def test_threshold_boundaries(spark):
    cases = {
        make_sentence(0, 50): True,
        make_sentence(0, 49): False,
        f"{make_sentence(0, 60)}\n{make_sentence(100, 40)[:-1]}": True,
        f"{make_sentence(0, 59)}\n{make_sentence(100, 41)[:-1]}": False,
        f"{make_sentence(0, 25)} {make_sentence(100, 50)} {make_sentence(0, 25)}": True,
        f"{make_sentence(0, 25)} {make_sentence(100, 49)} {make_sentence(0, 25)}": False,
    }
    assert [row.kept for row in cleaned(spark, *cases)] == list(cases.values())


def test_handles_empty_input(spark):
    assert cleaned(spark) == []


def test_query_agrees_with_labels_on_sample_data(spark, sample_tables, capsys):
    result_df = rule_verdicts(spark, sample_tables)
    texts = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    expected = [(doc_id, *brute_force.text_counts(text)) for doc_id, text in texts]
    assert bag(result_df.select("doc_id", *COUNT_COLUMNS)) == bag(expected)
    quality = dict(read_sample_rows(sample_tables, "labels", "doc_id", "quality"))
    eval_rows = [
        row
        for row in result_df.collect()
        if row.doc_id in quality and row.n_words >= 50
    ]
    assert sum(row.kept == quality[row.doc_id] for row in eval_rows) > 0.9 * len(
        eval_rows
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
