"""Rule-based cleaning: remove low-quality lines, then flag documents that lost too many words.

A good article surrounded by a menu and a cookie notice is therefore cleaned rather than dropped.
All logic uses row-level DataFrame expressions, so no shuffle is needed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import (
    WORD_PATTERN,
    array_sum,
    bind_once,
    pack_row,
    text_or_empty,
    unpack_row,
    extract_words,
)

RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 3

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Sentence terminators in Latin, CJK, Arabic and Indic scripts, and characters allowed after them.
SENTENCE_TERMINATORS = ".!?:;…。！？؟।"
SENTENCE_TRAILING_CHARS = " \t\r\x0b\x0c\"')]”’“»」』"
# Two or more consecutive punctuation marks, as in "now!!" or "###".
REPEATED_PUNCTUATION_PATTERN = r"[!?#*$%&<>=~^@]{2,}"
MENU_SEPARATOR_PATTERN = r" [|»›>•·] "
MAX_MENU_ENTRY_WORDS = 4
# Navigation links that often appear on their own line.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "next page",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
)
# Phrases that identify a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "our newsletter",
)


@dataclass(frozen=True)
class RuleSpec:
    """Thresholds for the line-level and document-level quality rules."""

    max_piled_marks_per_word: float = 0.3
    min_menu_separators: int = 2
    max_boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40


def clean_documents(documents: DataFrame, spec: RuleSpec = RuleSpec()) -> DataFrame:
    """Clean each text line by line and flag whether the document passes the quality checks.

    A removed line is attributed to the first rule it fails; blank lines are preserved:

    - navigation: it is a menu entry, or a row of short entries between separators;
    - boilerplate: it is short and contains a boilerplate phrase;
    - punctuation: it lacks terminal punctuation, or has too many punctuation runs per word.

    Returns every input row with the following columns added or replaced. For the original text:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with at least one word that
    duplicate an earlier line), ``n_repeat_words`` (words covered by repeated trigrams) and
    ``base_failed`` (too few words, or too much repetition). For the cleaning step: ``clean_text``,
    ``n_<rule>_lines``, ``n_lost_words`` and ``kept``, which is true unless ``base_failed`` is set or
    too many words were removed. A null or empty text has all counts 0 and ``kept`` set to false.
    """
    text = text_or_empty()
    # Unlike a projection, a generator is evaluated once, regardless of downstream selects or filters.
    with_stats = documents.select(
        pack_row(),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        F.inline(F.array(bind_once(extract_words(text), _word_stats))),
        F.inline(F.array(bind_once(_evaluate_lines(text, spec), _line_stats))),
    )
    word_count = F.col("n_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > spec.max_repeat_percent * word_count
    )
    base_failed = (word_count < spec.min_words) | too_repetitive
    passes_checks = ~base_failed & (
        100 * F.col("n_lost_words") <= spec.max_lost_percent * word_count
    )
    stat_columns = {name: F.col(name) for name in with_stats.columns[1:]}
    return unpack_row(
        with_stats, {**stat_columns, "base_failed": base_failed, "kept": passes_checks}
    )


def _evaluate_lines(text: Column, spec: RuleSpec) -> Column:
    """Return each ``line`` with its word count (``words``) and failed rule (``fault``, or null)."""

    def evaluate_line(line: Column, words: Column) -> Column:
        failed_rule = _first_failed_rule(line, words, spec)
        return F.struct(
            line.alias("line"), words.alias("words"), failed_rule.alias("fault")
        )

    return F.transform(
        F.split(text, "\n"),
        lambda line: bind_once(
            F.regexp_count(line, F.lit(WORD_PATTERN)),
            lambda words: evaluate_line(line, words),
        ),
    )


def _first_failed_rule(line: Column, words: Column, spec: RuleSpec) -> Column:
    def matches_menu_row(separator_count: Column) -> Column:
        has_short_entries = words <= MAX_MENU_ENTRY_WORDS * (separator_count + 1)
        return (separator_count >= spec.min_menu_separators) & has_short_entries

    is_menu_row = bind_once(
        F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)), matches_menu_row
    )
    is_menu_entry = (words <= MAX_MENU_ENTRY_WORDS) & line.rlike(
        rf"(?iU)^\W*{_build_phrase_pattern(MENU_ENTRIES)}\W*$"
    )
    has_boilerplate = line.rlike(
        f"(?iu){_build_phrase_pattern(spec.boilerplate_phrases)}"
    )
    last_character = F.right(F.rtrim(line, F.lit(SENTENCE_TRAILING_CHARS)), F.lit(1))
    punctuation_runs = F.regexp_count(line, F.lit(REPEATED_PUNCTUATION_PATTERN))
    has_excess_punctuation = punctuation_runs > F.greatest(
        spec.max_piled_marks_per_word * words, F.lit(1.0)
    )
    return (
        F.when(words == 0, F.lit(None))
        .when(is_menu_row | is_menu_entry, "navigation")
        .when((words <= spec.max_boilerplate_words) & has_boilerplate, "boilerplate")
        .when(
            ~last_character.isin(*SENTENCE_TERMINATORS) | has_excess_punctuation,
            "punctuation",
        )
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex that matches any of ``phrases``, or never matches if there are none."""
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _line_stats(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return F.size(F.filter(lines, lambda entry: entry.fault == rule)).cast("long")

    nonblank_lines = F.filter(lines, lambda entry: entry.words > 0)["line"]
    valid_lines = F.filter(lines, lambda entry: entry.fault.isNull())
    failed_lines = F.filter(lines, lambda entry: entry.fault.isNotNull())
    return F.struct(
        (F.size(nonblank_lines) - F.size(F.array_distinct(nonblank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        F.array_join(valid_lines["line"], "\n").alias("clean_text"),
        *(count_failures(rule).alias(f"n_{rule}_lines") for rule in RULES),
        array_sum(failed_lines["words"]).alias("n_lost_words"),
    )


def _word_stats(words: Column) -> Column:
    covered_word_count = bind_once(_repeated_window_starts(words), _count_covered_words)
    repeated_word_count = F.when(
        F.size(words) > REPEAT_WINDOW, covered_word_count
    ).otherwise(0)
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_word_count.cast("long").alias("n_repeat_words"),
    )


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted starts of duplicate windows, found by sorting and comparing neighbours."""
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)),
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (window.words == prev_window.words) | (
                window.words == next_window.words
            )

        return F.filter(sorted_windows, is_duplicate)["start"]

    return F.sort_array(bind_once(F.sort_array(windows), find_duplicate_starts))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlaps only once."""

    def non_overlapping_length(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

    return array_sum(F.transform(starts, non_overlapping_length))
