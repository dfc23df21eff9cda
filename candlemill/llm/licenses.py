"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Blocks
overlap by half and are at least twice as long as the template, so a notice always fits within one
block, regardless of line wrapping.

Words are ordered by ascending document frequency. The join then prunes candidates without false
negatives (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"):

- prefix filter: a block allowed to miss m words of a template must contain one of its first m + 1;
- length filter: a block must have at least as many template words as the minimum overlap;
- positional filter: both sides must have that many words left, starting at the first shared word.

A single pass over each text finds its *anchors*: words that are in a prefix or start a phrase.
Blocks and phrases are only checked there. All steps are DataFrame expressions; no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.llm.columns import (
    ascii_lower,
    bind_once,
    literal_struct_array,
    text_or_empty,
    extract_words,
)
from candlemill.llm.license_templates import PHRASES, TEMPLATES

# Runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_STRIDE = 4

_POSTINGS_SCHEMA = "stride int, word string, place int, label string, template array<string>, needed int"
_MATCHES_TYPE = (
    "array<struct<start: long, stop: long, label: string, containment: double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find the licences named or quoted in each document.

    Returns one row per input row, including null and duplicate ids; other columns are ignored:

    - ``doc_id`` and ``n_words``;
    - ``places``: the ``start`` (zero-based word offset) and ``label`` of each exact phrase match;
    - ``matches``: the ``start``, ``stop``, ``label`` and ``containment`` of each block that has at
      least ``threshold`` of the words of one of the (label, text) ``templates``;
    - ``labels``: the sorted, distinct labels from ``places`` and ``matches``;
    - ``score``: 1 if a phrase matched, otherwise the highest containment, or 0 if nothing matched,
      as with a null or empty text.
    """
    template_tokens = [(label, _tokenize(text)) for label, text in templates]
    phrase_tokens = [(label, _tokenize(phrase)) for phrase, label in phrases.items()]
    if not (
        template_tokens
        and phrase_tokens
        and all(tokens for _, tokens in template_tokens + phrase_tokens)
        and 0 < threshold <= 1
    ):
        raise ValueError(
            "need templates and phrases with words, and a threshold in (0, 1]"
        )

    words = extract_words(ascii_lower(text_or_empty()), WORD_PATTERN)
    word_order = _sort_by_rarity(
        documents, words, {word for _, tokens in template_tokens for word in tokens}
    )
    postings = _build_prefix_index(template_tokens, word_order, threshold)
    anchor_words = {posting["word"] for posting in postings} | {
        tokens[0] for _, tokens in phrase_tokens
    }

    def scan_words(words: Column) -> Column:
        return bind_once(
            _find_word_positions(words, anchor_words),
            lambda anchors: F.struct(
                F.size(words).cast("long").alias("n_words"),
                _find_phrase_positions(words, anchors, phrase_tokens).alias("places"),
                _candidate_blocks(words, anchors, postings, word_order).alias("blocks"),
            ),
        )

    # The generated row ids are only stable once materialized.
    scanned = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("serial"),
            "doc_id",
            F.inline(F.array(bind_once(words, scan_words))),
        )
    )
    index = documents.sparkSession.range(1).select(
        F.inline(literal_struct_array(postings, _POSTINGS_SCHEMA))
    )
    matches = F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
    max_containment = F.coalesce(F.array_max(matches["containment"]), F.lit(0.0))
    return scanned.join(_match_templates(scanned, index), "serial", "left").select(
        "doc_id",
        "n_words",
        "places",
        matches.alias("matches"),
        F.sort_array(F.array_union(F.col("places.label"), matches["label"])).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _literal_word_array(words: Iterable[str]) -> Column:
    """Build a constant array with one JVM call rather than one per word."""
    return F.split(F.lit(" ".join(words)), " ")


def _sort_by_rarity(
    documents: DataFrame, words: Column, vocabulary: set[str]
) -> list[str]:
    """Sort template words by document frequency. Other words cannot affect containment."""
    matched_word = F.explode(
        F.array_intersect(words, _literal_word_array(sorted(vocabulary)))
    )
    doc_freqs = dict(
        documents.select(matched_word.alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (doc_freqs.get(word, 0), word))


def _build_prefix_index(
    templates: list[tuple[str, list[str]]], word_order: list[str], threshold: float
) -> list[dict]:
    """Build an inverted index with one posting per word in each template's prefix."""
    word_ranks = {word: rank for rank, word in enumerate(word_order)}
    postings = []
    for label, words in templates:
        sorted_words = sorted(set(words), key=word_ranks.get)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(sorted_words))
        stride = max(MIN_STRIDE, 1 << (len(words) - 1).bit_length())
        entry = {
            "stride": stride,
            "label": label,
            "template": sorted_words,
            "needed": min_overlap,
        }
        prefix = sorted_words[: len(sorted_words) - min_overlap + 1]
        postings += [
            {**entry, "word": word, "place": pos} for pos, word in enumerate(prefix)
        ]
    return postings


def _find_word_positions(words: Column, target_words: set[str]) -> Column:
    return F.array_compact(
        F.transform(
            words, lambda word, pos: F.when(word.isin(sorted(target_words)), pos)
        )
    )


def _find_phrase_positions(
    words: Column, anchors: Column, phrases: list[tuple[str, list[str]]]
) -> Column:
    def match_phrase(label: str, phrase: list[str]) -> Column:
        starts = F.filter(
            anchors,
            lambda start: F.slice(words, start + 1, len(phrase))
            == _literal_word_array(phrase),
        )
        return F.transform(
            starts,
            lambda start: F.struct(
                start.cast("long").alias("start"), F.lit(label).alias("label")
            ),
        )

    return F.sort_array(
        F.concat(*(match_phrase(label, phrase) for label, phrase in phrases))
    )


def _candidate_blocks(
    words: Column, anchors: Column, postings: list[dict], word_order: list[str]
) -> Column:
    """Return blocks containing a prefix word, each reduced to its template words, rarest first."""
    prefixes_by_stride = defaultdict(set)
    for posting in postings:
        prefixes_by_stride[posting["stride"]].add(posting["word"])

    def find_blocks(stride: int) -> Column:
        def get_block_starts(pos: Column) -> Column:
            start = pos - pos % stride
            return F.array(F.greatest(start - stride, F.lit(0)), start)

        def build_block(start: Column) -> Column:
            shared_words = F.array_intersect(
                _literal_word_array(word_order), F.slice(words, start + 1, 2 * stride)
            )
            return F.struct(
                F.lit(stride).alias("stride"),
                start.cast("long").alias("start"),
                shared_words.alias("block"),
            )

        positions = F.filter(
            anchors,
            lambda pos: F.get(words, pos).isin(sorted(prefixes_by_stride[stride])),
        )
        return F.transform(
            F.array_distinct(F.flatten(F.transform(positions, get_block_starts))),
            build_block,
        )

    return F.concat(*map(find_blocks, prefixes_by_stride))


def _match_templates(scanned: DataFrame, index: DataFrame) -> DataFrame:
    """Join blocks to templates on prefix words, prune the candidates and verify their overlap."""
    min_overlap = F.col("needed")
    block_size = F.size("block")
    template_size = F.size("template")
    words_left = F.least(
        block_size - F.col("block_place"), template_size - F.col("place")
    )
    overlap = F.size(F.array_intersect("block", "template"))
    match = F.struct(
        "start",
        F.least(F.col("start") + 2 * F.col("stride"), F.col("n_words")).alias("stop"),
        "label",
        (overlap / template_size).alias("containment"),
    )
    return (
        scanned.select("serial", "n_words", F.inline("blocks"))
        .select("*", F.posexplode("block").alias("block_place", "word"))
        .join(F.broadcast(index), ["stride", "word"])
        .filter(
            (block_size >= min_overlap)
            & (words_left >= min_overlap)
            & (overlap >= min_overlap)
        )
        .groupBy("serial")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
