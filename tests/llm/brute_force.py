"""Brute-force reference implementations of the corpus operators in plain Python."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, cycle

import xxhash


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeats(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's duplicate byte spans and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results


def simhash(text: str | None, width: int = 4) -> int:
    tokens = words(lower(text))
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + width]).encode(), 42)
        for i in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def connected_components(
    fingerprints: Sequence[int], max_distance: int
) -> dict[int, frozenset[int]]:
    """Map each unsigned fingerprint to its connected component, linking by Hamming distance."""
    components = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def mix_targets(
    sizes: dict, weights: Sequence[int], budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(names, cycle(weights)))
    targets = dict.fromkeys(names, Fraction(0))
    remaining = Fraction(budget) * sum(sizes.values())
    while remaining and names:
        for name in names:
            targets[name] += (
                remaining * weight[name] / sum(weight[other] for other in names)
            )
        excess = {
            name: targets[name] - Fraction(max_epochs) * sizes[name] for name in names
        }
        remaining = sum(amount for amount in excess.values() if amount > 0)
        targets.update(
            {name: targets[name] - max(amount, 0) for name, amount in excess.items()}
        )
        names = [name for name in names if excess[name] < 0]
    return {name: float(target) for name, target in targets.items()}


def text_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        base_failed,
    )
