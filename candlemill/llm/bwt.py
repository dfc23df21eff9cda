"""Duplicate substring detection within a text block using the Burrows-Wheeler transform (BWT).

LCP construction follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013), vectorized over each queue level.
"""

from __future__ import annotations

import numpy as np

from candlemill.llm.arrays import run_start_mask, concat_ranges

# Byte values are offset by FIRST_BYTE to reserve codes for the two sentinels.
END, SEPARATOR, FIRST_BYTE = 0, 1, 2
SYMBOL_BITS, SYMBOLS_IN_KEY = 9, 7


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end with a unique ``END`` sentinel."""
    size, prefix_len = len(symbols), SYMBOLS_IN_KEY
    padded = np.pad(symbols, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= SYMBOL_BITS
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order])
        suffix_array[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``max_lcp``.

    The queue holds the suffix array intervals of substrings of the current length. Extending them
    backwards by each preceding symbol gives the intervals for the next length. If such an interval
    ends at an unset LCP entry, that entry is set to the current length and the interval is queued.
    Values are thus assigned in increasing order, so entries still unset after ``max_lcp`` levels
    are matches of at least that length and need no further extension.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    is_first = run_start_mask(bwt[order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    prev_occurrence[order] = np.where(is_first, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(np.roll(is_first, -1), size, np.roll(order, -1))

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last rows in an interval map to the bounds of its extended interval.
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unset = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unset):
            break
        starts, ends = starts[unset], ends[unset]
        lcp[ends] = length
    return lcp[:size]


def unique_window_mask(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask marking the start of each ``length``-byte window that occurs exactly once.

    ``offsets`` delimits the strings in ``data``. Windows never cross a string boundary.
    """
    symbols = np.insert(data.astype(np.uint16) + FIRST_BYTE, offsets[1:], SEPARATOR)
    symbols = np.append(symbols, np.uint16(END))
    suffix_array = build_suffix_array(symbols)
    matches_prev = build_lcp_array(symbols[suffix_array - 1], length) == length
    is_unique = np.empty(len(symbols), bool)
    is_unique[suffix_array] = ~(matches_prev | np.roll(matches_prev, -1))
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    return is_unique[symbols >= FIRST_BYTE] & (remaining_bytes >= length)
