"""Minimizer-based chunking that assigns identical windows to chunks with the same anchor.

A window's anchor (minimizer) is the minimum hash of its n-grams, with n about a third of the window
length. It depends only on the window's bytes. Adjacent windows usually share an anchor and are
merged into one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import HASH_MULTIPLIER, run_start_mask, concat_ranges

# Hash windows in blocks of this size so the arrays fit in the CPU cache.
STRETCH = 1 << 14
MAX_WINDOW_LENGTH = 1 << 20
# An n-gram's block offset replaces the low bits of its hash, so the min also encodes the argmin.
POSITION_MASK = np.uint64(2 * MAX_WINDOW_LENGTH - 1)


@dataclass(frozen=True)
class AnchoredChunks:
    """Runs of consecutive windows sharing an anchor; ``recurs`` flags runs where it repeats."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def chunk_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> AnchoredChunks:
    """Assign each ``length``-byte window of the texts delimited by ``offsets`` to one chunk.

    Chunk boundaries do not depend on a text's position in ``data``. Long runs are split roughly
    every ``STRETCH`` windows.
    """
    num_windows = np.maximum(np.diff(offsets) - length + 1, 0)
    if not num_windows.any():
        return AnchoredChunks(*np.empty((4, 0), np.int64), np.empty(0, bool))
    run_starts, positions, anchors = map(
        np.concatenate, zip(*_iter_minimizers(data, length))
    )
    is_new_run = run_start_mask(positions)
    run_starts = run_starts[is_new_run]
    anchors = anchors[is_new_run].view(np.int64)

    # Runs can span text boundaries, so clip them to each text they overlap.
    text_starts = offsets[:-1]
    window_stops = offsets[:-1] + num_windows
    first_run = np.searchsorted(run_starts, text_starts, "right") - 1
    num_runs = np.where(
        num_windows > 0, np.searchsorted(run_starts, window_stops) - first_run, 0
    )
    run = concat_ranges(first_run, num_runs)
    text = np.repeat(np.arange(len(num_windows)), num_runs)
    start = np.maximum(run_starts[run] - text_starts[text], 0)
    end = np.minimum(
        np.append(run_starts[1:], len(data))[run] - text_starts[text], num_windows[text]
    )

    # Merge runs with the same anchor: in periodic text, one anchor recurs at successive positions.
    first_idx = np.flatnonzero(
        run_start_mask(anchors[run])
        | run_start_mask(text)
        | run_start_mask(start // STRETCH)
    )
    recurs = np.diff(first_idx, append=len(run)) > 1
    sizes = np.add.reduceat(end - start, first_idx)
    return AnchoredChunks(
        text[first_idx], start[first_idx], sizes, anchors[run[first_idx]], recurs
    )


def _iter_minimizers(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per block, the windows where the minimizer changes, with its position and hash."""
    n = 1 << (max(length // 3, 1).bit_length() - 1)
    indices = np.arange(STRETCH + length, dtype=np.uint64)
    for offset in range(0, len(data) - length + 1, STRETCH):
        hashes = _hash_ngrams(data[offset : offset + STRETCH + length - 1], n)
        minima = _sliding_minimum(
            (hashes & ~POSITION_MASK) | indices[: len(hashes)], length - n + 1
        )
        change_idx = np.flatnonzero(run_start_mask(minima))
        positions = (minima[change_idx] & POSITION_MASK).view(np.int64)
        yield offset + change_idx, offset + positions, hashes[positions]


def _hash_ngrams(data: np.ndarray, n: int) -> np.ndarray:
    hashes, span = data + np.uint64(1), 1
    while span < n:
        combined = hashes[:-span] * HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[span:]
        hashes, span = combined, 2 * span
    return hashes * HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
