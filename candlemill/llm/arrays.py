"""NumPy and Arrow helpers that the corpus operators run on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in batches of this size so memory use is independent of Spark's batch settings.
BATCH_BYTES = 4 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def index_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(np.where(run_start_mask(values), indices, 0))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def parts(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``max_size``; oversized items get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices that split the texts into batches of about ``max_bytes`` bytes."""
    return parts(byte_lengths(texts), max_bytes)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at element offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Group consecutive values into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order, dictionary-encoded as vocabulary indices."""

    per_text: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, optionally lowercasing ASCII letters first."""
    texts = texts.fill_null("")
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = word_lists.flatten()
    num_words = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    is_empty = byte_lengths(words) == 0
    if is_empty.any():
        num_words -= np.diff(
            np.searchsorted(np.flatnonzero(is_empty), sizes_to_offsets(num_words))
        )
        words = words.filter(pa.array(~is_empty))
    encoded = words.dictionary_encode()
    return TokenizedTexts(num_words, encoded.indices.to_numpy(), encoded.dictionary)
