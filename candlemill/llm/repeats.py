"""Exact substring deduplication: remove every long span that occurs more than once in a corpus.

A *window* is a substring of ``min_length`` bytes. A corpus-wide suffix array would need many
shuffles, each many times the corpus size, so windows are partitioned by content into independent
blocks:

1. Texts are chunked so that identical windows fall in chunks with the same anchor. Only the anchors
   are shuffled. A chunk whose anchor occurs once cannot contain a duplicate and is filtered out.
2. The candidate chunks are fetched and shuffled by anchor. For each block of complete anchor groups,
   the distinct chunks are indexed, and interval expansion on the Burrows-Wheeler transform finds
   the unique windows. Hashes are only used for partitioning; matches are decided on the bytes.
3. The unique windows are joined back to their documents, and all other windows in the candidate
   chunks are removed. A span with a million copies therefore adds no unique windows to this join.

An anchor whose chunks would overflow a block is a hot key, flagged as ``crowded``. Its chunks are
never collected in one task: identical chunks are aggregated before the shuffle, and their windows
are counted by a SHA-256 hash truncated to 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.llm.anchors import MAX_WINDOW_LENGTH, chunk_by_anchor
from candlemill.llm.arrays import (
    byte_lengths,
    run_start_mask,
    flatten_bytes,
    list_array,
    parts,
    iter_text_slices,
    find_true_runs,
)
from candlemill.llm.bwt import unique_window_mask
from candlemill.llm.columns import (
    ROW_COLUMN,
    ROW_KEY,
    named,
    pack_row,
    row_key,
    unpack_row,
)
from candlemill.llm.storing import materialize_and_release
from candlemill.operators.hot_keys import with_group_aggregates

BLOCK_BYTES = 1 << 19

Batches = Iterable[pa.RecordBatch]

_RUN_SCHEMA = "id_hash int, row_hash long, start int, windows int"
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, stop: long>>, "
    "kept_bytes binary, kept_text string"
)


def remove_duplicate_spans(
    documents: DataFrame, min_length: int = 200, crowded_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte window that occurs more than once.

    Texts are compared as raw UTF-8 bytes, without normalization. A match never crosses a document
    boundary, but its occurrences may share a document and overlap. All occurrences are removed, so
    duplicate rows are emptied unless they are shorter than ``min_length``. A null text is treated
    as empty, and null ids are allowed.

    Returns every input row with the following columns added or replaced: ``n_bytes``; ``removed``,
    the maximal removed spans as ``start`` and exclusive ``stop``; ``kept_bytes``; and ``kept_text``,
    which also drops partial UTF-8 characters left at span boundaries.
    ``crowded_bytes`` caps the bytes per anchor in a single task and does not affect the result.
    """
    if not 1 <= min_length <= MAX_WINDOW_LENGTH:
        raise ValueError(f"min_length must be from 1 to {MAX_WINDOW_LENGTH}")
    keyed_rows = documents.select(*row_key(), pack_row())
    candidates = materialize_and_release(
        _find_candidate_chunks(documents, min_length, crowded_bytes)
    )

    def fetch_chunks(is_hot: bool) -> DataFrame:
        # Pass whole rows even though only the text is read, so that all joins reuse one shuffle.
        selected_chunks = F.filter("pieces", lambda chunk: chunk.crowded == is_hot)
        chunks_by_row = candidates.select(
            *ROW_KEY, selected_chunks.alias("pieces")
        ).filter(F.size("pieces") > 0)
        return keyed_rows.join(chunks_by_row, list(ROW_KEY)).mapInArrow(
            partial(_extract_chunk_bytes, length=min_length),
            f"{_RUN_SCHEMA}, anchor long, bytes binary",
        )

    unique_windows = (
        fetch_chunks(is_hot=False)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_unique_windows_in_blocks, length=min_length), _RUN_SCHEMA)
        .unionByName(
            _unique_windows_for_hot_anchors(fetch_chunks(is_hot=True), min_length)
        )
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("start", "windows")).alias("unique"))
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduplicated = (
        keyed_rows.join(candidates, list(ROW_KEY), "left")
        .join(unique_windows, list(ROW_KEY), "left")
        .mapInArrow(
            partial(_strip_spans, length=min_length),
            StructType([keyed_rows.schema[ROW_COLUMN], *result_schema]),
        )
    )
    return unpack_row(deduplicated, {name: F.col(name) for name in result_schema.names})


def deduplicate_text(documents: DataFrame, min_length: int = 200) -> DataFrame:
    """Deduplicate ``text`` with :func:`remove_duplicate_spans`, returning only the input columns.

    Documents whose text is entirely removed are dropped. Documents with no duplicate spans are
    returned unchanged, even if their text is null or empty.
    """
    column_names = documents.columns
    other_columns = [name for name in column_names if name.lower() != "text"]
    passthrough = F.struct(*map(named, other_columns)).alias("beside")
    deduplicated = remove_duplicate_spans(
        documents.select("doc_id", "text", passthrough), min_length
    )
    is_unchanged = F.size("removed") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    return deduplicated.filter(is_unchanged | (F.col("kept_text") != "")).select(
        *(
            (F.col("beside")[name] if name in other_columns else text).alias(name)
            for name in column_names
        )
    )


def _find_candidate_chunks(
    documents: DataFrame, length: int, crowded_bytes: int
) -> DataFrame:
    """Return each document's chunks whose anchor occurs more than once in the corpus."""
    chunks = documents.select(*row_key(), "text").mapInArrow(
        partial(_chunk_batches, length=length),
        f"{_RUN_SCHEMA}, anchor long, recurs boolean",
    )
    aggregates = {
        "sightings": F.sum(F.col("recurs").cast("int") + 1),
        "crowded": F.sum(F.col("windows") + (length - 1)) > crowded_bytes,
    }
    candidates = with_group_aggregates(
        chunks, ["anchor"], ["row_hash"], aggregates, F.col("sightings") > 1
    )
    chunk = F.struct("start", "windows", "anchor", "crowded")
    return candidates.groupBy(*ROW_KEY).agg(F.collect_set(chunk).alias("pieces"))


def _unique_windows_for_hot_anchors(chunks: DataFrame, length: int) -> DataFrame:
    # The source location only matters for groups with one copy, where min() returns that row's values.
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start")]
    offsets = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length))
    window = F.substring("bytes", F.col("offset") + 1, F.lit(length))
    return (
        chunks.groupBy("bytes")
        .agg(F.count("*").alias("copies"), *location_aggs)
        .withColumn("offset", offsets)
        .withColumn("start", F.col("start") + F.col("offset"))
        .groupBy(F.unhex(F.substring(F.sha2(window, 256), 1, 32)))
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter(F.col("copies") == 1)
        .select(*ROW_KEY, "start", F.lit(1).alias("windows"))
    )


def _build_runs_batch(
    source_batch: pa.RecordBatch,
    row_indices: np.ndarray,
    start: np.ndarray,
    windows: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    """Build a record batch of window runs, each with the key of its row in ``source_batch``."""
    key_columns = {name: source_batch[name].take(row_indices) for name in ROW_KEY}
    run_columns = {"start": start.astype(np.int32), "windows": windows.astype(np.int32)}
    return pa.record_batch({**key_columns, **run_columns, **extra_columns})


def _chunk_batches(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            chunks = chunk_by_anchor(*flatten_bytes(batch["text"][row_slice]), length)
            anchor_columns = {"anchor": chunks.anchor, "recurs": chunks.recurs}
            yield _build_runs_batch(
                batch[row_slice],
                chunks.text,
                chunks.start,
                chunks.windows,
                **anchor_columns,
            )


def _iter_row_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Yield packed rows in batches of a few megabytes, with their text bytes and offsets."""
    for batch in batches:
        field_names = [field.name.lower() for field in batch[ROW_COLUMN].type]
        texts = batch[ROW_COLUMN].field(field_names.index("text"))
        for row_slice in iter_text_slices(texts):
            data, offsets = flatten_bytes(texts[row_slice])
            yield batch[row_slice], data.tobytes(), offsets


def _flatten_runs(run_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and window count of each run in a list column."""
    runs = run_lists.flatten()
    sizes = pc.list_value_length(run_lists).fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(run_lists)), sizes)
    return row_indices, runs.field("start").to_numpy(), runs.field("windows").to_numpy()


def _extract_chunk_bytes(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in _iter_row_batches(batches):
        row_indices, start, windows = _flatten_runs(batch["pieces"])
        chunk_starts = offsets[row_indices] + start
        bounds = zip(
            chunk_starts.tolist(), (chunk_starts + windows + length - 1).tolist()
        )
        chunk_bytes = pa.array([data[begin:end] for begin, end in bounds], pa.binary())
        anchor = batch["pieces"].flatten().field("anchor")
        yield _build_runs_batch(
            batch, row_indices, start, windows, anchor=anchor, bytes=chunk_bytes
        )


def _iter_anchor_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks into blocks without splitting anchor groups. Input must be sorted by anchor."""
    last_block = None
    for batch in batches:
        pending = (
            batch if last_block is None else pa.concat_batches([last_block, batch])
        )
        group_starts = np.flatnonzero(run_start_mask(pending["anchor"].to_numpy()))
        group_sizes = np.add.reduceat(byte_lengths(pending["bytes"]), group_starts)
        offsets = np.append(group_starts, len(pending))
        blocks = (
            pending[offsets[group_slice.start] : offsets[group_slice.stop]]
            for group_slice in parts(group_sizes, BLOCK_BYTES)
        )
        *complete_blocks, last_block = blocks
        yield from complete_blocks
    if last_block is not None:
        yield last_block


def _unique_windows_in_blocks(
    batches: Batches, length: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_anchor_blocks(batches):
        encoded = block["bytes"].dictionary_encode()
        _, first_rows, counts = np.unique(
            encoded.indices, return_index=True, return_counts=True
        )
        data, offsets = flatten_bytes(encoded.dictionary)
        is_unique = unique_window_mask(data, offsets, length) & np.repeat(
            counts == 1, np.diff(offsets)
        )
        # Insert a separator after each chunk so that runs cannot cross chunk boundaries.
        run_starts, run_ends = find_true_runs(np.insert(is_unique, offsets[1:], False))
        offsets = offsets + np.arange(len(offsets))
        chunk_indices = np.searchsorted(offsets, run_starts, "right") - 1
        start = (
            block["start"].to_numpy()[first_rows[chunk_indices]]
            + run_starts
            - offsets[chunk_indices]
        )
        yield _build_runs_batch(
            block, first_rows[chunk_indices], start, run_ends - run_starts
        )


def _find_duplicate_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each maximal span covered by duplicate windows."""
    text_starts = offsets[:-1] + np.arange(
        len(batch)
    )  # Pad each text so spans never merge across rows
    deltas = np.zeros(offsets[-1] + len(batch), np.int8)
    for name, sign in (("pieces", 1), ("unique", -1)):
        row_indices, start, windows = _flatten_runs(batch[name])
        deltas[text_starts[row_indices] + start] += sign
        deltas[text_starts[row_indices] + start + windows] -= sign
    boundaries = np.flatnonzero(deltas)
    starts = boundaries[::2]
    stops = boundaries[1::2] + length - 1
    is_new_span = starts > np.append(-1, stops)[:-1]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    row_indices = np.searchsorted(text_starts, starts, "right") - 1
    return (
        row_indices,
        starts - text_starts[row_indices],
        stops - text_starts[row_indices],
    )


def _strip_spans(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in _iter_row_batches(batches):
        row_indices, starts, stops = _find_duplicate_spans(batch, offsets, length)
        retained_segments, cursors = [[] for _ in range(len(batch))], offsets[
            :-1
        ].tolist()
        for row, start, stop in zip(
            row_indices, offsets[row_indices] + starts, offsets[row_indices] + stops
        ):
            retained_segments[row].append(data[cursors[row] : start])
            cursors[row] = stop
        for segments, cursor, end in zip(retained_segments, cursors, offsets[1:]):
            segments.append(data[cursor:end])

        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        texts = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in retained_segments
        ]
        yield pa.record_batch(
            {
                ROW_COLUMN: batch[ROW_COLUMN],
                "n_bytes": np.diff(offsets),
                "removed": list_array(
                    spans, np.bincount(row_indices, minlength=len(batch))
                ),
                "kept_bytes": pa.array(map(b"".join, retained_segments), pa.binary()),
                "kept_text": pa.array(texts, pa.string()),
            }
        )
