"""Pack tokenized documents into training sequences, splitting only those too long for one.

Build the sequences with
``assemble_sequences(pack_chunks(tokenize_and_chunk(documents, tokenizer)))``.
Chunks are hash-partitioned into shards of bounded size. Each shard is a representative sample of
the chunk lengths and is packed by one task, adding at most about one extra sequence per shard.
Packing tasks only read the lengths; the token ids are joined to their placements afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    index_in_run,
    iter_text_slices,
)
from candlemill.llm.bin_completion import pack_bins
from candlemill.llm.columns import ROW_COLUMN, pack_row, unpack_row
from candlemill.llm.tokenizing import Encoder, TokenizerSpec
from candlemill.sources.files import materialize_to_temp_dir

CAPACITY = 4096
_BATCH_BYTES = 2 << 20


def tokenize_and_chunk(
    documents: DataFrame, tokenizer: TokenizerSpec, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append the EOS token, and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's last chunk can be partial. A
    null or empty text yields one chunk containing only the EOS token. Rows with null or duplicate
    ids are chunked independently; other columns are ignored.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(vars(tokenizer))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(TokenizerSpec(**tokenizer_broadcast.value))
            for row_slice in iter_text_slices(batch["text"], _BATCH_BYTES):
                token_ids, doc_offsets = encoder.encode(batch["text"][row_slice])
                row_indices = np.repeat(
                    np.arange(len(doc_offsets) - 1),
                    -(-np.diff(doc_offsets) // capacity),
                )
                chunk_indices = index_in_run(row_indices)
                chunk_offsets = np.append(
                    doc_offsets[row_indices] + chunk_indices * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(row_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunk_indices * capacity,
                        "length": np.diff(chunk_offsets),
                        "ids": binary_array(token_ids, chunk_offsets),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    shard_pieces: int = 10_000,
    max_steps: int = 300_000,
) -> DataFrame:
    """Pack chunks contiguously into sequences, adding or replacing ``sequence_id`` and ``offset``.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Each shard of about
    ``shard_pieces`` chunks is packed by best fit, then improved by bin completion until it is proven
    optimal or reaches ``max_steps``; every chunk is assigned either way. Duplicate rows are
    distributed like any others, and the result is deterministic for the same input files.
    """
    length = F.col("length").cast("long")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(F.lit(f"every piece needs a length from 1 to {capacity}"))
    )
    # The generated row ids are only stable once materialized.
    row_id = F.monotonically_increasing_id().alias("serial")
    materialized = materialize_to_temp_dir(
        chunks.select(row_id, validated_length.alias("length"), pack_row())
    )
    num_shards = max(1, math.ceil(materialized.count() / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("serial", "ascending")])
        bins = pack_bins(shard["length"].to_numpy().tolist(), capacity, max_steps)
        sizes = np.concatenate(bins)
        counts = [len(items) for items in bins]
        sequence_indices = np.repeat(np.arange(len(bins)), counts)
        shard_offsets = sizes_to_offsets(sizes)[:-1]
        offsets = (
            shard_offsets - shard_offsets[sizes_to_offsets(counts)[sequence_indices]]
        )
        placements = pa.table(
            {
                "sequence_id": (key[0].as_py() << 32) + sequence_indices,
                "offset": offsets,
            }
        )
        sorted_placements = placements.take(np.argsort(sizes, kind="stable"))
        return sorted_placements.append_column("serial", shard["serial"])

    placements = (
        materialized.select("serial", "length")
        .withColumn("shard", F.pmod(F.xxhash64("serial"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "sequence_id long, offset long, serial long")
    )
    result_columns = {name: F.col(name) for name in ("sequence_id", "offset")}
    return unpack_row(materialized.join(placements, "serial"), result_columns)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``length``, ``ids``, and per-chunk ``doc_ids`` and ``offsets``.

    Trainers need the offsets to mask attention across document boundaries.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
