"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits.

When split into b blocks, two fingerprints within Hamming distance d match on at least b - d blocks.
Each combination of b - d blocks is a join key (Manku, Jain and Das Sarma, "Detecting
Near-Duplicates for Web Crawling", 2007), and candidates sharing a key have their distance verified.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Buckets are verified in
tiles of bounded size, and each task emits a spanning forest of its matches rather than all pairs.

A large cluster of near duplicates skews its buckets, but comparing within random slices already
connects nearly all of it. Only the members left outside a bucket's largest component are then
compared with the rest of the bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.llm.arrays import parts
from candlemill.llm.columns import ROW_KEY, pack_row, row_key, unpack_row
from candlemill.llm.components import connected_components
from candlemill.operators.hot_keys import (
    LANES_IN_USE,
    salted_join,
    join_lookup,
    aggregate_salted,
    with_group_aggregates,
    with_salt,
)
from candlemill.sources.files import materialize_to_temp_dir

BITS, HASH_SEED = 64, 42
# Join keys are sized so that at most roughly this many unrelated fingerprints share a bucket.
EXPECTED_BUCKET_SIZE = 16
_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHashSpec:
    """SimHash settings: words per shingle and the maximum Hamming distance for a match.

    Buckets are split into slices of about ``slice_size``, which does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    slice_size: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.slice_size) < 1
            or not 0 <= self.max_distance <= 16
        ):
            raise ValueError("sizes must be positive, and max_distance from 0 to 16")


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: a bit is set if over half of the shingle hashes set it.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` words,
    or all of them if there are fewer, joined by spaces and hashed by XXH64 with seed 42. Repeated
    shingles count each time. Returns 0 for null text or text without words.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            [_simhash(value, shingle_words) for value in values], pa.int64()
        )

    return simhash(text)


def cluster_near_duplicates(
    documents: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    ``component_id`` is the smallest id in the row's connected component. Rows with null ids match
    like any other; a component with only null ids gets a null ``component_id``. Texts without
    words share fingerprint 0.
    """
    hashed, distinct = _fingerprints_with_roots(documents, spec)
    distinct = distinct.withColumnRenamed(LANES_IN_USE, "document_lanes")
    components = with_group_aggregates(
        distinct, ["root"], ["fingerprint"], {"component_id": F.min("first.doc_id")}
    ).withColumnRenamed("document_lanes", LANES_IN_USE)
    joined = salted_join(hashed, components, ["fingerprint"])
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with columns unchanged.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    _, distinct = _fingerprints_with_roots(documents, spec)
    first_rows = distinct.groupBy("root").agg(F.min("first").alias("first"))
    canonical_keys = first_rows.select(
        *(F.col("first")[name].alias(name) for name in ROW_KEY)
    )
    rows = documents.select(*row_key(), pack_row()).dropDuplicates(list(ROW_KEY))
    return unpack_row(rows.join(canonical_keys, list(ROW_KEY)), {})


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    More blocks give longer keys but more masks, so the block count grows with the corpus size.
    """
    blocks = max_distance + 2
    while (
        num_fingerprints >> (BITS * (blocks - max_distance) // blocks)
        > EXPECTED_BUCKET_SIZE
    ):
        blocks += 1
    bounds = [1 << (BITS * block // blocks) for block in range(blocks + 1)]
    single_block_masks = [high - low for low, high in zip(bounds, bounds[1:])]
    masks = [
        sum(subset)
        for subset in combinations(single_block_masks, blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def link_fingerprints(distinct: DataFrame, spec: SimHashSpec) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connectivity as all near-duplicate pairs."""
    buckets = materialize_to_temp_dir(_candidate_buckets(distinct, spec))
    num_slices = F.ceil(F.col("members") / spec.slice_size)
    edges = _verify_candidates(buckets.groupBy("bucket", _slice_id(num_slices)), spec)
    skewed = buckets.filter(F.col("members") > spec.slice_size)
    if skewed.isEmpty():
        return edges
    roots = connected_components(edges)
    missed_edges = _verify_candidates(
        _tile_skewed_buckets(_with_roots(skewed, roots), spec.slice_size), spec
    )
    return roots.withColumnRenamed("root", "other").unionByName(missed_edges)


def _candidate_buckets(distinct: DataFrame, spec: SimHashSpec) -> DataFrame:
    """Return ``fingerprint``, ``bucket`` and bucket size (``members``), dropping singletons."""
    masks = F.lit(block_masks(distinct.count(), spec.max_distance)).cast("array<long>")
    bucketed = distinct.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    return with_group_aggregates(
        bucketed,
        ["bucket"],
        ["fingerprint"],
        {"members": F.count("*")},
        F.col("members") > 1,
    )


def _slice_id(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "fingerprint"), num_slices)


def _tile_skewed_buckets(skewed: DataFrame, slice_size: int) -> GroupedData:
    """Group each bucket into two-slice tiles that cover the pairs involving a non-core member.

    The core is the bucket's largest component so far; the other members are called outer.
    """
    cores = (
        skewed.groupBy("bucket", "root")
        .agg(F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(F.max(F.struct("size", "root")).alias("core"))
    )
    num_outer = F.col("members") - F.col("core.size")
    is_outer = F.col("root") != F.col("core.root")
    outer_slices = F.ceil(num_outer / slice_size)
    core_slices = F.ceil(F.col("core.size") / slice_size)
    core_slice_id = outer_slices + _slice_id(core_slices)
    slice_id = F.when(is_outer, _slice_id(outer_slices)).otherwise(core_slice_id)
    num_partners = outer_slices + F.when(is_outer, core_slices).otherwise(0)
    return (
        join_lookup(skewed, cores, ["bucket"], ["fingerprint"])
        .filter(num_outer > 0)
        .withColumn("own", slice_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .filter(F.col("own") != F.col("partner"))
        .groupBy("bucket", F.least("own", "partner"), F.greatest("own", "partner"))
    )


def _verify_candidates(tiles: GroupedData, spec: SimHashSpec) -> DataFrame:
    members = tiles.agg(F.collect_list("fingerprint").alias("tile")).select("tile")
    find_edges = partial(_iter_spanning_edges, max_distance=spec.max_distance)
    return members.mapInArrow(find_edges, "node long, other long")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _fingerprints_with_roots(
    documents: DataFrame, spec: SimHashSpec
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct ones with their first row and component root."""
    simhash = fingerprint("text", spec.shingle_words).alias("fingerprint")
    hashed = with_salt(
        materialize(documents.select("doc_id", *row_key(), simhash)), "row_hash"
    )
    first_row = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY))
    distinct = materialize(
        aggregate_salted(hashed, ["fingerprint"], {"first": first_row})
    )
    return hashed, _with_roots(
        distinct, connected_components(link_fingerprints(distinct, spec))
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    spaces = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(spaces) - 1)
    starts, ends = spaces[:-width], spaces[width:] - 1
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(starts), _BATCH_SIZE):
        batch = slice(offset, offset + _BATCH_SIZE)
        shingles = [
            normalized[a:b]
            for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), "big", signed=True
    )


def _iter_spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["tile"]).to_numpy()
        for chunk in parts(sizes, _BATCH_SIZE):
            members = batch["tile"][chunk].flatten().to_numpy()
            values, nodes = np.unique(members, return_inverse=True)
            roots = np.arange(len(values))
            for left, right in _iter_close_pairs(
                members.view(np.uint64), sizes[chunk], max_distance
            ):
                roots = _union_sets(roots, nodes[left], nodes[right])
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {"node": values[non_roots], "other": values[roots[non_roots]]}
            )


def _iter_close_pairs(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching index pairs, comparing members at offsets 1, 2, ... in all tiles at once."""
    left = np.arange(len(members))
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    for offset in range(1, sizes.max()):
        in_bounds = left + offset < tile_end
        left = left[in_bounds]
        tile_end = tile_end[in_bounds]
        matches = left[
            np.bitwise_count(members[left] ^ members[left + offset]) <= max_distance
        ]
        yield matches, matches + offset


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to the pairs; ``roots`` maps each node to the smallest node in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
