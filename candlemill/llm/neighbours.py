"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Every vector is indexed. A shard is one row of flat arrays, so an index can be stored as Parquet
and reused. Queries are grouped into blocks, each block is run against every shard, and the top
results are merged. A task holds one shard and one block, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.llm.arrays import (
    sizes_to_offsets,
    list_array,
    index_in_run,
    concat_ranges,
)
from candlemill.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, HnswGraph

# Node i holds vector i of ``vectors`` and maps to the next ``copies[i]`` entries of ``ids``.
INDEX_SCHEMA = (
    "dimension int, shard long, shards long, links long, "
    "ids array<long>, copies array<long>, vectors array<double>, neighbours array<int>"
)


@dataclass(frozen=True)
class IndexSpec:
    """Index parameters: approximate vectors per shard, links per node and insertion beam width."""

    shard_vectors: int = 8192
    links: int = 16
    build_beam: int = 64

    def __post_init__(self) -> None:
        if not 2 <= self.links <= self.build_beam or self.shard_vectors < 1:
            raise ValueError("need 2 <= links <= build_beam, and room in a shard")


def build_index(embeddings: DataFrame, spec: IndexSpec = IndexSpec()) -> DataFrame:
    """Build a sharded index from ``vec_id`` and ``embedding``; other columns are ignored.

    Rows are dropped if the id is null, or the vector is null, empty, zero or contains anything but
    finite numbers. Ids are deduplicated, keeping the greatest vector. Vectors of different
    dimensions are indexed separately. Shards are hash-partitioned by id, which spreads duplicates
    of a very common vector evenly. Within a shard, identical vectors share a node.
    """

    def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vectors = _to_matrix(table["embedding"].combine_chunks())
        unique_vectors, node_ids = np.unique(vectors, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[permutation]
        node_ids = np.argsort(permutation)[node_ids]
        arrays = {
            "ids": table["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")],
            "copies": np.bincount(node_ids),
            "vectors": unique_vectors.ravel(),
            "neighbours": HnswGraph.build(
                unique_vectors, spec.links, spec.build_beam
            ).flat,
        }
        key_cols = dict(
            zip(
                ("dimension", "shard", "shards"), (pa.repeat(value, 1) for value in key)
            )
        )
        list_cols = {
            name: list_array(values, [len(values)]) for name, values in arrays.items()
        }
        return pa.table({**key_cols, "links": [spec.links], **list_cols})

    group_keys = ["dimension", "part", "parts"]
    shards = _repartition_for_compute(
        _partition_vectors(embeddings, spec.shard_vectors), group_keys
    )
    return materialize(
        shards.groupBy(*group_keys).applyInArrow(build_shard, INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 96,
    block_queries: int = 8192,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` follows the input rules of
    :func:`build_index`. Each query is compared with vectors of the same dimension, excluding its
    own id. The score is the exact inner product in double precision, and ties go to the smaller id.
    A wider ``beam`` improves recall but takes longer.
    """
    sorted_queries = F.sort_array(F.collect_list(F.struct("vec_id", "embedding")))
    blocks = materialize(
        _partition_vectors(queries, block_queries)
        .groupBy(
            "dimension", F.col("part").alias("block"), F.col("parts").alias("blocks")
        )
        .agg(sorted_queries.alias("queries"))
    )

    def replicate_by(id_col: str, df: DataFrame, other_df: DataFrame) -> DataFrame:
        counts = F.broadcast(other_df.select("dimension", f"{id_col}s").distinct())
        part_ids = F.explode(F.sequence(F.lit(0), F.col(f"{id_col}s") - 1))
        return (
            df.join(counts, "dimension")
            .withColumn(id_col, part_ids)
            .drop("shards", "blocks")
        )

    join_keys = ["dimension", "shard", "block"]
    shard_block_pairs = _repartition_for_compute(
        replicate_by("block", index, blocks), join_keys
    ).join(
        _repartition_for_compute(replicate_by("shard", blocks, index), join_keys).hint(
            "merge"
        ),
        join_keys,
    )
    search = partial(_search_shards, k=k, beam=max(beam, k + 1))
    candidates = shard_block_pairs.mapInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _partition_vectors(embeddings: DataFrame, target_size: int) -> DataFrame:
    """Hash-partition the valid vectors of each dimension into parts of about ``target_size``."""
    valid_df = (
        embeddings.filter(F.isnotnull("vec_id") & _is_valid_vector(F.col("embedding")))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimension", F.size("embedding"))
    )
    # One row per distinct dimension, so this is small enough to broadcast.
    part_counts = valid_df.groupBy("dimension").agg(
        F.ceil(F.count("*") / target_size).alias("parts")
    )
    joined = valid_df.join(F.broadcast(part_counts), "dimension")
    return joined.withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))


def _repartition_for_compute(df: DataFrame, keys: list[str]) -> DataFrame:
    """Pin the partition count so that AQE does not coalesce small but compute-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        ids, copies, vectors, neighbours = (
            row[name].values.to_numpy()
            for name in ("ids", "copies", "vectors", "neighbours")
        )
        vectors = vectors.reshape(len(copies), -1)
        graph = HnswGraph(vectors, row["links"].as_py(), neighbours)
        vectors_t, id_offsets = np.ascontiguousarray(vectors.T), sizes_to_offsets(
            copies
        )
        block = row["queries"].values
        for start in range(0, len(block), SEARCH_BATCH_SIZE):
            chunk = block[start : start + SEARCH_BATCH_SIZE]
            query_ids, queries = chunk.field("vec_id").to_numpy(), _to_matrix(
                chunk.field("embedding")
            )
            candidates = graph.search(queries, beam)
            query_idx, node_ids = (
                np.nonzero(candidates != NO_NODE)[0],
                candidates[candidates != NO_NODE],
            )
            # Sum in component order so that identical vectors get the same score in every shard.
            score = sum(
                q[query_idx] * v[node_ids] for q, v in zip(queries.T, vectors_t)
            )

            # Only a node's first k + 1 ids can reach the top k; one may be the query's own id.
            id_counts = np.minimum(copies[node_ids], k + 1)
            query_id = np.repeat(query_ids[query_idx], id_counts)
            score = np.repeat(score, id_counts)
            vec_id = ids[concat_ranges(id_offsets[node_ids], id_counts)]
            order = np.lexsort((vec_id, -score, query_id))
            order = order[(vec_id != query_id)[order]]
            results = pa.record_batch(
                {"query_id": query_id, "vec_id": vec_id, "score": score}
            )
            yield results.take(order[index_in_run(query_id[order]) < k])
