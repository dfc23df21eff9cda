"""Tests for nearest neighbour search, measuring recall against brute-force search."""

import numpy as np
import pytest

from candlemill.llm.hnsw import NO_NODE, HnswGraph
from candlemill.llm.neighbours import IndexSpec, build_index, search_index
from candlemill.llm.queries import nearest_neighbours
from tests.building import INF, NAN, make_df
from tests.llm.corpora import bag, read_sample_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def assert_recall(
    actual: list, ids: np.ndarray, vectors: np.ndarray, min_recall: float
) -> None:
    vectors = vectors.astype(np.float64)
    index_by_id = {vec_id: n for n, vec_id in enumerate(ids)}
    expected = set()
    for query in np.flatnonzero(ids % 20 == 0):
        order = np.lexsort((ids, -(vectors * vectors[query]).sum(axis=1)))
        expected |= {
            (ids[query], ids[neighbour]) for neighbour in order[order != query][:20]
        }
    assert len(actual) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= min_recall * len(expected)
    for row in actual:
        exact_score = (
            vectors[index_by_id[row.query_id]] @ vectors[index_by_id[row.vec_id]]
        )
        assert row.score == pytest.approx(exact_score, rel=1e-12, abs=1e-12)
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def make_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 32))
    if kind == "unequal lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    elif kind == "tight clusters":
        vectors = vectors[rng.integers(0, 30, 4000)] + 0.02 * vectors
    elif kind == "one hot vector":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize(
    "kind", ["plain", "unequal lengths", "tight clusters", "one hot vector"]
)
def test_recall_across_multiple_shards_and_query_blocks(spark, kind):
    vectors = make_vectors(kind)
    df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index_df = build_index(df, IndexSpec(shard_vectors=1500))
    assert sorted(
        vec_id for row in index_df.select("ids").collect() for vec_id in row.ids
    ) == [*range(len(vectors))]
    actual = search_index(
        index_df, df.filter("vec_id % 20 = 0"), block_queries=70
    ).collect()
    assert_recall(actual, np.arange(len(vectors)), vectors, 0.95)


def test_hnsw_layers_shrink_and_links_stay_within_layer():
    graph = HnswGraph.build(make_vectors("plain")[:1000], links=8, beam=32)
    assert [layer.shape for layer in graph.layers] == [(1000, 16), (125, 8), (15, 8)]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            links = row[row != NO_NODE]
            assert 0 < len(links) == len(set(links) - {node}) and links.max() < len(
                layer
            )


def test_persisted_index_handles_edge_cases(spark, tmp_path):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [INF, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [2.0, 2.0]),
        (4, [2.0, 2.0]),
    ]
    rows += [
        (4, [-9.0, 0.0]),
        (None, [5.0, 5.0]),
        (5, [1.0, 1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    embeddings_df = with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    build_index(embeddings_df).write.parquet(f"{tmp_path}/index")
    result_df = search_index(spark.read.parquet(f"{tmp_path}/index"), embeddings_df)
    assert {row.query_id for row in result_df.collect()} == {1, 2, 3, 4}
    assert bag(result_df.filter("query_id = 1")) == [
        (1, 1, 4, 2.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]


def test_handles_empty_input(spark):
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    assert search_index(build_index(empty_df), empty_df).collect() == []


def test_query_recall_on_sample_data(spark, sample_tables):
    ids, vectors = zip(
        *read_sample_rows(sample_tables, "embeddings", "vec_id", "embedding")
    )
    actual = nearest_neighbours(spark, sample_tables).collect()
    assert_recall(actual, np.array(ids), np.array(vectors), 0.95)
