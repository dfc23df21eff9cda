"""Hierarchical navigable small world (HNSW) graph for inner-product search over one shard.

Implements Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018). Inserts and queries are batched, so that each
traversal step is a few vectorized array operations.

Nodes must be in random order, and layer l holds the first 1 / links^l of them. Each layer is an
adjacency array with one row per node, padded with ``NO_NODE``. Node 0 is the entry point.
"""

from __future__ import annotations

import numpy as np

from candlemill.llm.arrays import index_in_run

NO_NODE = -1
SEARCH_BATCH_SIZE = 512
_BACKLINK_BATCH_SIZE = 8
_EMPTY_SLOT = np.iinfo(np.int64).max


class HnswGraph:
    """An HNSW graph whose layers, bottom first, are views of one flat adjacency array."""

    def __init__(
        self, vectors: np.ndarray, links: int, flat: np.ndarray | None = None
    ) -> None:
        # Uniform scaling preserves inner-product order and keeps values within float32 range.
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self._links = links
        shapes = [(len(vectors), 2 * links)]
        while shapes[-1][0] >= 2 * links:
            shapes.append((shapes[-1][0] // links, links))
        end_offsets = np.cumsum([num_nodes * degree for num_nodes, degree in shapes])
        self.flat = (
            np.full(end_offsets[-1], NO_NODE, np.int32) if flat is None else flat
        )
        self.layers = list(map(np.reshape, np.split(self.flat, end_offsets), shapes))

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Build a graph, inserting vectors in batches that are small relative to its size."""
        graph, start = cls(vectors, links), 1
        for level in reversed(range(len(graph.layers))):
            while start < len(graph.layers[level]):
                stop = min(
                    start + min(start // 8 + 1, SEARCH_BATCH_SIZE),
                    len(graph.layers[level]),
                )
                graph._insert(np.arange(start, stop), level, beam)
                start = stop
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found per query, or all nodes if they fit in the beam."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        entry_points = self._descend(queries, 0)
        # Pre-fill the beam, so that search is exact for shards no larger than the beam.
        seeds = np.arange(min(beam, len(self._vectors)))
        entry_points = np.hstack(
            [entry_points, np.where(seeds == entry_points, NO_NODE, seeds)]
        )
        return self._walk(self.layers[0], queries, entry_points, beam)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find entry points for ``level`` by greedy search through the layers above it."""
        entry_points = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:level:-1]:
            entry_points = self._walk(layer, queries, entry_points, 1)
        return entry_points

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding the best unexpanded node until none remain.

        Each beam slot is bit-packed into one sortable integer. From high bits to low, it holds the
        score's sort key, the node id and an "expanded" flag.
        """
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        result = np.empty((len(queries), beam_width), np.int64)
        active = np.arange(len(queries))
        beams = np.full_like(result, _EMPTY_SLOT)
        candidates = entry_points
        while len(active):
            rows, columns = np.nonzero(~visited[active[:, None], candidates])
            nodes = candidates[rows, columns].astype(np.int64)
            query_idx = active[rows]
            visited[query_idx, nodes] = True
            scores = np.einsum(
                "ij,ij->i", self._vectors.take(nodes, 0), queries.take(query_idx, 0)
            )
            slots = np.full(candidates.shape, _EMPTY_SLOT)
            slots[rows, columns] = _descending_sort_key(scores) << 32 | nodes << 1
            beams = np.sort(np.hstack([beams, slots]), axis=1)[:, :beam_width]

            best_idx = (beams & 1).argmin(axis=1)
            best_slots = beams[np.arange(len(beams)), best_idx]
            beams[np.arange(len(beams)), best_idx] |= 1
            if (done := best_slots & 1 == 1).any():
                result[active[done]] = beams[done]
                active = active[~done]
                beams = beams[~done]
                best_slots = best_slots[~done]
            candidates = layer[_decode_node_ids(best_slots)]
        return np.where(result == _EMPTY_SLOT, NO_NODE, _decode_node_ids(result))

    def _insert(self, nodes: np.ndarray, top_level: int, beam: int) -> None:
        queries = self._vectors[nodes]
        candidates = self._descend(queries, top_level)
        for layer in self.layers[top_level::-1]:
            candidates = self._walk(layer, queries, candidates, beam)
            layer[nodes, : self._links] = neighbours = self._diverse(
                nodes, candidates, self._links
            )
            self._link_back(layer, np.repeat(nodes, self._links), neighbours.ravel())

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add backlinks from targets to sources, pruning to the layer's maximum degree."""
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        sources, targets = sources[order], targets[order]
        batch_ids, columns = np.divmod(index_in_run(targets), _BACKLINK_BATCH_SIZE)
        for batch_id in range(batch_ids.max() + 1):
            in_batch = batch_ids == batch_id
            nodes, rows = np.unique(targets[in_batch], return_inverse=True)
            backlinks = np.full(
                (len(nodes), columns[in_batch].max() + 1), NO_NODE, np.int32
            )
            backlinks[rows, columns[in_batch]] = sources[in_batch]
            candidates = np.hstack([layer[nodes], backlinks])
            for start in range(0, len(nodes), SEARCH_BATCH_SIZE):
                chunk = slice(start, start + SEARCH_BATCH_SIZE)
                layer[nodes[chunk]] = self._diverse(
                    nodes[chunk], candidates[chunk], layer.shape[1]
                )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node using the HNSW diversity heuristic.

        Candidates are ranked nearest first, but those closer to an already selected neighbour than
        to the node go last. This preserves links that lead out of a dense cluster.
        """
        scores = np.einsum(
            "ijk,ik->ij", self._vectors[candidates], self._vectors[nodes]
        )
        scores[candidates == NO_NODE] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates, scores = (
            np.take_along_axis(arr, order, 1) for arr in (candidates, scores)
        )
        vectors = self._vectors[candidates]
        occludes = np.triu(vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :], 1)
        occluded = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            occluded |= occludes[:, rank] & ~occluded[:, rank, None]
        selected = np.argsort(occluded, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, selected, 1)


def _descending_sort_key(scores: np.ndarray) -> np.ndarray:
    """Map float32 scores to integer keys that sort the highest score first."""
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64)


def _decode_node_ids(slots: np.ndarray) -> np.ndarray:
    return (slots & 0xFFFFFFFF) >> 1
