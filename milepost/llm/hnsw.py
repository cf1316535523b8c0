"""Hierarchical navigable small world (HNSW) graph over one shard's vectors (Malkov and Yashunin, 2018).

Nodes are in random order, so the layer above a layer of ``n`` nodes is simply its first ``n / degree``
nodes. Each layer is stored as a dense array with a fixed number of neighbours per node. Searches and
insertions are batched so that their inner loops are vectorised in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

# Number of searches per batch. Each search needs one byte per node for its visited mask.
_SEARCH_BATCH_SIZE = 256


@dataclass
class HnswGraph:
    """HNSW graph holding float32 vectors and one adjacency array per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph using inner product similarity. The vectors must be in random order."""
        graph = cls(
            _rescale_vectors(vectors),
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in _compute_layer_shapes(len(vectors), degree)
            ],
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            # Nodes in the same batch can't link to each other, so keep batches small relative to the graph.
            nodes = np.arange(
                num_inserted,
                min(
                    num_inserted + min(num_inserted // 16 + 1, _SEARCH_BATCH_SIZE),
                    len(vectors),
                ),
            )
            graph._insert(nodes, beam)
            num_inserted += len(nodes)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> HnswGraph:
        shapes = _compute_layer_shapes(len(vectors), degree)
        layers = np.split(
            neighbours,
            np.cumsum([num_nodes * max_degree for num_nodes, max_degree in shapes])[
                :-1
            ],
        )
        return cls(
            _rescale_vectors(vectors),
            [layer.reshape(shape) for layer, shape in zip(layers, shapes)],
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest nodes per query, nearest first, padded with ``NO_NODE``."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            batch = (batch / np.abs(batch).max(axis=1, keepdims=True)).astype(
                np.float32
            )
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points, _ = self._search_layer(batch, entry_points, layer, 1)
            results.append(
                self._search_layer(batch, entry_points, self.layers[0], beam)[0]
            )
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        entry_points = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            num_in_layer = np.count_nonzero(nodes < len(layer))
            candidates, scores = self._search_layer(
                self.vectors[nodes], entry_points, layer, beam if num_in_layer else 1
            )
            entry_points = candidates[:, :1]
            if num_in_layer:
                self._connect(
                    layer,
                    nodes[:num_in_layer],
                    candidates[:num_in_layer],
                    scores[:num_in_layer],
                )

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam: int,
    ):
        """Run a beam search on one layer, expanding the best unexpanded nodes until none remain in the beam."""
        num_queries = len(queries)
        expansions_per_step = max(1, beam // 24)
        # NO_NODE indexes the extra last column, which is always marked as visited.
        visited = np.zeros((num_queries, len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[np.arange(num_queries), entry_points[:, 0]] = True
        nodes = np.full((num_queries, beam), NO_NODE, np.int32)
        scores = np.full((num_queries, beam), -np.inf, np.float32)
        nodes[:, :1], scores[:, :1] = entry_points, self._scores(queries, entry_points)
        unexpanded = nodes != NO_NODE
        active = np.arange(num_queries)
        while len(active):
            rows, discovered = active[:, None], []
            for _ in range(expansions_per_step):
                best = unexpanded[active].argmax(axis=1)
                neighbours = np.where(
                    unexpanded[active, best][:, None],
                    layer[nodes[active, best]],
                    NO_NODE,
                )
                unexpanded[active, best] = False
                discovered.append(
                    np.where(visited[rows, neighbours], NO_NODE, neighbours)
                )
                visited[rows, neighbours] = True
            candidates = -np.sort(-np.hstack(discovered), axis=1)
            candidates = candidates[
                :, : np.count_nonzero((candidates != NO_NODE).any(axis=0))
            ]
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], candidates)]
            )
            order = (
                np.argsort(-merged_scores, axis=1)[:, :beam]
                + np.arange(len(active))[:, None] * merged_scores.shape[1]
            )
            scores[active], nodes[active] = merged_scores.take(order), np.hstack(
                [nodes[active], candidates]
            ).take(order)
            unexpanded[active] = np.hstack(
                [unexpanded[active], candidates != NO_NODE]
            ).take(order)
            active = active[unexpanded[active].any(axis=1)]
        return nodes, scores

    def _connect(
        self,
        layer: np.ndarray,
        nodes: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Add bidirectional edges between new nodes and diverse neighbours, pruning adjacency lists that overflow."""
        max_degree = layer.shape[1]
        selected = self._diverse(
            candidates,
            scores,
            max_degree // 2 if layer is self.layers[0] else max_degree,
        )
        layer[nodes, : selected.shape[1]] = selected

        rows, cols = np.nonzero(selected != NO_NODE)
        target_order = np.argsort(selected[rows, cols], kind="stable")
        targets, offsets, target_idx = np.unique(
            selected[rows, cols][target_order], return_index=True, return_inverse=True
        )
        slots = np.arange(len(rows)) - offsets[target_idx]
        reverse_edges = np.full((len(targets), slots.max() + 1), NO_NODE, np.int32)
        reverse_edges[target_idx, slots] = nodes[rows[target_order]]

        adjacency = -np.sort(-np.hstack([layer[targets], reverse_edges]), axis=1)
        layer[targets] = adjacency[:, :max_degree]
        has_overflow = adjacency[:, max_degree] != NO_NODE
        targets = targets[has_overflow]
        adjacency = adjacency[has_overflow]
        for start in range(0, len(targets), _SEARCH_BATCH_SIZE):
            batch = targets[start : start + _SEARCH_BATCH_SIZE]
            neighbours = adjacency[start : start + _SEARCH_BATCH_SIZE]
            layer[batch] = self._diverse(
                neighbours, self._scores(self.vectors[batch], neighbours), max_degree
            )

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected, then backfill with pruned ones."""
        order = np.argsort(-scores, axis=1)[
            :, : np.count_nonzero(candidates != NO_NODE, axis=1).max()
        ]
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        points = self.vectors[candidates]
        dominates = (
            points @ np.ascontiguousarray(points.transpose(0, 2, 1))
            > scores[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for col in range(candidates.shape[1] - 1):
            is_pruned[:, col + 1 :] |= (
                dominates[:, col, col + 1 :] & ~is_pruned[:, col, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :max_neighbours],
            1,
        )

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, products)


def _compute_layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * degree)]
    while shapes[-1][0] > 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by one factor so that inner products fit in float32 and keep their order."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)
