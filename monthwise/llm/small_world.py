"""A hierarchical navigable small world (HNSW) graph over unit vectors, built and searched in NumPy batches.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using Hierarchical
Navigable Small World graphs" (2018). The vectors must be in random order, because each layer holds
a prefix of them and node 0 is the entry point.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from monthwise.llm.arrays import sequence_ids, concat_ranges, run_offsets

QUERY_BATCH_SIZE = 256

_NO_NODE = -1
_FLOOD_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class SmallWorldGraph:
    """An HNSW index. ``layers[level][node]`` lists a node's neighbours, padded with ``-1``. Level 0 holds all nodes."""

    units: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int
    ) -> SmallWorldGraph:
        """Build the graph by inserting unit vectors in batches, linking each to ``degree`` diverse near neighbours."""
        graph = cls(
            vectors,
            [
                np.full(shape, _NO_NODE, np.int32)
                for shape in _layer_shapes(len(vectors), degree)
            ],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted, QUERY_BATCH_SIZE), len(vectors)),
            )
            entry_points = np.zeros(len(batch), np.int64)
            for layer in reversed(graph.layers):
                nodes = batch[batch < len(layer)]
                candidates = graph._beam_search(
                    layer, vectors[batch], entry_points, beam_width if len(nodes) else 1
                )[0]
                entry_points = candidates[:, 0]
                if len(nodes):
                    graph._connect(layer, nodes, candidates[: len(nodes)], degree)
            n_inserted += len(batch)
        return graph

    @classmethod
    def restore(cls, vectors: np.ndarray, degree: int, links: bytes) -> SmallWorldGraph:
        """Restore a graph from its unit vectors and the serialized output of :meth:`links`."""
        shapes = _layer_shapes(len(vectors), degree)
        flat_layers = np.split(
            np.frombuffer(links, "<i4"),
            np.cumsum([rows * width for rows, width in shapes])[:-1],
        )
        return cls(
            vectors,
            [
                layer.reshape(shape)
                for layer, shape in zip(flat_layers, shapes, strict=True)
            ],
        )

    def links(self) -> bytes:
        """Serialize all layers into a single byte string."""
        return b"".join(layer.astype("<i4").tobytes() for layer in self.layers)

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> np.ndarray:
        """Return a query-by-node boolean mask of the nodes found with a similarity of at least ``threshold``.

        Beam search only needs to reach one node in a neighbourhood. A breadth-first search then expands
        through adjacent nodes that meet the threshold, so ``beam_width`` does not limit the match count.
        Falls back to brute-force search when ``beam_width`` is at least the number of nodes.
        """
        if beam_width >= len(self.units):
            return queries @ self.units.T >= threshold
        entry_points = np.zeros(len(queries), np.int64)
        for layer in reversed(self.layers[1:]):
            entry_points = self._beam_search(layer, queries, entry_points, 1)[0][:, 0]
        nodes, similarities = self._beam_search(
            self.layers[0], queries, entry_points, beam_width
        )
        query_ids, slots = np.nonzero(similarities >= threshold)
        return self._flood(queries, query_ids, nodes[query_ids, slots], threshold)

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.units.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, dot_products)

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's top ``beam_width`` nodes and similarities by best-first search, most similar first."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], similarities[:, :1] = entry_points, self._similarities(
            queries, entry_points[:, None]
        )
        is_open = nodes != _NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, _NO_NODE] = True
        while len(active := active[is_open[active].any(axis=1)]):
            best = is_open[active].argmax(axis=1)
            is_open[active, best] = False
            neighbours = layer[nodes[active, best]]
            is_unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            neighbours = np.where(is_unvisited, neighbours, _NO_NODE)
            merged = np.hstack(
                (similarities[active], self._similarities(queries[active], neighbours))
            )
            top_indices = np.argsort(-merged, axis=1, kind="stable")[:, :beam_width]
            top_indices += np.arange(len(active))[:, None] * merged.shape[1]
            similarities[active] = merged.take(top_indices)
            nodes[active] = np.hstack((nodes[active], neighbours)).take(top_indices)
            is_open[active] = np.hstack((is_open[active], is_unvisited)).take(
                top_indices
            )
        return nodes, similarities

    def _connect(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> None:
        """Link new nodes to neighbours selected from ``candidates`` and the same batch, then add reverse edges."""
        batch_similarities = self.units[nodes] @ self.units[nodes].T
        np.fill_diagonal(batch_similarities, -np.inf)
        batch_nearest = nodes[
            np.argsort(-batch_similarities, axis=1, kind="stable")[
                :, : min(degree, len(nodes) - 1)
            ]
        ]
        layer[nodes, :degree] = selected = self._diverse(
            nodes, np.hstack((candidates, batch_nearest)), degree
        )

        source = np.repeat(nodes, degree)
        target = selected.ravel()
        needs_reverse_edge = (target != _NO_NODE) & (
            layer[target] != source[:, None]
        ).all(axis=1)
        order = np.argsort(target[needs_reverse_edge], kind="stable")
        source = source[needs_reverse_edge][order]
        target = target[needs_reverse_edge][order]
        offsets = run_offsets(target)
        targets = target[offsets[:-1]]
        row = sequence_ids(offsets)
        reverse_edges = np.full(
            (len(targets), np.diff(offsets).max(initial=1)), _NO_NODE, np.int32
        )
        reverse_edges[row, np.arange(len(row)) - offsets[row]] = source

        max_degree = layer.shape[1]
        merged = -np.sort(-np.hstack((layer[targets], reverse_edges)), axis=1)
        needs_pruning = merged[:, max_degree] != _NO_NODE
        layer[targets] = merged[:, :max_degree]
        for batch in np.array_split(
            np.flatnonzero(needs_pruning), needs_pruning.sum() // QUERY_BATCH_SIZE + 1
        ):
            layer[targets[batch]] = self._diverse(
                targets[batch], merged[batch], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select up to ``max_neighbours`` candidates per node, nearest first.

        A candidate is pruned if it is closer to an already selected neighbour than to the node.
        """
        similarities = self._similarities(self.units[nodes], candidates)
        order = np.argsort(-similarities, axis=1, kind="stable")
        candidates, similarities = (
            np.take_along_axis(values, order, 1)
            for values in (candidates, similarities)
        )
        vectors = self.units.take(candidates, axis=0)
        prune_mask = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        rows = np.arange(len(nodes))
        is_eligible = candidates != _NO_NODE
        selected = np.empty((len(nodes), max_neighbours), np.int32)
        for slot in range(max_neighbours):
            best = is_eligible.argmax(axis=1)
            selected[:, slot] = np.where(
                is_eligible[rows, best], candidates[rows, best], _NO_NODE
            )
            is_eligible &= ~prune_mask[rows, best]
            is_eligible[rows, best] = False
        return selected

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The undirected adjacency lists of level 0 in CSR format, as ``(offsets, neighbours)``."""
        source, slot = np.nonzero(self.layers[0] != _NO_NODE)
        target = self.layers[0][source, slot].astype(np.int64)
        size = len(self.units)
        source, target = np.divmod(
            np.unique(np.concatenate((source * size + target, target * size + source))),
            size,
        )
        return np.searchsorted(source, np.arange(size + 1)), target

    def _flood(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        nodes: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        offsets, neighbours = self._both_ways
        size = len(self.units)
        queue = query_ids * size + nodes
        visited, match_mask = np.zeros((2, len(queries) * size), bool)
        visited[queue] = True
        while len(queue):
            batch = queue[:_FLOOD_BATCH_SIZE]
            queue = queue[_FLOOD_BATCH_SIZE:]
            match_mask[batch] = True
            query_ids, nodes = np.divmod(batch, size)
            degrees = offsets[nodes + 1] - offsets[nodes]
            candidates = (
                np.repeat(query_ids * size, degrees)
                + neighbours[concat_ranges(offsets[nodes], degrees)]
            )
            unvisited = np.unique(candidates[~visited[candidates]])
            if len(unvisited):
                visited[unvisited] = True
                is_match = (
                    np.einsum(
                        "ij,ij->i",
                        queries[unvisited // size],
                        self.units[unvisited % size],
                    )
                    >= threshold
                )
                queue = np.concatenate((queue, unvisited[is_match]))
        return match_mask.reshape(len(queries), size)


def _layer_shapes(size: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(size, 2 * degree)]
    while (size := size // degree) > 1:
        shapes.append((size, degree))
    return shapes
