"""A vantage-point tree for batched nearest-neighbour search over one shard of vectors.

Maximising cosine similarity is equivalent to minimising Euclidean distance between unit vectors,
which is a metric. Each node splits its vectors at their median distance from a vantage point. By
the triangle inequality, the gap between a query's distance to that point and a child's distance
range is a lower bound on the query's distance to any vector in that child.
"""

import io
from dataclasses import dataclass

import numpy as np

# Distances near 0 are only accurate to about the square root of the rounding error.
_ROUNDING_TOLERANCE = 1e-6


def cosine_similarities(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities.

    Unlike with a matrix product, rounding does not depend on a pair's position in the inputs.
    """
    norms = [
        np.sqrt(np.einsum("nd,nd->n", matrix, matrix)) for matrix in (queries, vectors)
    ]
    return np.einsum("qd,nd->qn", queries, vectors) / np.outer(*norms)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, preserving cosines and avoiding overflow in squares."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(2 - 2 * cosine_similarities(vectors, point[None])[:, 0], 0)
    )


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree: node 1 is the root, and node n has children 2n and 2n + 1.

    `vantages` holds the vantage point of each internal node. `rings` holds the minimum and maximum
    distance from each node's vectors to its parent's vantage point. The leaves partition the rows
    evenly, in order.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    rings: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        """Index `vectors` in leaves of at least `leaf_size` and fewer than `2 * leaf_size` rows."""
        num_leaves = 1 << max(len(ids) // leaf_size, 1).bit_length() - 1
        id_order = np.argsort(ids)
        vantages = np.zeros((num_leaves, vectors.shape[1]))
        rings = np.zeros((2 * num_leaves, 2))
        tree = cls(ids[id_order], rescale_vectors(vectors[id_order]), vantages, rings)
        for node in range(1, num_leaves):
            rows = tree._rows(node)
            # The last row is the farthest from the parent's vantage point, so it is on the boundary.
            vantages[node] = tree.vectors[rows][-1]
            distances = _distances(tree.vectors[rows], vantages[node])
            order = np.argsort(distances, kind="stable")
            tree.ids[rows], tree.vectors[rows] = (
                tree.ids[rows][order],
                tree.vectors[rows][order],
            )
            inner, outer = np.split(
                distances[order], [tree._rows(2 * node).stop - rows.start]
            )
            rings[2 * node], rings[2 * node + 1] = inner[[0, -1]], outer[[0, -1]]
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "VantageTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top `k` ids and cosine similarities, and the total comparison count.

        A node is pruned if `relaxation` times its lower bound exceeds the current k-th best
        distance. A query never matches its own id, and unfilled slots have a similarity of -inf.
        """
        queries = rescale_vectors(queries)
        neighbours = _NearestNeighbours(len(queries), k)
        initial_leaves = self._home_leaves(queries)

        def scan_leaf(leaf: int, query_indices: np.ndarray) -> None:
            rows = self._rows(leaf)
            scores = cosine_similarities(queries[query_indices], self.vectors[rows])
            scores[query_ids[query_indices, None] == self.ids[rows]] = -np.inf
            neighbours.offer(query_indices, self.ids[rows], scores)

        for leaf in np.unique(initial_leaves).tolist():
            scan_leaf(leaf, np.flatnonzero(initial_leaves == leaf))
        stack = [(1, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_indices, lower_bounds = stack.pop()
            should_visit = (
                lower_bounds - _ROUNDING_TOLERANCE
            ) * relaxation <= neighbours.radii(query_indices)
            query_indices, lower_bounds = (
                query_indices[should_visit],
                lower_bounds[should_visit],
            )
            if node >= len(self.vantages):
                scan_leaf(node, query_indices[initial_leaves[query_indices] != node])
            elif len(query_indices):
                distances = _distances(queries[query_indices], self.vantages[node])
                for child in 2 * node + 1, 2 * node:
                    gaps = np.abs(distances - distances.clip(*self.rings[child]))
                    stack.append((child, query_indices, np.maximum(lower_bounds, gaps)))
        return neighbours.ids, neighbours.scores, neighbours.compared

    def _rows(self, node: int) -> slice:
        level_width = 1 << node.bit_length() - 1
        position = node - level_width
        return slice(
            len(self.ids) * position // level_width,
            len(self.ids) * (position + 1) // level_width,
        )

    def _home_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Find the leaf each query would be stored in, which gives a good initial search radius."""
        nodes = np.ones(len(queries), np.int64)
        for node in range(1, len(self.vantages)):
            query_indices = np.flatnonzero(nodes == node)
            is_outside = (
                _distances(queries[query_indices], self.vantages[node])
                > self.rings[2 * node, 1]
            )
            nodes[query_indices] = 2 * node + is_outside
        return nodes


class _NearestNeighbours:
    """The running top-k neighbours of each query, with ties broken by the smaller id."""

    def __init__(self, num_queries: int, k: int):
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores = np.full((num_queries, k), -np.inf)
        self.compared = 0

    def radii(self, query_indices: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * self.scores[query_indices, -1], 0))

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.compared += scores.size
        can_improve = scores.max(axis=1) >= self.scores[query_indices, -1]
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
