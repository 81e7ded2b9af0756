"""Ball tree for maximum inner product search over one shard of vectors.

A vector's score for a query is at most the score of its ball's centre plus the radius times the
query norm (Ram and Gray, 2012). Nodes use heap indexing: the children of n are 2n and 2n + 1.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Pad the bounds by a margin well above floating-point rounding error.
_TOLERANCE = 1e-9


class Node(NamedTuple):
    """A ball tree node. `ids` and `vectors` are empty except in leaves."""

    centre: np.ndarray
    radius: float
    ids: np.ndarray
    vectors: np.ndarray


def build_nodes(
    ids: np.ndarray, vectors: np.ndarray, leaf_rows: int, node_id: int = 1
) -> Iterator[tuple[int, Node]]:
    """Yield `(node_id, node)` pairs, halving each ball on the axis between two distant pivots."""
    points = vectors.astype(np.float64)
    centre = points.mean(0)
    distances = np.linalg.norm(points - centre, axis=1)
    radius = distances.max() + _TOLERANCE * (distances.max() + np.linalg.norm(centre))
    if len(ids) <= leaf_rows:
        yield node_id, Node(centre, radius, ids, vectors)
        return
    yield node_id, Node(
        centre, radius, np.empty(0, ids.dtype), np.empty(0, vectors.dtype)
    )
    left_pivot = points[distances.argmax()]
    right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
    order = np.argsort(points @ (right_pivot - left_pivot), kind="stable")
    for child_id, indices in enumerate(np.array_split(order, 2), 2 * node_id):
        yield from build_nodes(ids[indices], vectors[indices], leaf_rows, child_id)


class Search:
    """Top-`k` search for a batch of queries, each with an inclusive minimum score.

    Attributes:
        scores, ids: one row of hits per query, ordered by descending score, then ascending id.
        is_hit: mask of the populated entries in those rows.
        scored: number of inner products computed.
    """

    def __init__(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        query_ids: np.ndarray | None = None,
    ) -> None:
        self._queries = queries
        self._floors = min_scores.copy()
        self._own_ids = query_ids
        self._points = queries.astype(np.float64)
        self._lengths = np.linalg.norm(self._points, axis=1)
        self.scores = np.zeros((len(queries), k), queries.dtype)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.is_hit = np.zeros((len(queries), k), bool)
        self.scored = 0

    def run(self, nodes: dict[int, Node]) -> "Search":
        """Traverse the tree best-first, pruning queries whose results a node cannot improve."""
        all_query_idx = np.arange(len(self._queries))
        frontier = [(0.0, 1, all_query_idx, self._bounds(nodes[1], all_query_idx))]
        while frontier:
            _, node_id, query_idx, bounds = heapq.heappop(frontier)
            query_idx = query_idx[bounds >= self._floors[query_idx]]
            if not len(query_idx):
                continue
            if len(nodes[node_id].ids):
                self._score(nodes[node_id], query_idx)
                continue
            for child_id in (2 * node_id, 2 * node_id + 1):
                bounds = self._bounds(nodes[child_id], query_idx)
                heapq.heappush(frontier, (-bounds.max(), child_id, query_idx, bounds))
        return self

    def _bounds(self, node: Node, query_idx: np.ndarray) -> np.ndarray:
        return (
            self._points[query_idx] @ node.centre
            + self._lengths[query_idx] * node.radius
        )

    def _products(self, leaf: Node, query_idx: np.ndarray) -> np.ndarray:
        """Compute inner products, using floating point for integer inputs when it is exact."""
        bound = (
            self._lengths[query_idx].max() * np.linalg.norm(leaf.vectors, axis=1).max()
        )
        if self._queries.dtype.kind == "f" or bound < 2**52:
            return (self._points[query_idx] @ leaf.vectors.T.astype(float)).astype(
                self._queries.dtype
            )
        if (
            abs(self._points[query_idx]) @ abs(leaf.vectors.T.astype(float))
        ).max() >= 2**63:
            raise OverflowError("these vectors are too long for 64-bit inner products")
        return self._queries[query_idx] @ leaf.vectors.T

    def _score(self, leaf: Node, query_idx: np.ndarray) -> None:
        scores = self._products(leaf, query_idx)
        self.scored += scores.size
        is_hit = scores >= self._floors[query_idx, None]
        if self._own_ids is not None:
            is_hit &= leaf.ids != self._own_ids[query_idx, None]
        has_hits = is_hit.any(1)
        query_idx = query_idx[has_hits]
        scores = np.hstack((self.scores[query_idx], scores[has_hits]))
        is_hit = np.hstack((self.is_hit[query_idx], is_hit[has_hits]))
        ids = np.hstack((self.ids[query_idx], np.tile(leaf.ids, (len(query_idx), 1))))
        top_k = np.lexsort((ids, -scores, ~is_hit))[:, : self.ids.shape[1]]
        for target, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.is_hit, is_hit),
        ):
            target[query_idx] = np.take_along_axis(merged, top_k, axis=1)
        filled_idx = query_idx[self.is_hit[query_idx, -1]]
        self._floors[filled_idx] = self.scores[filled_idx, -1]
