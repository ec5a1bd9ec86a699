"""Ball tree for maximum inner product search over a single task's shard of vectors."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

# Pads each radius well beyond floating-point error so that upper bounds are never underestimated.
_BOUND_TOLERANCE = 1e-9


class _BallNode(NamedTuple):
    centre: np.ndarray
    radius: float
    members: np.ndarray
    halves: tuple


class BallTree:
    """Ball tree over the rows of ``points``, split recursively until each leaf has at most ``leaf_rows`` rows."""

    def __init__(self, points: np.ndarray, leaf_rows: int = 128) -> None:
        self.points = points
        self.products = 0
        self._leaf_rows = leaf_rows
        self._root = self._ball(np.arange(len(points)))

    def search(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray, barred: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` inner products that meet its minimum score, as (query, point, score) arrays.

        Ties go to the lower point index. ``barred`` holds one range of point indices to exclude per query.
        Nodes are visited best-first and pruned for queries whose kth score exceeds the node's upper bound.
        ``self.products`` counts the inner products computed.
        """
        sentinel = len(self.points)
        scores = np.repeat(min_scores[:, None], k, axis=1)
        neighbors = np.full((len(queries), k), sentinel)
        queries_f64 = queries.astype(np.float64)
        norms = np.linalg.norm(queries_f64, axis=1)
        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), self._root, np.arange(len(queries)), np.inf)]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= scores[active, -1]]
            if not len(active):
                continue
            for child in node.halves:
                bounds = (
                    queries_f64[active] @ child.centre + child.radius * norms[active]
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            if not node.halves:
                products = queries[active] @ self.points[node.members].T
                self.products += products.size
                allowed = (node.members < barred[active, :1]) | (
                    node.members >= barred[active, 1:]
                )
                rows, columns = np.nonzero(allowed & (products >= scores[active, -1:]))
                _merge_top_k(
                    scores,
                    neighbors,
                    active[rows],
                    node.members[columns],
                    products[rows, columns],
                )
        is_valid = neighbors != sentinel
        return np.nonzero(is_valid)[0], neighbors[is_valid], scores[is_valid]

    def _ball(self, indices: np.ndarray) -> _BallNode:
        node_points = self.points[indices].astype(np.float64)
        centroid = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centroid, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centroid)
        )
        if len(indices) <= self._leaf_rows:
            return _BallNode(centroid, radius, indices, ())
        pivot = node_points[distances.argmax()]
        split_axis = (
            pivot - node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
        )
        child_indices = np.array_split(
            indices[np.argsort(node_points @ split_axis, kind="stable")], 2
        )
        return _BallNode(
            centroid, radius, indices, tuple(map(self._ball, child_indices))
        )


def _merge_top_k(
    scores: np.ndarray,
    neighbors: np.ndarray,
    query_ids: np.ndarray,
    point_ids: np.ndarray,
    products: np.ndarray,
) -> None:
    """Merge (query, point, product) candidates into the sorted top-k arrays ``scores`` and ``neighbors`` in place."""
    k = scores.shape[1]
    updated_queries = np.unique(query_ids)
    query_ids = np.concatenate([query_ids, np.repeat(updated_queries, k)])
    point_ids = np.concatenate([point_ids, neighbors[updated_queries].ravel()])
    products = np.concatenate([products, scores[updated_queries].ravel()])
    order = np.lexsort((point_ids, -products, query_ids))
    top_k = order[
        np.searchsorted(query_ids[order], updated_queries)[:, None] + np.arange(k)
    ]
    scores[updated_queries], neighbors[updated_queries] = (
        products[top_k],
        point_ids[top_k],
    )
