"""A KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Inner products below this limit are exact in floating point, which is much faster than integer arithmetic.
_MAX_EXACT_FLOAT_INT = 2.0**53


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows of ``left`` and ``right``, clipped to +/- the maximum bigint."""
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    if (
        np.linalg.norm(left_floats, axis=1).max()
        * np.linalg.norm(right_floats, axis=1).max()
        < _MAX_EXACT_FLOAT_INT / 2
    ):
        return (left_floats @ right_floats.T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-HIGHEST, HIGHEST)
        .astype(np.int64)
    )


@dataclass(frozen=True)
class KdTree:
    """A KD-tree stored as a complete binary tree, where node ``n`` has children ``2n + 1`` and ``2n + 2``.

    ``points`` and their ``ids`` are stored in leaf order, and each internal node splits its range in half.
    Each row of ``boxes`` is the minimum bounding box of a node: its upper bounds followed by its lower bounds.
    """

    ids: np.ndarray
    points: np.ndarray
    boxes: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Self:
        """Split at the median of the widest dimension until every leaf has at most ``max(leaf_size, 2)`` points."""
        num_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        boxes = []
        for node in range(2 * num_leaves - 1):
            start, end = spans[node]
            node_points = points[order[start:end]]
            high = node_points.max(axis=0)
            low = node_points.min(axis=0)
            boxes.append(np.concatenate([high, low]))
            if node < num_leaves - 1:
                mid = (start + end) // 2
                split_dim = np.argmax(high.astype(float) - low)
                order[start:end] = order[start:end][
                    np.argpartition(node_points[:, split_dim], mid - start)
                ]
                spans += [(start, mid), (mid, end)]
        return cls(ids[order], points[order], np.array(boxes))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` scores and ids for each query, and the number of query-point inner products computed.

        Self-matches and scores below the query's minimum are excluded, and unfilled results score ``LOWEST``.
        The queries traverse the tree as a batch, in best-first order. A node is pruned for a query when the upper
        bound from its bounding box is below the query's minimum score, which rises to its k-th best score so far.
        """
        top_scores = np.full((len(queries), k), LOWEST)
        top_ids = np.full((len(queries), k), HIGHEST)
        min_scores, num_products = min_scores.copy(), 0
        sign_split_queries = np.hstack([queries.clip(min=0), queries.clip(max=0)])
        heap = [
            (
                0,
                0,
                0,
                len(self.ids),
                np.arange(len(queries)),
                np.full(len(queries), HIGHEST),
            )
        ]
        while heap:
            _, node, start, end, active, bounds = heapq.heappop(heap)
            active = active[bounds >= min_scores[active]]
            if not len(active):
                continue
            if (child := 2 * node + 1) < len(self.boxes):
                left_bounds, right_bounds = inner_products(
                    self.boxes[child : child + 2], sign_split_queries[active]
                )
                heapq.heappush(
                    heap,
                    (
                        -int(left_bounds.max()),
                        child,
                        start,
                        (start + end) // 2,
                        active,
                        left_bounds,
                    ),
                )
                heapq.heappush(
                    heap,
                    (
                        -int(right_bounds.max()),
                        child + 1,
                        (start + end) // 2,
                        end,
                        active,
                        right_bounds,
                    ),
                )
                continue
            leaf_ids = self.ids[start:end]
            leaf_scores = inner_products(queries[active], self.points[start:end])
            num_products += leaf_scores.size
            is_candidate = (leaf_scores >= min_scores[active, None]) & (
                leaf_ids != query_ids[active, None]
            )
            has_candidates = is_candidate.any(axis=1)
            active = active[has_candidates]
            leaf_scores = np.where(
                is_candidate[has_candidates], leaf_scores[has_candidates], LOWEST
            )
            candidates = np.hstack([top_scores[active], leaf_scores]), np.hstack(
                [top_ids[active], np.broadcast_to(leaf_ids, leaf_scores.shape)]
            )
            top_scores[active], top_ids[active] = _top_k(*candidates, k)
            min_scores[active] = np.maximum(min_scores[active], top_scores[active, -1])
        return top_scores, top_ids, num_products


def _top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest scores in each row and their ids, breaking ties by smallest id."""
    rows, columns = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    order = np.lexsort((ids[rows, columns], ~scores[rows, columns], rows))
    top_indices = columns[
        order[np.searchsorted(rows, np.arange(len(scores)))[:, None] + np.arange(k)]
    ]
    return np.take_along_axis(scores, top_indices, axis=1), np.take_along_axis(
        ids, top_indices, axis=1
    )
