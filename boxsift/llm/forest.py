"""A random projection forest for maximum inner product search. It stores splits but no vectors, so it stays small."""

import heapq
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class RandomProjectionForest(NamedTuple):
    """Complete binary trees in heap order: the root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    Each tree level projects onto one random direction, and each node splits at the median of its sample rows.
    Rows are divided by ``radius`` and lifted onto the unit sphere with an extra coordinate. Queries are normalised
    with that coordinate at zero, so their nearest neighbours are the rows with the largest inner product. Leaf ids
    start at 0 and are unique across all trees.
    """

    radius: float
    directions: np.ndarray
    cuts: list[list[float]]
    sampled_rows: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        projections = np.tensordot(
            _lift_to_unit_sphere(vectors, self.radius), self.directions, (1, 2)
        )
        thresholds = np.array(self.cuts)
        trees = np.arange(len(thresholds))
        nodes = np.ones(projections.shape[:2], np.int32)
        for level in range(self.depth):
            nodes = 2 * nodes + (projections[:, :, level] > thresholds[trees, nodes])
        return (nodes + ((trees - 1) << self.depth)).astype(np.int32)

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order.

        A single priority queue holds the unexplored branches of all trees, ordered by the total distance from the
        query to the splitting hyperplanes that must be crossed to reach them.
        """
        query = query / np.abs(query).max()
        projections = (
            self.directions[:, :, :-1] @ (query / np.linalg.norm(query))
        ).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(self.cuts))]
        depth = self.depth
        while queue:
            cost, tree, node = heapq.heappop(queue)
            thresholds = self.cuts[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + abs(margin), tree, node ^ 1))
            yield node + ((tree - 1) << depth)

    def probes(self, query: np.ndarray, n_leaves: int, min_rows: int) -> list[int]:
        """Return the top ``n_leaves`` leaves to probe, plus any more needed to guarantee ``min_rows`` distinct rows."""
        leaves = []
        rows_by_tree = Counter()
        has_min_rows = False
        for leaf in self.visit(query):
            leaves.append(leaf)
            if not has_min_rows:
                rows_by_tree[leaf >> self.depth] += self.sampled_rows[leaf]
                has_min_rows = rows_by_tree[leaf >> self.depth] >= min_rows
            if has_min_rows and len(leaves) >= n_leaves:
                break
        return leaves


def fit_forest(
    sample: np.ndarray, radius: float, n_trees: int, depth: int, seed: int
) -> RandomProjectionForest:
    """Fit a forest to ``sample``.

    Directions are random linear combinations of the centred sample, so they follow the variance of the data.
    """
    lifted = _lift_to_unit_sphere(sample, radius)
    weights = np.random.default_rng(seed).standard_normal((n_trees, depth, len(lifted)))
    directions = weights @ (lifted - lifted.mean(axis=0))
    if 0 < depth < lifted.shape[1]:
        directions = np.linalg.qr(directions.transpose(0, 2, 1)).Q.transpose(0, 2, 1)
    projections = np.tensordot(lifted, directions, (1, 2))
    thresholds = np.zeros((n_trees, 1 << depth))
    for tree in range(n_trees):
        nodes = np.ones(len(lifted), np.intp)
        for level in range(depth):
            values = projections[:, tree, level]
            sorted_values = values[np.lexsort((values, nodes))]
            node_ids, counts = np.unique(nodes, return_counts=True)
            starts = np.cumsum(counts) - counts
            middle = starts + counts // 2
            thresholds[tree, node_ids] = (
                sorted_values[np.maximum(middle - 1, starts)] + sorted_values[middle]
            ) / 2
            nodes = 2 * nodes + (values > thresholds[tree, nodes])
    forest = RandomProjectionForest(
        radius, directions, thresholds.tolist(), np.empty(0)
    )
    return forest._replace(
        sampled_rows=np.bincount(
            forest.leaves_of(sample).ravel(), minlength=n_trees << depth
        )
    )


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )
