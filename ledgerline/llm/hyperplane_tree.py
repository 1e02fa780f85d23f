"""A multiway hyperplane tree over vectors, searched for inner products inside a window.

Every vector gets one more component that lifts it to the length of the longest one. Then the inner
product with a query falls exactly as the distance to it grows, and a window of inner products is a
ring around the query. Each vector lies under the nearest of a node's split points, and the node
stores how near and how far every subtree lies from every split point. By the triangle inequality a
subtree is skipped when none of its distances to a split point can reach the ring.
"""

from __future__ import annotations

import numpy as np

ARITY = 8
LEAF = 256
# Distances are rounded, so a subtree is only skipped when it misses the ring by more than this share.
SLACK = 1e-9


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that gives all of them the length ``longest``."""
    short = np.sqrt(np.maximum(0.0, longest**2 - (vectors * vectors).sum(axis=1)))
    return np.hstack([vectors, short[:, None]])


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each of ``points`` to each of ``others``."""
    square = (points * points).sum(axis=1)[:, None] + (others * others).sum(axis=1) - 2 * (points @ others.T)
    return np.sqrt(np.maximum(0.0, square))


def ranges(near: np.ndarray, child: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance of each subtree (row) to each split point (column)."""
    low, high = np.full((count, near.shape[1]), np.inf), np.full((count, near.shape[1]), -np.inf)
    for c in np.unique(child):
        low[c], high[c] = near[child == c].min(axis=0), near[child == c].max(axis=0)
    return low, high


def rings(queries: np.ndarray, low: np.ndarray, high: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Distances between which the lifted vectors lie whose inner product is from ``low`` to ``high``."""
    both = (queries * queries).sum(axis=1) + longest**2
    return np.sqrt(np.maximum(0.0, both - 2 * high)), np.sqrt(np.maximum(0.0, both - 2 * low))


def reached(near: np.ndarray, inner: np.ndarray, outer: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which subtrees (columns) may hold vectors in the ring of each query (rows).

    ``near`` has the distance of each query to each split point, ``low`` and ``high`` the ranges.
    """
    slack = SLACK * (1 + near.max(initial=0) + np.where(np.isfinite(high), high, 0).max(initial=0))
    least = np.maximum(near - outer[:, None], inner[:, None] - near) - slack
    most = near + outer[:, None] + slack
    return ((high[None] >= least[:, None]) & (low[None] <= most[:, None])).all(axis=2)


class Best:
    """The ``k`` best vectors of each query so far: largest inner product, then smallest id."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.scores, self.ids = np.full((queries, k), -np.inf), np.zeros((queries, k), np.int64)
        self.floor = floor.copy()  # scores below can no longer enter

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer a matrix of scores to some queries; a score of minus infinity is no offer."""
        hit = (scores > -np.inf).any(axis=1)
        rows, k = rows[hit], self.scores.shape[1]
        scores = np.hstack([self.scores[rows], scores[hit]])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((ids, -scores))[:, :k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)
        self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])


class HyperplaneTree:
    """Tree over one block of vectors with ids and labels."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, longest: float, arity: int = ARITY, leaf: int = LEAF):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        self.longest, self.arity, self.leaf = longest, arity, leaf
        self.points = lifted(vectors, longest)
        self.visited = 0  # leaves compared with at least one query
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, members: np.ndarray):
        """A leaf is an array of positions; a node is (split points, low, high, subtrees)."""
        if len(members) <= self.leaf:
            return members
        picked = self.points[members[np.linspace(0, len(members) - 1, self.arity).astype(int)]]
        near = distances(self.points[members], picked)
        child = near.argmin(axis=1)
        if np.bincount(child).max() > 0.9 * len(members):  # mostly copies, which cannot be split
            return members
        parts = [self._build(members[child == c]) for c in range(self.arity)]
        return picked, *ranges(near, child, self.arity), parts

    def search(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> Best:
        """For each query, the ``k`` best vectors with an inner product from ``low`` to ``high``.

        Vectors must have the query's label if ``same``, else another one, and never its id.
        """
        best = Best(len(queries), k, low)
        flat = np.hstack([queries, np.zeros((len(queries), 1))])

        def leaf(members: np.ndarray, rows: np.ndarray) -> None:
            self.visited += 1
            for at in range(0, len(members), self.leaf):
                part = members[at : at + self.leaf]
                scores = queries[rows] @ self.vectors[part].T
                fits = (scores >= best.floor[rows, None]) & (scores <= high[rows, None])
                fits &= (labels[rows, None] == self.labels[part]) == same
                fits &= ids[rows, None] != self.ids[part]
                best.add(rows, np.where(fits, scores, -np.inf), self.ids[part])

        def visit(node, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if isinstance(node, np.ndarray):
                if len(node):
                    leaf(node, rows)
                return
            points, least, most, parts = node
            near = distances(flat[rows], points)
            order = np.argsort(near.min(axis=0))
            for c in order:  # near subtrees first: what they find narrows the ring
                inner, outer = rings(queries[rows], best.floor[rows], high[rows], self.longest)
                visit(parts[c], rows[reached(near, inner, outer, least[c : c + 1], most[c : c + 1])[:, 0]])

        visit(self.root, np.arange(len(queries)))
        return best
