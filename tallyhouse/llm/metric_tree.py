"""A bulk-loaded M-tree (Ciaccia, Patella and Zezula, 1997) over the points of one task.

Queries are searched in batches. Each query has its own priority queue and visits pages (tree
nodes) best-first, ordered by the distance lower bound from their covering radius. Distances for
all queries that visit the same page in a round are computed in one matrix multiplication.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike


class Candidates(NamedTuple):
    """Candidate neighbours in one leaf. ``are_near`` is a ``queries`` by ``rows`` boolean mask."""

    queries: np.ndarray
    rows: np.ndarray
    are_near: np.ndarray


class _TreeNode(NamedTuple):
    """A node's entries: data points in a leaf, or child centres and radii in an internal node."""

    rows: np.ndarray
    points: np.ndarray
    squares: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    children: list[int] | None


class _SearchQueues:
    """Per-query search state: pages left to visit and the ``k`` smallest distances so far."""

    def __init__(self, pages: int, k: int, slack: np.ndarray):
        # Pages that are not queued have a NaN bound, which fails every search radius comparison.
        self._bounds = np.full((len(slack), pages), np.nan)
        self._to_centre = np.zeros_like(self._bounds)
        self._least = np.full((len(slack), k), np.inf)
        self._slack = slack[:, None]

    def reach(self, query_ids: np.ndarray | slice) -> np.ndarray:
        """Return each query's search radius (k-th distance plus slack) as a column vector."""
        return self._least[query_ids, -1:] + self._slack[query_ids]

    def push(
        self,
        query_ids: np.ndarray,
        pages: ArrayLike,
        centre_dists: ArrayLike,
        radii: ArrayLike,
    ) -> None:
        """Enqueue the given pages for each of the given queries."""
        idx = np.ix_(query_ids, pages)
        self._to_centre[idx], self._bounds[idx] = centre_dists, np.subtract(
            centre_dists, radii
        )

    def record(self, query_ids: np.ndarray, distances: np.ndarray) -> None:
        """Merge a row of new distances into each query's ``k`` smallest."""
        k = self._least.shape[1]
        merged = np.hstack((self._least[query_ids], distances))
        self._least[query_ids] = np.partition(merged, k - 1, axis=1)[:, :k]

    def best_first(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (page, query indices, column vector of their distances to the page's centre).

        Each round pops one more page per queue than the last, so long searches need few rounds.
        """
        for width in itertools.count(1):
            best_pages = np.argsort(self._bounds, axis=1)[:, :width]
            is_selected = np.zeros(self._bounds.shape, bool)
            np.put_along_axis(is_selected, best_pages, True, axis=1)
            is_selected &= self._bounds <= self.reach(slice(None))
            if not is_selected.any():
                return
            for page in np.flatnonzero(is_selected.any(axis=0)):
                selected = np.flatnonzero(is_selected[:, page])
                query_ids = selected[
                    self._bounds[selected, page] <= self.reach(selected)[:, 0]
                ]
                self._bounds[selected, page] = np.nan
                yield page, query_ids, self._to_centre[query_ids, page, None]


class MetricTree:
    """Euclidean nearest-neighbour index. ``measured`` counts distance computations."""

    def __init__(self, points: np.ndarray, page_size: int = 128):
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")
        self._points = points
        self._squares = np.einsum("ij,ij->i", points, points)
        self._page_size = page_size
        self._random = np.random.default_rng(0)
        self._pages: list[_TreeNode] = []
        self._root = self._add_page(np.arange(len(points)), np.zeros(len(points)))
        self._longest = math.sqrt(self._squares.max())
        self.measured = 0

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[Candidates]:
        """Yield the points that are in a query's running top ``k`` when they are visited.

        The candidates include the true ``k`` nearest neighbours and any ties within rounding error.
        ``pair_filter`` takes query and row indices and returns a mask of the eligible pairs.
        """
        sq_norms = np.einsum("ij,ij->i", queries, queries)
        # Distances near 0 are square roots of a difference of squares, so lose half their precision.
        queues = _SearchQueues(
            len(self._pages), k, slack=1e-5 * (np.sqrt(sq_norms) + self._longest)
        )
        queues.push(np.arange(len(queries)), [self._root], 0.0, 0.0)
        for page_id, query_ids, parent_dists in queues.best_first():
            page = self._pages[page_id]
            # Prune entries with the triangle inequality, using only the stored distances.
            in_range = np.abs(
                page.to_parent - parent_dists
            ) - page.radii <= queues.reach(query_ids)
            query_ids = query_ids[in_range.any(axis=1)]
            entries = np.flatnonzero(in_range.any(axis=0))
            products = queries[query_ids] @ page.points[entries].T
            dists = np.sqrt(
                np.abs(sq_norms[query_ids, None] + page.squares[entries] - 2 * products)
            )
            self.measured += dists.size
            if page.children is not None:
                queues.push(
                    query_ids,
                    np.take(page.children, entries),
                    dists,
                    page.radii[entries],
                )
                continue
            rows = page.rows[entries]
            is_near = dists <= queues.reach(query_ids)
            if pair_filter is not None:
                is_near &= pair_filter(query_ids, rows)
            has_match = is_near.any(axis=1)
            query_ids = query_ids[has_match]
            dists = dists[has_match]
            is_near = is_near[has_match]
            queues.record(query_ids, np.where(is_near, dists, np.inf))
            yield Candidates(
                query_ids, rows, is_near & (dists <= queues.reach(query_ids))
            )

    def _add_page(self, rows: np.ndarray, parent_dists: np.ndarray) -> int:
        radii, children = np.zeros(len(rows)), None
        if len(rows) > self._page_size:
            clusters = self._split(rows)
            dists = [
                self._distances(rows[cluster], rows[cluster[:1]])[:, 0]
                for cluster in clusters
            ]
            children = [
                self._add_page(rows[c], d) for c, d in zip(clusters, dists, strict=True)
            ]
            centres = [cluster[0] for cluster in clusters]
            radii = np.array([*map(np.max, dists)])
            rows, parent_dists = rows[centres], parent_dists[centres]
        points = self._points[rows]
        sq_norms = self._squares[rows]
        self._pages.append(
            _TreeNode(rows, points, sq_norms, parent_dists, radii, children)
        )
        return len(self._pages) - 1

    def _split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Cluster by nearest random centre. Return indices into ``rows``, each centre first."""
        n_centres = min(self._page_size, math.ceil(1.5 * len(rows) / self._page_size))
        distances = self._distances(
            rows, self._random.choice(rows, n_centres, replace=False)
        )
        nearest = distances.argmin(axis=1)
        order = np.lexsort((distances.min(axis=1), nearest))
        sizes = np.bincount(nearest)
        # Duplicate points are all assigned to the same centre, so fall back to an even split.
        if sizes.max() > 0.9 * len(rows):
            return np.array_split(order, n_centres)
        return np.split(order, np.cumsum(sizes[sizes > 0])[:-1])

    def _distances(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        products = self._points[rows] @ self._points[other_rows].T
        return np.sqrt(
            np.abs(self._squares[rows, None] + self._squares[other_rows] - 2 * products)
        )
