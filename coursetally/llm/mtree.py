"""An M-tree for exact maximum inner product search over the integer vectors of one shard.

See Ciaccia, Patella and Zezula, "M-tree: an efficient access method for similarity search in metric
spaces" (1997). The inner product is not a metric, so each vector is augmented with a coordinate (its
`lift`) that gives all vectors the same norm. The nearest augmented vectors then have the highest inner
products (Bachrach et al., 2014). Distances are used only for pruning; scores are computed exactly.
"""

import heapq
from dataclasses import dataclass

import numpy as np

_INT64_INFO = np.iinfo(np.int64)

# Tolerance, relative to the norms, for rounding error in distances computed from differences of squares.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node in columnar layout, with one value per entry.

    `targets` holds vector ids in a leaf and child page indices otherwise. Each entry's subtree lies
    within its covering radius. `parent_distances` holds the distances to the parent routing entry.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - center, axis=1)


def _nearest_to_centroid(points: np.ndarray, indices: np.ndarray) -> int:
    return indices[_distances(points[indices], points[indices].mean(axis=0)).argmin()]


def _split_by_pivots(
    points: np.ndarray, indices: np.ndarray, n_groups: int
) -> list[np.ndarray]:
    """Split points into balanced groups by proximity to two distant pivots. Duplicates may span groups."""
    if n_groups == 1:
        return [indices]
    subset = points[indices]
    pivot_distances = _distances(subset, subset[_distances(subset, subset[0]).argmax()])
    order = np.argsort(
        pivot_distances - _distances(subset, subset[pivot_distances.argmax()]),
        kind="stable",
    )
    left, right = np.split(indices[order], [len(indices) * (n_groups // 2) // n_groups])
    return _split_by_pivots(points, left, n_groups // 2) + _split_by_pivots(
        points, right, n_groups - n_groups // 2
    )


def cluster_vectors(vectors: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Cluster nearby vectors into groups of at most `max_size` and return each group's indices."""
    return _split_by_pivots(
        vectors.astype(float), np.arange(len(vectors)), -(-len(vectors) // max_size)
    )


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load a balanced tree from the top down. The last page is the root."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    lifts = np.sqrt(squared_norms.max() - squared_norms)
    points = np.column_stack([vectors, lifts])
    pages = []

    def add_page(indices: np.ndarray, parent: int, entry_capacity: int) -> int:
        if entry_capacity == 1:
            entries = indices
            targets = ids[indices]
            radii = np.zeros(len(indices))
        else:
            groups = _split_by_pivots(
                points, indices, -(-len(indices) // entry_capacity)
            )
            entries = [_nearest_to_centroid(points, group) for group in groups]
            subtrees = list(zip(groups, entries))
            targets = np.array(
                [
                    add_page(group, entry, entry_capacity // page_size)
                    for group, entry in subtrees
                ]
            )
            radii = np.array(
                [
                    _distances(points[group], points[entry]).max()
                    for group, entry in subtrees
                ]
            )
        parent_distances = _distances(points[entries], points[parent])
        pages.append(
            Page(
                entry_capacity == 1,
                targets,
                vectors[entries],
                lifts[entries],
                radii,
                parent_distances,
            )
        )
        return len(pages) - 1

    root_entry_capacity = 1
    while root_entry_capacity * page_size < len(ids):
        root_entry_capacity *= page_size
    add_page(np.arange(len(ids)), 0, root_entry_capacity)
    return pages


class BestFirstSearch:
    """A best-first search of one tree that processes a batch of queries on each page visit.

    Vectors with the query's own id are excluded. `n_computed` counts the inner products evaluated.
    """

    def __init__(
        self, pages: list[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self._pages = pages
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        root = pages[-1]
        self._floats = queries.astype(float)
        squared_norm = (
            np.square(root.vectors[0], dtype=float).sum() + root.lifts[0] ** 2
        )
        self._squares = np.square(self._floats).sum(axis=1) + squared_norm
        self._floats_are_exact = self._squares.max(initial=0) < 2.0**53
        # Search radius per query: the maximum distance at which a vector can still be in the top k.
        self._reach = np.full(len(queries), np.inf)
        self._found = [np.empty((3, 0), np.int64)]
        self._n_unmerged = 0
        self.n_computed = 0

    def run(self) -> np.ndarray:
        """Return the top k matches per query as three rows: query index, vector id and inner product."""
        all_queries = np.arange(len(self._queries))
        heap = [
            (0.0, len(self._pages) - 1, all_queries, np.zeros(len(all_queries)), None)
        ]
        while heap:
            _, page_index, active_queries, lower_bounds, parent_distances = (
                heapq.heappop(heap)
            )
            page = self._pages[page_index]
            active_queries, entries = self._worth_computing(
                page, active_queries, lower_bounds, parent_distances
            )
            products = self._floats[active_queries] @ page.vectors[entries].T.astype(
                float
            )
            self.n_computed += products.size
            if page.is_leaf:
                self._collect(page, active_queries, entries, products)
                continue
            distances = np.sqrt(
                np.maximum(self._squares[active_queries, None] - 2 * products, 0)
            )
            for entry, entry_distances in zip(entries, distances.T):
                lower_bounds = entry_distances - page.radii[entry]
                if (in_range := lower_bounds <= self._reach[active_queries]).any():
                    child = (
                        int(page.targets[entry]),
                        active_queries[in_range],
                        lower_bounds[in_range],
                        entry_distances[in_range],
                    )
                    heapq.heappush(heap, (lower_bounds[in_range].min(), *child))
        self._merge()
        return self._found[0]

    def _worth_computing(
        self,
        page: Page,
        active_queries: np.ndarray,
        lower_bounds: np.ndarray,
        parent_distances: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and entries left after triangle-inequality pruning on the stored distances."""
        if parent_distances is None:
            return active_queries, np.arange(len(page.targets))
        in_range = lower_bounds <= self._reach[active_queries]
        active_queries = active_queries[in_range]
        parent_distances = parent_distances[in_range]
        entry_lower_bounds = (
            np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = entry_lower_bounds <= self._reach[active_queries, None]
        return active_queries[is_candidate.any(axis=1)], np.flatnonzero(
            is_candidate.any(axis=0)
        )

    def _collect(
        self,
        page: Page,
        active_queries: np.ndarray,
        entries: np.ndarray,
        products: np.ndarray,
    ) -> None:
        min_scores = (
            self._squares[active_queries] - self._reach[active_queries] ** 2
        ) / 2
        rows, columns = np.nonzero(products >= min_scores[:, None])
        queries = active_queries[rows]
        entries = entries[columns]
        scores = products[rows, columns]
        if not self._floats_are_exact:
            exact_scores = (
                self._queries[queries].astype(object)
                * page.vectors[entries].astype(object)
            ).sum(axis=1)
            scores = np.clip(exact_scores, -_INT64_INFO.max, _INT64_INFO.max)
        candidates = np.stack([queries, page.targets[entries], scores.astype(np.int64)])
        self._found.append(candidates[:, candidates[1] != self._query_ids[queries]])
        self._n_unmerged += len(queries)
        if self._n_unmerged >= self._k * len(self._queries):
            self._merge()

    def _merge(self) -> None:
        """Keep each query's top k candidates and shrink its search radius to the k-th one's distance."""
        candidates = np.concatenate(self._found, axis=1)
        candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        ranks = np.arange(candidates.shape[1]) - np.searchsorted(
            candidates[0], candidates[0]
        )
        self._found, self._n_unmerged = [candidates[:, ranks < self._k]], 0
        queries, _, scores = candidates[
            :, (ranks == self._k - 1) & (candidates[2] > -_INT64_INFO.max)
        ]
        squares = self._squares[queries]
        self._reach[queries] = np.sqrt(
            np.maximum(squares - 2.0 * scores, 0)
        ) + _ROUNDING_TOLERANCE * np.sqrt(squares)
