"""M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so stored vectors are augmented with a coordinate that gives them all the same norm.
With that coordinate set to 0 for queries, maximising the inner product is equivalent to minimising the Euclidean
distance (Bachrach et al., 2014). Distances are only used for pruning, with a tolerance for rounding error. Results are
ranked by exact inner product.
"""

import heapq
from typing import NamedTuple

import numpy as np

from reelwise.functions import arrays

_ROUNDING_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)


class Page(NamedTuple):
    """A tree node. Leaves hold stored vectors, and internal nodes hold the routing vectors of their subtrees."""

    is_leaf: bool
    targets: np.ndarray  # vector ids in a leaf, child page indices otherwise
    vectors: np.ndarray
    radii: np.ndarray  # covering radius of each subtree around its routing vector
    parent_distances: (
        np.ndarray
    )  # distance from each entry to this page's routing vector


class Tree(NamedTuple):
    """The tree's pages, with the root last, and the common squared norm of the augmented vectors."""

    pages: list[Page]
    squared_length: float


class Hits(NamedTuple):
    """Search results: each hit's query index in the block, vector id and score, plus the count of products computed."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_computed: int


def build(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> Tree:
    """Bulk-load a balanced tree whose pages have at most ``page_size`` entries."""
    squared_norms = _squared_lengths(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []

    def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(_squared_lengths(points[rows] - point))

    def partition_rows(rows: np.ndarray, max_size: int) -> list[np.ndarray]:
        """Recursively bisect the rows between two distant pivots until no partition exceeds ``max_size``."""
        if len(rows) <= max_size:
            return [rows]
        pivot_dists = distances(
            rows, points[rows[distances(rows, points[rows[0]]).argmax()]]
        )
        rows = rows[
            np.argsort(
                pivot_dists - distances(rows, points[rows[pivot_dists.argmax()]]),
                kind="stable",
            )
        ]
        n_parts = -(-len(rows) // max_size)
        split_idx = len(rows) * (n_parts // 2) // n_parts
        return partition_rows(rows[:split_idx], max_size) + partition_rows(
            rows[split_idx:], max_size
        )

    def add_page(rows: np.ndarray, parent: int, height: int) -> int:
        targets, entries, radii = ids[rows], rows, np.zeros(len(rows))
        if height:
            parts = partition_rows(rows, page_size**height)
            entries = np.array(
                [
                    part[distances(part, points[part].mean(axis=0)).argmin()]
                    for part in parts
                ]
            )
            radii = np.array(
                [
                    distances(part, points[entry]).max()
                    for part, entry in zip(parts, entries)
                ]
            )
            targets = np.array(
                [
                    add_page(part, entry, height - 1)
                    for part, entry in zip(parts, entries)
                ]
            )
        pages.append(
            Page(
                not height,
                targets,
                vectors[entries],
                radii,
                distances(entries, points[parent]),
            )
        )
        return len(pages) - 1

    add_page(
        np.arange(len(ids)),
        0,
        next(height for height in range(64) if page_size ** (height + 1) >= len(ids)),
    )
    return Tree(pages, float(squared_norms.max()))


def search(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Hits:
    """Return each query's top k vectors by inner product, excluding its own id. Ties go to the smaller id.

    Queries are batched in a single best-first traversal. Each query skips pages that cannot contain a better hit.
    """
    squared_norms = _squared_lengths(queries)
    fits_float64 = squared_norms.max() * tree.squared_length < 2.0**104
    top_k = _TopKHits(query_ids, squared_norms + tree.squared_length, k)
    n_computed = 0

    # Items are (lower bound, page index, queries, distances to routing vector, radius). The root lacks the last two.
    heap = [(0.0, len(tree.pages) - 1, np.arange(len(queries)), None, None)]
    while heap:
        _, page_idx, active, parent_dists, radius = heapq.heappop(heap)
        page = tree.pages[page_idx]
        entries = np.arange(len(page.targets))
        if parent_dists is not None:
            is_in_range = parent_dists - radius <= top_k.reach[active]
            active = active[is_in_range]
            parent_dists = parent_dists[is_in_range]
            # Use the stored distances and the triangle inequality to prune entries before computing inner products.
            is_candidate = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
                <= top_k.reach[active, None]
            )
            active = active[is_candidate.any(axis=1)]
            entries = entries[is_candidate.any(axis=0)]
        if not len(active):
            continue
        scores = _inner_products(queries[active], page.vectors[entries], fits_float64)
        n_computed += scores.size
        if page.is_leaf:
            top_k.offer(active, page.targets[entries], scores)
            continue
        for entry, entry_dists in zip(entries, top_k.distances(active, scores).T):
            lower_bounds = entry_dists - page.radii[entry]
            if (is_in_range := lower_bounds <= top_k.reach[active]).any():
                child = (
                    page.targets[entry],
                    active[is_in_range],
                    entry_dists[is_in_range],
                    page.radii[entry],
                )
                heapq.heappush(heap, (lower_bounds[is_in_range].min(), *child))
    return Hits(
        np.nonzero(top_k.is_filled)[0],
        top_k.ids[top_k.is_filled],
        top_k.scores[top_k.is_filled],
        n_computed,
    )


class _TopKHits:
    """Tracks each query's top k hits and its search radius (``reach``), within which any better hit must lie."""

    def __init__(self, query_ids: np.ndarray, squared_norm_sums: np.ndarray, k: int):
        self._query_ids = query_ids
        self._sums = squared_norm_sums
        self._k = k
        self.scores, self.ids = np.full((2, len(query_ids), k), _INT64_INFO.min)
        self.is_filled = np.zeros((len(query_ids), k), bool)
        self.reach = np.full(len(query_ids), np.inf)

    def distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert inner products to Euclidean distances. ``scores`` has one row per index in ``queries``."""
        return np.sqrt((self._sums[queries, None] - 2.0 * scores).clip(0))

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k. ``scores`` has one row per query and one column per vector id."""
        rows, columns = np.nonzero(
            (scores >= self.scores[queries, -1:])
            & (ids != self._query_ids[queries, None])
        )
        updated = queries[np.unique(rows)]
        existing_rows, existing_ranks = np.nonzero(self.is_filled[updated])
        existing = updated[existing_rows], existing_ranks
        hit_queries = np.r_[updated[existing_rows], queries[rows]]
        ids = np.r_[self.ids[existing], ids[columns]]
        scores = np.r_[self.scores[existing], scores[rows, columns]]

        order = np.lexsort((ids, ~scores, hit_queries))
        ranks = arrays.positions_in_runs(hit_queries[order])
        selected = order[ranks < self._k]
        slots = hit_queries[selected], ranks[ranks < self._k]
        self.scores[slots], self.ids[slots], self.is_filled[slots] = (
            scores[selected],
            ids[selected],
            True,
        )

        # A score clamped to the int64 minimum has no defined distance, so it cannot tighten the search radius.
        full = updated[self.scores[updated, -1] > _INT64_INFO.min]
        self.reach[full] = self.distances(full, self.scores[full, -1:])[
            :, 0
        ] + _ROUNDING_TOLERANCE * np.sqrt(self._sums[full])


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, fits_float64: bool
) -> np.ndarray:
    """Compute exact inner products, clamped to the int64 range. The float64 path is exact below 2 ** 53."""
    if fits_float64:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )
