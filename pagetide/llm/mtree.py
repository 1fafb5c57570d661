"""M-tree index over one block of vectors, with best-first maximum inner product search.

Based on Ciaccia, Patella and Zezula, "M-tree: An Efficient Access Method for Similarity Search in
Metric Spaces" (VLDB 1997). Each page entry holds a vector and its distance to the page's routing
vector. Non-leaf entries also hold a child page and its covering radius.

The inner product is not a metric, so each vector is augmented with an extra coordinate that places
it on a sphere whose radius is the block's maximum norm. Its distance to a query then decreases
monotonically as the inner product increases. Distances are used only for pruning, with a tolerance
for rounding error; the scores are exact integers.
"""

import heapq
from typing import NamedTuple

import numpy as np

# Tolerance for pruning pages and entries, as a fraction of the maximum possible distance.
_MARGIN = 1e-6
_NO_SCORE = -np.iinfo(np.int64).max


class Page(NamedTuple):
    """The entries of one tree node. Leaf pages have `vec_ids`; internal pages have `children`."""

    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    vec_ids: np.ndarray
    children: np.ndarray


class SearchResults(NamedTuple):
    """The top-k matches per query as flat arrays, and the number of inner products computed."""

    queries: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray
    computed: int


def build_tree(
    vec_ids: np.ndarray, vectors: np.ndarray, page_size: int
) -> tuple[list[Page], int]:
    """Bulk-load a tree and return its pages (root last) and the maximum squared norm."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages, empty = [], np.zeros(0, np.int64)

    def compute_distances(members: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(points[members] - points[centre], axis=1)

    def build_subtree(members: np.ndarray, parent: int) -> int:
        if len(members) <= page_size:
            entries = members
            radii = np.zeros(len(members))
            ids = vec_ids[members]
            children = empty
        else:
            clusters = _cluster_points(points, members, page_size)
            entries = np.array([cluster[0] for cluster in clusters])
            ids = empty
            radii = np.array(
                [compute_distances(cluster, cluster[0]).max() for cluster in clusters]
            )
            children = np.array(
                [build_subtree(cluster, cluster[0]) for cluster in clusters]
            )
        pages.append(
            Page(
                vectors[entries],
                compute_distances(entries, parent),
                radii,
                ids,
                children,
            )
        )
        return len(pages) - 1

    build_subtree(np.arange(len(vectors)), 0)
    return pages, int(squared_norms.max())


def search(
    pages: list[Page],
    max_squared_norm: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> SearchResults:
    """Return each query's top-k matches, excluding its own id and breaking ties by smallest id.

    Queries traverse the tree as a batch. The page nearest to any query is visited next, but only
    for the queries whose results it could still improve.
    """
    squared_norm_sums = np.einsum("ij,ij->i", queries, queries) + float(
        max_squared_norm
    )
    tolerances = _MARGIN * np.sqrt(2 * squared_norm_sums)
    scores = np.full((len(queries), k), _NO_SCORE)
    vec_ids = np.zeros((len(queries), k), np.int64)

    def score_to_distance(rows: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squared_norm_sums[rows, None] - 2.0 * score, 0))

    # The root has no routing vector, so use NaN distances, which never trigger pruning.
    root_dists = np.full(len(queries), np.nan)
    heap = [(0.0, len(pages) - 1, np.arange(len(queries)), root_dists, np.inf)]
    n_computed = 0
    while heap:
        _, page_index, rows, parent_dists, radius = heapq.heappop(heap)
        page = pages[page_index]
        search_radii = (
            score_to_distance(rows, scores[rows, -1:]) + tolerances[rows, None]
        )
        lower_bounds = (
            np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = ~(
            (lower_bounds > search_radii)
            | (parent_dists[:, None] - radius > search_radii)
        )
        is_active = is_candidate.any(axis=1)
        entries = np.flatnonzero(is_candidate.any(axis=0))
        rows, search_radii = rows[is_active], search_radii[is_active]
        page_scores = queries[rows] @ page.vectors[entries].T
        n_computed += page_scores.size
        if len(page.children):
            for entry, entry_dists in zip(
                entries, score_to_distance(rows, page_scores).T, strict=True
            ):
                in_range = entry_dists - page.radii[entry] <= search_radii[:, 0]
                if in_range.any():
                    child = (
                        page.children[entry],
                        rows[in_range],
                        entry_dists[in_range],
                        page.radii[entry],
                    )
                    heapq.heappush(
                        heap, (entry_dists[in_range].min() - page.radii[entry], *child)
                    )
        else:
            page_scores[query_ids[rows, None] == page.vec_ids[entries]] = _NO_SCORE
            _update_top_k(scores, vec_ids, rows, page_scores, page.vec_ids[entries])
    query_indices, ranks = np.nonzero(scores > _NO_SCORE)
    return SearchResults(
        query_indices,
        vec_ids[query_indices, ranks],
        scores[query_indices, ranks],
        n_computed,
    )


def _cluster_points(
    points: np.ndarray, members: np.ndarray, page_size: int
) -> list[np.ndarray]:
    """Cluster members by nearest random seed, listing each cluster's most central member first."""
    n_clusters = min(page_size, -(-2 * len(members) // page_size))
    seeds = np.random.default_rng(0).choice(members, n_clusters, replace=False)
    # On a sphere, the nearest seed is the one with the highest inner product.
    assignments = np.argmax(points[members] @ points[seeds].T, axis=1)
    sorted_members = members[np.argsort(assignments, kind="stable")]
    sizes = np.bincount(assignments)
    if 4 * sizes.max() > 3 * len(members):
        # Seeds cannot separate duplicate vectors, so fall back to an even split.
        clusters = np.array_split(sorted_members, n_clusters)
    else:
        clusters = np.split(sorted_members, np.cumsum(sizes[sizes > 0])[:-1])
    return [
        np.roll(cluster, -np.argmax(points[cluster] @ points[cluster].sum(axis=0)))
        for cluster in clusters
    ]


def _update_top_k(
    scores: np.ndarray,
    vec_ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    can_improve = (new_scores >= scores[rows, -1:]).any(axis=1)
    rows = rows[can_improve]
    new_scores = new_scores[can_improve]
    all_scores = np.hstack([scores[rows], new_scores])
    all_ids = np.hstack([vec_ids[rows], np.broadcast_to(new_ids, new_scores.shape)])
    top_k_indices = np.lexsort([all_ids, -all_scores])[:, : scores.shape[1]]
    scores[rows] = np.take_along_axis(all_scores, top_k_indices, axis=1)
    vec_ids[rows] = np.take_along_axis(all_ids, top_k_indices, axis=1)
