"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search on integer vectors.

Indexed vectors are augmented with one coordinate that equalises their norms; for queries it is 0.
Euclidean distance then strictly decreases as the inner product increases, so metric bounds can
prune the search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NO_SCORE = np.iinfo(np.int64).min + 1
# Pruning margin, relative to the vector norms, that allows for rounding error in distances.
_TOLERANCE = 1e-6

# Leaf entries have child -1 and radius 0. Unused page entries have row -1.
_ENTRY_DTYPE = np.dtype(
    [("row", "i8"), ("child", "i8"), ("radius", "f8"), ("to_parent", "f8")]
)
_EMPTY_ENTRY = (-1, -1, 0.0, 0.0)


@dataclass(frozen=True)
class Matches:
    """Top-k rows (padded with -1) and scores per query, and the count of inner products computed."""

    rows: np.ndarray
    scores: np.ndarray
    products_computed: int


class MTree:
    """A bulk-loaded vector index with fixed-size pages. Page 0 is the root."""

    def __init__(self, vectors: np.ndarray, page_size: int = 32):
        self.vectors = vectors
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        self._square_norm = float(sq_norms.max())
        self._points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        pages: list[np.ndarray] = []
        self._root_row = self._most_central(np.arange(len(vectors)))
        self._load(np.arange(len(vectors)), self._root_row, page_size, pages)
        self.pages = np.array(pages)

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - point, axis=-1)

    def _most_central(self, rows: np.ndarray) -> int:
        return rows[self._distances(rows, self._points[rows].mean(axis=0)).argmin()]

    def _load(self, rows: np.ndarray, parent: int, page_size: int, pages: list) -> int:
        """Append the subtree under routing object `parent` to `pages`; return its root page id."""
        page_id = len(pages)
        page = np.array([_EMPTY_ENTRY] * page_size, _ENTRY_DTYPE)
        pages.append(page)
        if len(rows) <= page_size:
            page["row"][: len(rows)] = rows
        else:
            subtree_capacity = page_size
            while subtree_capacity * page_size < len(rows):
                subtree_capacity *= page_size
            for slot, group in enumerate(
                self._split(rows, -(-len(rows) // subtree_capacity))
            ):
                pivot = self._most_central(group)
                radius = self._distances(group, self._points[pivot]).max()
                page[slot] = (
                    pivot,
                    self._load(group, pivot, page_size, pages),
                    radius,
                    0.0,
                )
        page["to_parent"] = self._distances(page["row"], self._points[parent])
        return page_id

    def _split(self, rows: np.ndarray, num_groups: int) -> list[np.ndarray]:
        """Partition rows into balanced groups along the axis between two distant points.

        Duplicate vectors are also split evenly.
        """
        if num_groups == 1:
            return [rows]
        point_a = self._points[
            rows[self._distances(rows, self._points[rows[0]]).argmax()]
        ]
        point_b = self._points[rows[self._distances(rows, point_a).argmax()]]
        sorted_rows = rows[
            np.argsort(self._points[rows] @ (point_b - point_a), kind="stable")
        ]
        left, right = np.split(
            sorted_rows, [len(rows) * (num_groups // 2) // num_groups]
        )
        return self._split(left, num_groups // 2) + self._split(
            right, num_groups - num_groups // 2
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_ranges: np.ndarray
    ) -> Matches:
        """Return each query's top-k rows by inner product, breaking ties by lowest row index.

        Each query has its own priority queue of pages. Every iteration visits one page for each
        active query.

        Args:
            excluded_ranges: Per query, the ``[start, end)`` range of rows to exclude from results.
        """
        sq_norm_sums = np.einsum("ij,ij->i", queries, queries) + self._square_norm
        tolerance = _TOLERANCE * np.sqrt(sq_norm_sums)
        dtype = _select_exact_dtype(sq_norm_sums.max(initial=0))
        query_vectors = queries.astype(dtype)
        page_vectors = self.vectors.astype(dtype)[self.pages["row"]]
        fields = [np.ascontiguousarray(self.pages[name]) for name in _ENTRY_DTYPE.names]

        def scores_to_distances(
            query_idx: np.ndarray | slice, scores: np.ndarray
        ) -> np.ndarray:
            return np.sqrt(np.maximum(sq_norm_sums[query_idx] - 2.0 * scores, 0))

        queue, pivot_distances = np.full((2, len(queries), len(self.pages)), np.inf)
        queue[:, 0] = 0
        pivot_distances[:, 0] = scores_to_distances(
            slice(None), queries @ self.vectors[self._root_row]
        )
        rows = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), _NO_SCORE)
        active = np.arange(len(queries))
        products_computed = len(queries)
        while True:
            page_ids = queue[active].argmin(axis=1)
            search_radii = (
                scores_to_distances(active, scores[active, -1]) + tolerance[active]
            )
            in_range = queue[active, page_ids] <= search_radii
            active, page_ids, search_radii = (
                active[in_range],
                page_ids[in_range],
                search_radii[in_range],
            )
            if not len(active):
                return Matches(rows, scores, products_computed)
            queue[active, page_ids] = np.inf

            # Prune by the triangle inequality on stored distances to avoid computing products.
            candidate_rows, children, radii, parent_distances = (
                field[page_ids] for field in fields
            )
            lower_bounds = (
                np.abs(pivot_distances[active, page_ids, None] - parent_distances)
                - radii
            )
            is_candidate = (candidate_rows >= 0) & (
                lower_bounds <= search_radii[:, None]
            )
            is_unpruned_page = (is_candidate | (candidate_rows < 0)).all(axis=1)
            products = _compute_inner_products(
                query_vectors[active],
                page_vectors,
                page_ids,
                is_candidate,
                is_unpruned_page,
            )
            products_computed += np.count_nonzero(is_candidate)

            routing_idx = np.nonzero(is_candidate & (children >= 0))
            child_idx = active[routing_idx[0]], children[routing_idx]
            pivot_distances[child_idx] = scores_to_distances(
                child_idx[0], products[routing_idx]
            )
            queue[child_idx] = pivot_distances[child_idx] - radii[routing_idx]

            # A row with a higher index than the k-th match needs a strictly higher score.
            min_scores = scores[active, -1:] + (candidate_rows > rows[active, -1:])
            match_idx = np.nonzero(
                is_candidate & (children < 0) & (products >= min_scores)
            )
            query_idx, candidate_rows, products = (
                active[match_idx[0]],
                candidate_rows[match_idx],
                products[match_idx],
            )
            is_allowed = (candidate_rows < excluded_ranges[query_idx, 0]) | (
                candidate_rows >= excluded_ranges[query_idx, 1]
            )
            _merge_top_k(
                rows,
                scores,
                query_idx[is_allowed],
                candidate_rows[is_allowed],
                products[is_allowed],
            )


def _select_exact_dtype(sq_norm_sum: float) -> type:
    """Return the fastest dtype that computes the inner product of two vectors exactly.

    No partial sum of the inner product exceeds half of `sq_norm_sum`, the sum of their squared
    norms.
    """
    exact_dtypes = (
        dtype
        for dtype in (np.float32, np.float64)
        if sq_norm_sum <= 2 << np.finfo(dtype).nmant
    )
    return next(exact_dtypes, np.int64)


def _compute_inner_products(
    queries: np.ndarray,
    page_vectors: np.ndarray,
    page_ids: np.ndarray,
    is_candidate: np.ndarray,
    is_unpruned_page: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the candidate entries of its page.

    Pages with no pruned entries use a single matrix multiplication.
    """
    products = np.zeros(is_candidate.shape, np.int64)
    products[is_unpruned_page] = (
        page_vectors[page_ids[is_unpruned_page]] @ queries[is_unpruned_page, :, None]
    )[..., 0]
    query_idx, slots = np.nonzero(is_candidate & ~is_unpruned_page[:, None])
    products[query_idx, slots] = np.einsum(
        "ij,ij->i", queries[query_idx], page_vectors[page_ids[query_idx], slots]
    )
    return products


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    query_idx: np.ndarray,
    candidate_rows: np.ndarray,
    products: np.ndarray,
) -> None:
    """Merge new candidates into each query's top-k `rows` and `scores`, in place."""
    updated_queries = np.unique(query_idx)
    k = rows.shape[1]
    all_query_idx = np.append(np.repeat(updated_queries, k), query_idx)
    candidate_rows = np.append(rows[updated_queries], candidate_rows)
    products = np.append(scores[updated_queries], products)
    order = np.lexsort((candidate_rows, -products, all_query_idx))
    top_k_idx = order[
        np.searchsorted(all_query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
    rows[updated_queries], scores[updated_queries] = (
        candidate_rows[top_k_idx],
        products[top_k_idx],
    )
