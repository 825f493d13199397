"""Exact nearest-neighbour search with LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the difference between a point's and an entry's distances to any pivot is a lower bound on
the distance between them. Entries are evaluated in ascending order of that bound until it exceeds the best distance
found so far.
"""

from itertools import accumulate, chain, pairwise, repeat
from typing import NamedTuple

import numpy as np

# Number of entries evaluated between pruning checks. The first few resolve most points that benefit from pivots.
_FIRST_STEPS, _LATER_STEPS = (8, 8, 8, 8), 32
# Points per batch, chosen so that their lower bounds fit in the CPU cache.
_POINTS_PER_STEP = 512


class NearestNeighbors(NamedTuple):
    """Per-point search results: the nearest entry's index, its squared distance, and the number of entries evaluated."""

    entries: np.ndarray
    errors: np.ndarray
    evaluations: np.ndarray


def choose_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Greedily select up to `n_pivots` points, each maximising the total distance to those already selected."""
    pairwise_distances = pivot_distances(points, points).astype(np.int64)
    selected = [0]
    while len(selected) < min(n_pivots, len(points)):
        distance_sums = pairwise_distances[selected].sum(axis=0)
        distance_sums[selected] = -1
        selected.append(int(distance_sums.argmax()))
    return points[selected]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the exact floor of the Euclidean distance from each integer point to each pivot."""
    squared_distances = (
        _squared_norms(points)[:, None] + _squared_norms(pivots) - 2 * points @ pivots.T
    )
    roots = np.sqrt(squared_distances).astype(np.int64)
    return (roots - (roots * roots > squared_distances)).astype(np.int32)


def find_nearest_entries(
    points: np.ndarray,
    point_pivot_dists: np.ndarray,
    entries: np.ndarray,
    pivots: np.ndarray,
) -> NearestNeighbors:
    """Find the nearest entry to each integer point, given the points' `pivot_distances`. Ties go to the lower index."""
    pivot_entry_dists = pivot_distances(entries, pivots).T
    # The narrowest dtypes that cannot overflow are several times faster and still exact.
    bound_dtype = _smallest_int_dtype(
        max(point_pivot_dists.max(), pivot_entry_dists.max())
    )
    error_dtype = _smallest_int_dtype(
        4 * int(max(_squared_norms(points).max(), _squared_norms(entries).max())) + 1
    )
    point_pivot_dists, pivot_entry_dists = (
        np.ascontiguousarray(distances, bound_dtype)
        for distances in (point_pivot_dists, pivot_entry_dists)
    )
    points, entries = points.astype(error_dtype), entries.astype(error_dtype)

    batches = [
        slice(start, start + _POINTS_PER_STEP)
        for start in range(0, len(points), _POINTS_PER_STEP)
    ]
    results = [
        _pruned_search(
            points[batch],
            entries,
            *_sort_by_bound(_lower_bounds(point_pivot_dists[batch], pivot_entry_dists))
        )
        for batch in batches
    ]
    return NearestNeighbors(
        *(np.concatenate(column, dtype=np.int64) for column in zip(*results))
    )


def _lower_bounds(
    point_pivot_dists: np.ndarray, pivot_entry_dists: np.ndarray
) -> np.ndarray:
    max_diffs = np.ones(
        (len(point_pivot_dists), pivot_entry_dists.shape[1]), point_pivot_dists.dtype
    )
    diffs = np.empty_like(max_diffs)
    for point_dists, entry_dists in zip(point_pivot_dists.T, pivot_entry_dists):
        np.subtract(point_dists[:, None], entry_dists, out=diffs)
        np.maximum(max_diffs, np.abs(diffs, out=diffs), out=max_diffs)
    # Flooring two distances increases their difference by less than 1.
    return max_diffs - 1


def _sort_by_bound(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's entry indices in ascending order of lower bound, along with the sorted bounds.

    Packing the bound and index into a single sort key is faster than `argsort`.
    """
    index_bits = (bounds.shape[1] - 1).bit_length()
    key_dtype = np.promote_types(
        _smallest_int_dtype(int(bounds.max()) + 1 << index_bits), np.int32
    )
    keys = bounds.astype(key_dtype) << index_bits | np.arange(
        bounds.shape[1], dtype=key_dtype
    )
    keys.sort(axis=1)
    return keys & (1 << index_bits) - 1, keys >> index_bits


def _pruned_search(
    points: np.ndarray, entries: np.ndarray, order: np.ndarray, bounds: np.ndarray
) -> NearestNeighbors:
    point_sq_norms = _squared_norms(points)
    entry_sq_norms = _squared_norms(entries)
    initial_errors = np.full(len(points), np.iinfo(points.dtype).max, points.dtype)
    best = NearestNeighbors(
        np.zeros(len(points), order.dtype),
        initial_errors,
        np.zeros(len(points), np.int64),
    )
    active_rows = np.arange(len(points))
    for start, end in pairwise(
        accumulate(chain(_FIRST_STEPS, repeat(_LATER_STEPS)), initial=0)
    ):
        if start >= len(entries):
            break
        # Don't prune on equality: an entry whose bound equals the best distance can still win the index tie-break.
        active_rows = active_rows[
            bounds[active_rows, start].astype(np.int64) ** 2 <= best.errors[active_rows]
        ]
        if not len(active_rows):
            break
        candidates = np.ascontiguousarray(order[active_rows, start:end].T)
        dot_products = np.einsum(
            "kij,ij->ki", entries.take(candidates, axis=0), points[active_rows]
        )
        errors = (
            point_sq_norms[active_rows]
            + entry_sq_norms.take(candidates)
            - 2 * dot_products
        )
        errors = np.vstack([errors, best.errors[active_rows]])
        entry_indices = np.vstack([candidates, best.entries[active_rows]])
        best.errors[active_rows] = min_errors = errors.min(axis=0)
        best.entries[active_rows] = np.where(
            errors == min_errors, entry_indices, len(entries)
        ).min(axis=0)
        best.evaluations[active_rows] += len(candidates)
    return best


def _smallest_int_dtype(max_value: int) -> type[np.signedinteger]:
    return next(
        dtype
        for dtype in (np.int16, np.int32, np.int64)
        if max_value <= np.iinfo(dtype).max
    )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
