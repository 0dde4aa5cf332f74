"""Fast path for ``neighbours`` tasks: look up donors in the grid cells adjacent to a point.

With integer features, a donor at a squared distance of 0 to 3 differs by one in that many features.
The cells at each such distance form a *shell*. Shells are read from a lookup table, nearest first,
until k donors are found. On dense data this resolves nearly every point without computing distances.
"""

import math
from itertools import combinations, product

import numpy as np

# From squared distance 4 on, a single feature may differ by two.
NUM_SHELLS = 4
# Above these limits, computing distances is cheaper than using the lookup table.
MAX_CELLS = 1 << 24
MAX_FEATURES = 10
_POINTS_PER_BATCH = 4096


def find_adjacent_donors(
    points: np.ndarray, donors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of points with k donors in the shells, donor indices and squared distances.

    Each array row is one point or donor. Ties are broken by the lowest donor index.
    """
    num_found = np.zeros(len(points), int)
    indices = np.zeros((len(points), k), int)
    distances = np.zeros((len(points), k))
    if not len(points) or len(donors) < k or points.shape[1] > MAX_FEATURES:
        return num_found >= k, indices, distances
    columns = [
        _compress_coordinates(np.concatenate(pair)) for pair in zip(points.T, donors.T)
    ]
    # Pad each dimension by one so that an out-of-range offset cannot wrap into another cell.
    widths = [int(column.max()) + 2 for column in columns]
    if math.prod(widths) > MAX_CELLS:
        return num_found >= k, indices, distances

    strides = [math.prod(widths[dim + 1 :]) for dim in range(len(widths))]
    cell_ids = sum((column + 1) * stride for column, stride in zip(columns, strides))
    point_cells = cell_ids[: len(points)]
    donor_cells = cell_ids[len(points) :]
    sorted_cells, donor_order = _sort_pairs(donor_cells, np.arange(len(donors)))
    starts = np.flatnonzero(np.diff(sorted_cells, prepend=-1))
    sizes = np.minimum(np.diff(starts, append=len(sorted_cells)), k)
    lookup = np.zeros(
        math.prod(widths) + 2 * sum(strides), np.min_scalar_type(len(starts))
    )
    lookup[sorted_cells[starts]] = np.arange(1, len(starts) + 1)

    for distance_sq in range(min(NUM_SHELLS, len(strides) + 1)):
        stride_combos = combinations(
            [(-stride, stride) for stride in strides], distance_sq
        )
        offsets = np.array(
            [sum(deltas) for combo in stride_combos for deltas in product(*combo)]
        )
        pending = np.flatnonzero(num_found < k)
        for batch_start in range(0, len(pending), _POINTS_PER_BATCH):
            batch = pending[batch_start : batch_start + _POINTS_PER_BATCH]
            adjacent = lookup.take((point_cells[batch, None] + offsets).ravel())
            hits = np.flatnonzero(adjacent != 0)
            cell_idx = adjacent[hits].astype(int) - 1
            counts = sizes[cell_idx]
            donor_idx = donor_order[
                starts[cell_idx].repeat(counts) + _concat_ranges(counts)
            ]
            point_idx, donor_idx = _sort_pairs(
                (hits // len(offsets)).repeat(counts), donor_idx
            )
            num_new = np.bincount(point_idx, minlength=len(batch))
            ranks = num_found[batch].repeat(num_new) + _concat_ranges(num_new)
            top_k = np.flatnonzero(ranks < k)
            output_idx = batch[point_idx[top_k]], ranks[top_k]
            indices[output_idx], distances[output_idx] = donor_idx[top_k], distance_sq
            num_found[batch] += num_new
    return num_found >= k, indices, distances


def _compress_coordinates(column: np.ndarray) -> np.ndarray:
    """Map values to small integers from 0, capping gaps at 2 to preserve equality and adjacency."""
    values = np.unique(column)
    gaps = np.minimum(np.diff(values, prepend=values[0]), 2).astype(int)
    return gaps.cumsum()[values.searchsorted(column)]


def _sort_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(first << 32 | second)
    return packed >> 32, packed & 0xFFFFFFFF


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each n in ``counts``."""
    return np.arange(counts.sum()) - (counts.cumsum() - counts).repeat(counts)
