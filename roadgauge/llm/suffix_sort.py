"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 40, 2004).

Multikey quicksort orders the suffixes by their leading bytes. That leaves groups with a long common
prefix, where it would rescan the same bytes repeatedly. A blind trie sorts each of those groups
with one full comparison per suffix.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from roadgauge.llm.arrays import concat_ranges

SHALLOW_BYTES = 96


def deep_shallow_sort(suffixes: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each entry's longest common prefix (LCP) with its predecessor."""
    prefixes = np.array(suffixes, f"S{SHALLOW_BYTES}")
    keys = (
        prefixes.view(">u8")
        .astype(np.uint64)
        .reshape(len(suffixes), SHALLOW_BYTES // 8)
    )
    order = _multikey_quicksort(keys)

    boundaries = np.flatnonzero(prefixes[order[1:]] != prefixes[order[:-1]]) + 1
    order = order.tolist()
    for start, stop in pairwise([0, *boundaries.tolist(), len(order)]):
        if stop - start > 1:
            order[start:stop] = _blind_trie_sort(suffixes, order[start:stop])

    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = [
        _common_prefix_length(suffixes[left], suffixes[right])
        for left, right in pairwise(order)
    ]
    return np.array(order, np.int64), lcp


def _multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the row sort order. Each pass three-way partitions all unsorted segments at once."""
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        segment_ids = np.repeat(np.arange(len(starts)), sizes)
        pivots = keys[order[starts + rng.integers(sizes)], depths][segment_ids]
        values = keys[order[positions], depths[segment_ids]]
        partition_ids = 3 * segment_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        # Only rows equal to the pivot advance to the next key.
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def _blind_trie_sort(suffixes: Sequence[bytes], indices: list[int]) -> list[int]:
    """Sort suffix ``indices`` using a trie that stores only the bytes at branching positions.

    An internal node is a ``(depth, children by byte)`` tuple. A leaf lists the indices of equal
    suffixes.
    """
    trie = {b"": indices[:1]}
    for index in indices[1:]:
        suffix, node = suffixes[index], trie[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        nearest = suffixes[node[0]]
        if nearest == suffix:
            node.append(index)
            continue

        branch_depth = _common_prefix_length(suffix, nearest)
        siblings, edge = trie, b""
        while isinstance(node := siblings[edge], tuple) and node[0] < branch_depth:
            siblings, edge = node[1], suffix[node[0] : node[0] + 1]
        if not isinstance(node, tuple) or node[0] > branch_depth:
            node = siblings[edge] = (
                branch_depth,
                {nearest[branch_depth : branch_depth + 1]: node},
            )
        node[1][suffix[branch_depth : branch_depth + 1]] = [index]

    sorted_indices, stack = [], [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][edge] for edge in sorted(node[1], reverse=True)]
        else:
            sorted_indices += node
    return sorted_indices


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8
