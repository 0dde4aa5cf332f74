"""Tests that batched tree traversal over sorted runs matches row-by-row traversal."""

import numpy as np
import pytest

from roadgauge.models.trees import SortedRuns, Trees


def generate_random_trees(rng: np.random.Generator, cardinalities: list[int]) -> Trees:
    def build_subtree(depth: int) -> list[tuple]:
        if depth == 0 or rng.random() < 0.1:
            return [(-1, rng.random(), 0)]
        feature = rng.integers(len(cardinalities))
        left = build_subtree(depth - 1)
        threshold = rng.integers(2 * cardinalities[feature]) / 2
        return [(feature, threshold, len(left) + 1), *left, *build_subtree(depth - 1)]

    trees = [build_subtree(depth) for depth in (7, 0, 7, 3)]
    roots = np.cumsum([0, *map(len, trees[:-1])])
    return Trees(roots, *map(np.array, zip(*sum(trees, []))))


def find_leaf(trees: Trees, node: int, row: np.ndarray) -> int:
    while trees.jumps[node]:
        node += (
            1 if row[trees.features[node]] <= trees.values[node] else trees.jumps[node]
        )
    return node


@pytest.mark.parametrize("sizes", [[300], [4, 300, 2], [30, 30, 30]], ids=str)
@pytest.mark.parametrize("count", [0, 1, 2_000])
def test_batched_traversal_matches_row_by_row_traversal(sizes, count):
    rng = np.random.default_rng(count)
    trees = generate_random_trees(rng, sizes)
    rows = rng.integers(0, sizes, (count, len(sizes))) * 1.0
    rows[rng.random(rows.shape) < 0.02] = np.nan
    expected_leaves = np.array(
        [[find_leaf(trees, root, row) for row in rows] for root in trees.roots], int
    )
    np.testing.assert_array_equal(list(trees.leaves(rows)), expected_leaves)
    np.testing.assert_array_equal(
        trees.mean_estimates(rows), sum(trees.values[expected_leaves]) / 4
    )


def test_traversal_path_count_does_not_grow_with_row_count():
    stump = Trees(*map(np.array, [[0], [1, -1, -1], [99.5, 1.0, 2.0], [2, 0, 0]]))
    rows = np.array([(hour, code) for code in range(1_000) for hour in range(3)], float)
    leaves, run_lengths = SortedRuns(rows).descend(stump, 0)
    assert (leaves.tolist(), run_lengths.tolist()) == ([1, 2] * 3, [100, 900] * 3)
