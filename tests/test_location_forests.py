"""Tests for node splitting in per-location random forests."""

import tracemalloc

import numpy as np

from roadgauge.models.location_forests import _apply_best_splits


def test_unsplittable_nodes_do_not_allocate_histograms():
    node_ids = np.r_[0, 0, 0, np.arange(5_000)]
    features = np.arange(len(node_ids))[None] % 200
    weights = np.full(len(node_ids), 2.0)
    tracemalloc.start()
    goes_right = _apply_best_splits(
        node_ids, features, weights, weights * (features[0] > 2), 2
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.flatnonzero(goes_right).tolist() == [3]
    assert peak_bytes < 1_000_000
