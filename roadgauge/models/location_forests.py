"""Per-location regression forests, all fitted in a single Spark job.

MLlib fits one model per job, which does not scale to thousands of locations. Instead, readings are
aggregated to one row (a *cell*) per location and feature combination. The calendar bounds the
number of combinations, so even the busiest location is a small group that one task can train on.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.models.forest import ForestSettings
from roadgauge.operators.encoding import FEATURES
from roadgauge.session import get_shuffle_partitions
from roadgauge.sources.scratch import materialize

LOCAL_FEATURES = [name for name in FEATURES if name != "location_code"]
LOCAL_FOREST_SETTINGS = ForestSettings(trees=20, max_depth=10)


def predict_per_location(
    df: DataFrame,
    label_col: str,
    settings: ForestSettings = LOCAL_FOREST_SETTINGS,
    features: Sequence[str] = LOCAL_FEATURES,
) -> DataFrame:
    """Return a ``prediction`` for each location and feature combination in ``df``.

    Each forest trains only on its own location's labelled rows. Locations with none are omitted.
    """
    cells_df = df.groupBy("location_id", *features).agg(
        F.count(label_col).alias("labels"), F.avg(label_col).alias("prediction")
    )
    partitioned_df = cells_df.repartition(
        get_shuffle_partitions(df.sparkSession), "location_id"
    )
    predictions_df = partitioned_df.groupBy("location_id").applyInPandas(
        lambda pdf: _fit_location(pdf, list(features), settings),
        cells_df.drop("labels").schema,
    )
    return materialize(predictions_df)


def _fit_location(
    cells_pdf: pd.DataFrame, features: list[str], settings: ForestSettings
) -> pd.DataFrame:
    """Fit one location's forest and replace each cell's mean label with the forest's prediction.

    All trees are grown together, level by level. Out-of-bag cells are routed through each tree with
    weight 0, so the trees themselves do not need to be stored.
    """
    cells_pdf = cells_pdf.sort_values(features)
    label_counts = cells_pdf.pop("labels").to_numpy()
    if not label_counts.any():
        return cells_pdf.iloc[:0]

    bootstrap_counts = np.random.default_rng(settings.seed).poisson(
        label_counts, (settings.trees, len(cells_pdf))
    )
    bootstrap_counts[~bootstrap_counts.any(axis=1)] = label_counts
    weights = bootstrap_counts.ravel().astype(float)
    label_sums = (
        bootstrap_counts * cells_pdf["prediction"].fillna(0).to_numpy()
    ).ravel()
    ranks = [np.unique(cells_pdf[name], return_inverse=True)[1] for name in features]
    feature_bins = np.tile(ranks, settings.trees)

    node_ids = np.repeat(np.arange(settings.trees), len(cells_pdf))
    for _ in range(settings.max_depth):
        child_ids = 2 * node_ids + _apply_best_splits(
            node_ids, feature_bins, weights, label_sums, settings.min_leaf_rows
        )
        node_ids = np.cumsum(np.bincount(child_ids) > 0)[child_ids] - 1

    leaf_means = np.bincount(node_ids, label_sums) / np.bincount(node_ids, weights)
    predictions = leaf_means[node_ids].reshape(settings.trees, -1).mean(axis=0)
    observed_means = cells_pdf["prediction"]
    return cells_pdf.assign(
        prediction=predictions.clip(observed_means.min(), observed_means.max())
    )


def _apply_best_splits(
    node_ids: np.ndarray,
    feature_bins: np.ndarray,
    weights: np.ndarray,
    label_sums: np.ndarray,
    min_leaf_rows: int,
) -> np.ndarray:
    """Return a mask of cells sent right by their node's best split; false if no split has gain."""
    # Most deep nodes have a single in-bag cell or too few rows to split, so skip their histograms.
    in_bag = np.flatnonzero(weights)
    is_splittable = (np.bincount(node_ids[in_bag]) > 1) & (
        np.bincount(node_ids, weights) >= 2 * min_leaf_rows
    )
    in_bag = in_bag[is_splittable[node_ids[in_bag]]]
    num_nodes = is_splittable.sum()
    dense_ids = np.cumsum(is_splittable) - 1
    if not num_nodes:
        return np.zeros(len(node_ids), dtype=bool)
    in_bag_nodes = dense_ids[node_ids[in_bag]]
    stats = (weights[in_bag], label_sums[in_bag])
    best_gain = np.zeros(num_nodes)
    best_feature = np.zeros(num_nodes, int)
    best_threshold = np.full(num_nodes, len(node_ids))
    for feature_idx, bins in enumerate(feature_bins.take(in_bag, axis=1)):
        flat_bins, num_bins = bins * num_nodes + in_bag_nodes, bins.max() + 1
        weight_hist, sum_hist = (
            np.bincount(flat_bins, stat, num_bins * num_nodes).reshape(num_bins, -1)
            for stat in stats
        )
        is_candidate = weight_hist > 0
        for bin_idx in range(1, num_bins):
            weight_hist[bin_idx] += weight_hist[bin_idx - 1]
            sum_hist[bin_idx] += sum_hist[bin_idx - 1]
        is_candidate &= (weight_hist >= min_leaf_rows) & (
            weight_hist <= weight_hist[-1] - max(min_leaf_rows, 1)
        )
        candidates = np.flatnonzero(is_candidate)
        bin_idx, node_idx = np.divmod(candidates, num_nodes)
        left_weight = weight_hist.take(candidates)
        left_sum = sum_hist.take(candidates)
        right_weight = weight_hist[-1].take(node_idx) - left_weight
        right_sum = sum_hist[-1].take(node_idx) - left_sum
        gain_numerator = (left_sum * right_weight - right_sum * left_weight) ** 2
        gain = gain_numerator / (left_weight * right_weight)
        previous_gain = best_gain.take(node_idx)
        np.maximum.at(best_gain, node_idx, gain)
        best_idx = np.flatnonzero(
            (gain > previous_gain) & (gain == best_gain.take(node_idx))
        )
        best_feature[node_idx[best_idx]], best_threshold[node_idx[best_idx]] = (
            feature_idx,
            num_bins,
        )
        np.minimum.at(best_threshold, node_idx[best_idx], bin_idx[best_idx])
    cell_nodes = dense_ids[node_ids]
    return is_splittable[node_ids] & (
        feature_bins[best_feature[cell_nodes], np.arange(len(node_ids))]
        > best_threshold[cell_nodes]
    )
