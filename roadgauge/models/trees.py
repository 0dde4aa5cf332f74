"""Vectorized batch inference on saved MLlib trees.

MLlib's own ``transform`` broadcasts several objects per node on every call, and follows pointers
row by row. The node table that it saves holds the same trees in 14 bytes per node.

Rows that differ in only one feature, such as the locations in one hour, mostly take the same path.
They traverse a tree together as a *run*, which is divided only where a split separates them.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The trees are sent to every task, so cap the total node count (700 MB).
MAX_NODES = 50_000_000


def read_nodes(spark: SparkSession, forest_paths: Sequence[str]) -> DataFrame:
    """Read the nodes of saved MLlib forests. Ids are in pre-order, and a leaf's children are -1.

    A split's ``gain`` is its squared-error reduction per unit of ``weight``.
    """
    schema = spark.read.parquet(f"{forest_paths[0]}/data").schema
    node_dfs = [
        spark.read.schema(schema)
        .parquet(f"{path}/data")
        .withColumn("grove", F.lit(forest_idx))
        for forest_idx, path in enumerate(forest_paths)
    ]
    return reduce(DataFrame.union, node_dfs).select(
        "grove",
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("estimate"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.get("nodeData.impurityStats", 0).alias("weight"),
        F.col("nodeData.gain").alias("gain"),
    )


def compute_feature_importances(nodes_df: DataFrame, num_features: int) -> np.ndarray:
    """Return each feature's share of a tree's squared-error reduction, summed over all trees."""
    grouped_splits = nodes_df.filter("left >= 0 and gain > 0").groupBy(
        "grove", "tree", "feature"
    )
    gains_df = grouped_splits.agg(F.sum(F.col("gain") * F.col("weight")).alias("error"))
    share = F.col("error") / F.sum("error").over(Window.partitionBy("grove", "tree"))
    importances = dict(
        gains_df.withColumn("share", share).groupBy("feature").sum("share").collect()
    )
    return np.array([importances.get(feature, 0.0) for feature in range(num_features)])


class Trees(NamedTuple):
    """The nodes of all trees in flat arrays, ordered by tree.

    For a split node, ``values`` holds the threshold, the left child is the next node, and ``jumps``
    holds the offset to the right child. For a leaf, the value is the prediction and the offset is 0.
    """

    roots: np.ndarray
    features: np.ndarray
    values: np.ndarray
    jumps: np.ndarray

    @classmethod
    def collect(cls, nodes_df: DataFrame) -> "Trees":
        """Collect the output of :func:`read_nodes` to the driver."""
        is_leaf = F.col("left") < 0
        table = nodes_df.select(
            F.col("grove").cast("byte"),
            "tree",
            "node",
            F.col("feature").cast("short"),
            F.when(is_leaf, F.col("estimate"))
            .otherwise(F.col("threshold"))
            .alias("value"),
            F.when(is_leaf, 0).otherwise(F.col("right") - F.col("node")).alias("jump"),
        ).toArrow()
        forest, tree, node, *columns = (column.to_numpy() for column in table.columns)
        tree_idx = forest.astype(np.int32) * (tree.max() + 1) + tree
        sizes = np.bincount(tree_idx)
        roots = np.cumsum(sizes) - sizes
        flat_idx = roots[tree_idx] + node
        sorted_columns = [np.empty_like(column) for column in columns]
        for target, column in zip(sorted_columns, columns):
            target[flat_idx] = column
        return cls(roots[sizes > 0], *sorted_columns)

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the index of the leaf that each input row reaches."""
        runs = SortedRuns(inputs)
        for root in self.roots:
            leaf_idx, lengths = runs.descend(self, root)
            yield leaf_idx.repeat(lengths)[runs.positions]

    def mean_estimates(self, inputs: np.ndarray) -> np.ndarray:
        """Return the mean prediction across trees for each input row."""
        runs = SortedRuns(inputs)
        total = np.zeros(len(inputs))
        for root in self.roots:
            leaf_idx, lengths = runs.descend(self, root)
            total += self.values.take(leaf_idx).repeat(lengths)
        return total[runs.positions] / len(self.roots)

    def mean_effects(
        self, inputs: np.ndarray, node_predictions: np.ndarray
    ) -> np.ndarray:
        """Return each row's bias (root prediction) and feature contributions, averaged over trees.

        ``node_predictions`` holds the prediction of every node, including split nodes.
        """
        padded = np.column_stack([np.full(len(inputs), np.nan), inputs])
        row_offsets = 1 + padded.shape[1] * np.arange(len(inputs))
        contributions = np.zeros(padded.size)
        for root in self.roots:
            node = np.full(len(inputs), root)
            contributions[row_offsets - 1] += node_predictions[root]
            while (jumps := self.jumps[node]).any():
                flat_idx = row_offsets + self.features[node]
                child = node + np.where(
                    padded.take(flat_idx) <= self.values[node], 1, jumps
                )
                contributions[flat_idx] += (
                    node_predictions[child] - node_predictions[node]
                )
                node = child
        return contributions.reshape(padded.shape) / len(self.roots)


class SortedRuns:
    """Rows sorted into runs in which only the *code*, the highest-cardinality feature, increases."""

    def __init__(self, inputs: np.ndarray) -> None:
        values, ranks = zip(
            *(np.unique(column, return_inverse=True) for column in inputs.T)
        )
        ranks = [
            rank.astype(np.min_scalar_type(len(distinct)))
            for rank, distinct in zip(ranks, values)
        ]
        code_feature = int(np.argmax([len(distinct) for distinct in values]))
        code_rank = ranks.pop(code_feature)
        order = np.lexsort((code_rank, *ranks))
        is_run_start = np.arange(len(inputs)) == 0
        for rank in ranks:
            is_run_start[1:] |= np.diff(rank[order]) != 0

        # Position of each input row in the sorted order.
        self.positions = np.empty_like(order)
        self.positions[order] = np.arange(len(order))
        self._firsts = np.flatnonzero(is_run_start)
        self._lasts = np.flatnonzero(np.roll(is_run_start, -1))
        self._codes = values[code_feature]
        self._bases = np.cumsum(is_run_start) * len(self._codes)
        self._keys = self._bases + code_rank[order]
        # Leaves use feature -1, which reads the NaN padding. NaN compares false, so the run jumps by 0.
        self._padded = np.column_stack(
            [inputs[order], np.full(len(inputs), np.nan)]
        ).ravel()
        self._width = inputs.shape[1] + 1

    def descend(self, trees: Trees, root: int) -> tuple[np.ndarray, np.ndarray]:
        """Traverse one tree and return the leaf index and length of each run, in sorted row order."""
        starts = self._firsts
        ends = self._lasts
        node = np.full(len(self._firsts), root)
        while (jumps := trees.jumps.take(node)).any():
            feature = trees.features.take(node)
            threshold = trees.values.take(node)
            goes_left = self._padded.take(starts * self._width + feature) <= threshold
            end_goes_left = self._padded.take(ends * self._width + feature) <= threshold
            split_runs = np.flatnonzero(goes_left != end_goes_left)
            split_keys = self._bases[starts[split_runs]] + self._codes.searchsorted(
                threshold[split_runs], "right"
            )
            right_starts = self._keys.searchsorted(split_keys)
            node = np.concatenate(
                [
                    node + np.where(goes_left, 1, jumps),
                    node[split_runs] + jumps[split_runs],
                ]
            )
            starts = np.concatenate([starts, right_starts])
            ends = np.concatenate([ends, ends[split_runs]])
            ends[split_runs] = right_starts - 1
        order = np.argsort(starts, kind="stable")
        return node[order], (ends - starts + 1)[order]
