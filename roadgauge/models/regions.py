"""Trees for large networks, with fixed top levels that partition location codes into *regions*.

MLlib builds a histogram of all input location codes for every node, however few of them reach that
node, so the cost per node grows with the network. Here the fixed top levels of each tree (the
*trunk*) bisect the code range, and MLlib trains the subtrees one region at a time, with histograms
of only that region's codes. Each code keeps its own bin, and tree depth, and therefore size, stays
bounded. Networks with too many codes for MLlib train all regions together using ``slabs`` instead.

The regional subtrees are then attached to the trunk to produce a single standard node table.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.operators.joins import lookup_join
from roadgauge.operators.ordering import add_row_numbers
from roadgauge.session import create_small_df
from roadgauge.sources.scratch import materialize

_TRUNK_SCHEMA = (
    "tree int, node int, left int, right int, estimate double, weight double, gain double, "
    "feature int, threshold double"
)


class Region(NamedTuple):
    """A region's ``first`` code, unit count, row count and widest feature range (``values``)."""

    first: int
    units: int
    weight: int
    values: int


def compute_trunk_depth(num_codes: int, max_region_codes: int, max_depth: int) -> int:
    """Return the number of bisections needed for at most ``max_region_codes`` codes per region.

    The result is capped so no region is empty and at least half the depth is left for learned splits.
    """
    required_depth = (-(-num_codes // max_region_codes) - 1).bit_length()
    return min(required_depth, num_codes.bit_length() - 1, max_depth // 2)


def partition_into_regions(
    units_df: DataFrame,
    code_col: str,
    features: Sequence[str],
    max_region_codes: int,
    max_depth: int,
) -> tuple[DataFrame, list[Region]]:
    """Split the codes evenly into regions; return the units with their ``region``, and the regions.

    Units are materialized sorted by ``code_col``, so reading one region can skip the others.
    """
    codes_df = add_row_numbers(
        units_df.select(code_col).distinct(), [code_col], "place"
    )
    num_codes = codes_df.count()
    trunk_depth = compute_trunk_depth(num_codes, max_region_codes, max_depth)
    region = F.expr(f"place * {1 << trunk_depth} div {num_codes}").alias("region")
    assigned_df = lookup_join(
        units_df, codes_df.select(code_col, region), [code_col], features, "inner"
    )
    assigned_df = materialize(
        assigned_df.repartitionByRange(code_col).sortWithinPartitions(code_col)
    )

    feature_ranges = F.array(
        [F.max(name).cast("long") - F.min(name) + 1 for name in features]
    )
    region_stats_df = assigned_df.groupBy("region").agg(
        F.min(code_col), F.count("*"), F.sum("weight"), F.array_max(feature_ranges)
    )
    return assigned_df, [
        Region(*stats) for _, *stats in sorted(region_stats_df.collect())
    ]


def merge_region_trees(
    nodes_df: DataFrame, regions: Sequence[Region], feature_idx: int
) -> DataFrame:
    """Merge regional subtrees with the same tree id under a trunk that splits on ``feature_idx``.

    ``nodes_df`` has one ``grove`` (sub-forest) per region. The result is a single grove with
    pre-order node ids. Only each subtree's root and node count are collected to the driver.
    """
    root_aggs = [F.min_by(name, "node") for name in ("estimate", "weight")]
    roots = sorted(
        nodes_df.groupBy("grove", "tree").agg(F.count("*"), *root_aggs).collect()
    )
    *_, sizes, estimates, weights = np.array(roots).T.reshape(5, len(regions), -1)
    tree_ids = np.arange(sizes.shape[1])
    label_sums = estimates * weights
    trunk_rows = []
    offsets = []

    def build_trunk(low: int, high: int, node_ids: np.ndarray) -> np.ndarray:
        """Build the trunk for regions ``[low, high)`` at ``node_ids``; return the next free ids."""
        if high - low == 1:
            offsets.extend(
                (low, *tree_offset) for tree_offset in enumerate(node_ids.tolist())
            )
            return node_ids + sizes[low].astype(int)
        middle = (low + high) // 2
        right_ids = build_trunk(low, middle, node_ids + 1)
        halves = slice(low, middle), slice(middle, high)
        weight, label_sum = (
            np.array([stat[half].sum(0) for half in halves])
            for stat in (weights, label_sums)
        )
        estimate = label_sum.sum(0) / weight.sum(0)
        gain = (weight * (label_sum / weight - estimate) ** 2).sum(0) / weight.sum(0)
        columns = (
            tree_ids,
            node_ids,
            node_ids + 1,
            right_ids,
            estimate,
            weight.sum(0),
            gain,
        )
        split = feature_idx, regions[middle].first - 0.5
        trunk_rows.extend(
            (*row, *split) for row in zip(*(column.tolist() for column in columns))
        )
        return build_trunk(middle, high, right_ids)

    build_trunk(0, len(regions), np.zeros_like(tree_ids))
    spark = nodes_df.sparkSession
    offsets_df = create_small_df(spark, offsets, "grove int, tree int, shift int")
    shifted_ids = {
        name: F.when(F.col(name) < 0, -1).otherwise(F.col(name) + F.col("shift"))
        for name in ("node", "left", "right")
    }
    subtrees_df = lookup_join(
        nodes_df, offsets_df, ["grove", "tree"], ["node"]
    ).withColumns(shifted_ids)
    merged_df = subtrees_df.drop("grove", "shift").unionByName(
        create_small_df(spark, trunk_rows, _TRUNK_SCHEMA)
    )
    return merged_df.withColumn("grove", F.lit(0)).select(nodes_df.columns)
