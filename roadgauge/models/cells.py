"""Aggregation of training rows into weighted feature cells, so MLlib samples every location.

Rows with identical features always share a leaf, so a tree that minimizes squared error learns the
same from their mean label weighted by row count. The number of cells per location is bounded by
the calendar, regardless of the number of devices or years of history.

MLlib samples its input twice: a bootstrap sample per tree, and one sample to find all split
thresholds. A location missing from a sample gets its neighbour's prediction. To prevent this, the
cells of locations that have only a few are split into smaller sampling *units*.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.functions.columns import is_finite
from roadgauge.operators.encoding import all_not_null
from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize

# Expected units per location in a sample. The probability of drawing none is about 1 in 10**13.
UNITS_PER_LOCATION = 30
# MLlib samples maxBins squared rows for thresholds, in 32-bit arithmetic. This size always fits.
LARGEST_SAMPLE = 2_000_000_000
# MLlib excludes zeros from the threshold sample and only estimates whether there were any.
_ALMOST_ZERO = 1e-9


def aggregate_feature_cells(
    rows: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Group rows by their features, returning the row count as ``weight`` and the mean ``label``.

    ``lowest`` and ``highest`` are the minimum and maximum labels. Rows with a non-finite label or a
    null feature are dropped. Labels are summed as decimals, so row order does not affect the sum.
    """
    label_value = F.col(label_col).cast("double")
    label_sum = F.sum(F.col(label_col).cast("decimal(28, 9)")).cast("double")
    return (
        rows.filter(all_not_null(features) & is_finite(label_col))
        .groupBy(*features)
        .agg(
            F.count("*").alias("weight"),
            (label_sum / F.count("*")).alias("label"),
            F.min(label_value).alias("lowest"),
            F.max(label_value).alias("highest"),
        )
    )


def split_into_bootstrap_units(cells: DataFrame, axis: str) -> DataFrame:
    """Split cells so each ``axis`` value has at least ``UNITS_PER_LOCATION``, rows permitting."""
    cell_counts_df = cells.groupBy(axis).agg(F.count("*").alias("own_cells"))
    sparse_df = materialize(
        cell_counts_df.filter(F.col("own_cells") < UNITS_PER_LOCATION)
    )
    if sparse_df.isEmpty():
        return cells
    target_pieces = F.coalesce(
        F.ceil(UNITS_PER_LOCATION / F.col("own_cells")), F.lit(1)
    )
    piece_weight = F.expr("weight div pieces + int(piece <= weight % pieces)")
    return materialize(
        lookup_join(cells, sparse_df, [axis], cells.columns)
        .withColumn("pieces", F.least("weight", target_pieces))
        .withColumn("piece", F.explode(F.sequence(F.lit(1), "pieces")))
        .withColumn("weight", piece_weight)
        .select(cells.columns)
    )


def ensure_threshold_coverage(
    units: DataFrame, axis: str, count: int, max_cardinality: int
) -> tuple[DataFrame, int]:
    """Return the input and ``maxBins`` that let MLlib find a threshold between any two values.

    ``count`` is an upper bound on the number of units, and ``max_cardinality`` on the distinct
    values per feature. Unused bins cost nothing, so ``maxBins`` is set high enough to sample the
    whole input. If the input is too large for that, each ``axis`` value is padded with enough
    zero-weight units to appear in the sample.
    """
    sample_size = min(count, LARGEST_SAMPLE)
    min_bins = max(max_cardinality + 1, math.isqrt(sample_size) + 1)
    num_bins = next(
        n for n in itertools.count(min_bins) if sample_size <= n * n % 2**32 < 2**31
    )
    if sample_size == count:
        return units, num_bins
    # The padding rows themselves lower the sampling fraction, so add twice as many as needed.
    copy_ids = F.sequence(
        F.lit(1), F.lit(math.ceil(2 * UNITS_PER_LOCATION * count / sample_size))
    )
    nonzero_axis = F.when(F.col(axis) == 0, _ALMOST_ZERO).otherwise(F.col(axis))
    padding_df = (
        units.groupBy(axis).agg(F.min(F.struct("*")).alias("unit")).select("unit.*")
    )
    padding_df = padding_df.withColumn("copy", F.explode(copy_ids))
    padding_df = padding_df.withColumns({axis: nonzero_axis, "weight": F.lit(0)})
    return units.unionByName(padding_df.select(units.columns)), num_bins
