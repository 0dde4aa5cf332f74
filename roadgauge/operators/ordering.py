"""Prefix sums, row numbers and medians without shuffling a table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.functions.columns import long_array
from roadgauge.sources.scratch import materialize


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``amount`` over all preceding rows in ``order_by`` order."""
    partitioned = _range_partition(
        df.withColumn("_amount", amount.cast("long")), order_by
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    local_sum = F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return _apply_partition_offsets(
        partitioned.withColumn(output_col, F.zeroifnull(local_sum)), output_col
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers. ``order_by`` must uniquely identify each row."""
    local_cols = {"_amount": F.lit(1), output_col: F.monotonically_increasing_id()}
    return _apply_partition_offsets(
        _range_partition(df, order_by).withColumns(local_cols), output_col
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``observed_rows``, ``mean`` and exact ``median`` of the non-null values per group.

    Uses a histogram, so each group needs only one row per distinct value regardless of its size.
    If ``keys`` is empty, returns a single row for the whole table.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    if keys:
        window = Window.partitionBy(*keys)
        histogram = histogram.withColumns(
            {
                "below": F.sum("count").over(window.orderBy(value_col))
                - F.col("count"),
                "size": F.sum("count").over(window),
            }
        )
    else:
        histogram = add_exclusive_prefix_sum(
            histogram, [value_col], F.col("count"), "below"
        )
        total_count = histogram.agg(F.sum("count")).first()[0]
        histogram = histogram.withColumn("size", F.lit(total_count).cast("long"))

    value = F.col(value_col).cast("double")

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= F.floor(position), value))

    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("observed_rows"),
        (F.sum(value * F.col("count")) / F.sum("count")).alias("mean"),
        ((value_at((F.col("size") - 1) / 2) + value_at(F.col("size") / 2)) / 2).alias(
            "median"
        ),
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID as ``_range``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", F.spark_partition_id())


def _apply_partition_offsets(partitioned: DataFrame, output_col: str) -> DataFrame:
    """Offset each partition's running total so that it continues from the previous partition.

    Only two aggregates per partition are collected to the driver.
    """
    partitioned = materialize(partitioned)
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), F.sum("_amount")).collect()
    )
    offsets, running_total = {}, 0
    for partition_id, start, total in partition_stats:
        offsets[partition_id] = running_total - start
        running_total += total
    offset_array = long_array(
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    )
    result = partitioned.withColumn(
        output_col, F.col(output_col) + offset_array[F.col("_range")]
    )
    return result.drop("_range", "_amount")
