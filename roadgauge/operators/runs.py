"""Gaps-and-islands queries over hourly slots: congestion episodes, stuck sensors and outages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.functions.clock import from_epoch_hour, to_epoch_hour
from roadgauge.functions.volume import HIGH_THRESHOLD
from roadgauge.session import estimate_num_partitions
from roadgauge.sources.scratch import materialize


def find_high_traffic_runs(
    slots: DataFrame, threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Return each run of consecutive slots with ``volume >= threshold``, including its peak."""
    return _aggregate_consecutive_runs(
        slots.filter(F.col("volume") >= threshold),
        ["location_id"],
        F.max("volume").alias("peak_volume"),
        F.min_by("reading_ts", F.struct(-F.col("volume"), "reading_ts")).alias(
            "peak_ts"
        ),
    )


def find_constant_runs(slots: DataFrame, min_hours: int) -> DataFrame:
    """Return each run of at least ``min_hours`` consecutive slots with the same ``volume``."""
    slots = materialize(slots)
    group_cols = ["location_id", "volume"]
    slots = slots.repartition(
        estimate_num_partitions(slots.sparkSession, slots.count()), "location_id"
    )
    if min_hours > 1:
        # Nearly all runs are a single slot, so drop those early to keep the aggregation small.
        window = Window.partitionBy(*group_cols).orderBy("reading_ts")
        hour = to_epoch_hour("reading_ts")
        min_gap = F.least(
            hour - F.lag(hour).over(window), F.lead(hour).over(window) - hour
        )
        slots = slots.withColumn("nearest", min_gap).filter(
            "nearest <= 1 or reading_ts is null"
        )
    return _aggregate_consecutive_runs(slots, group_cols).filter(
        F.col("duration_hours") >= min_hours
    )


def find_outage_runs(slots: DataFrame, locations: DataFrame, hours: range) -> DataFrame:
    """Return each run within ``hours`` in which a registered location has no ``volume``.

    Outages are derived from the gaps between observed slots, so no rows are generated for missing
    hours. Sentinel rows before the first hour and after the last close the runs at both ends.
    """
    location_ids = locations.select("location_id")
    boundary_hours = F.explode(
        F.lit([hours.start - 1, hours.stop]).cast("array<bigint>")
    )
    sentinels = location_ids.select(
        "location_id", boundary_hours.alias("hour"), F.lit(True).alias("observed")
    )
    reported_slots = slots.join(location_ids, "location_id", "left_semi").select(
        "location_id",
        to_epoch_hour("reading_ts").alias("hour"),
        F.col("volume").isNotNull().alias("observed"),
    )
    window = Window.partitionBy("location_id").orderBy("hour")
    gap_counts = {
        "lost": F.col("hour") - F.lag("hour").over(window) - 1,
        "heard": F.col("position") - F.lag("position").over(window) - 1,
    }
    return (
        reported_slots.unionByName(sentinels)
        .withColumn("position", F.row_number().over(window))
        .filter("observed")
        .withColumns(gap_counts)
        .filter(F.col("lost") > 0)
        .select(
            "location_id",
            from_epoch_hour(F.col("hour") - F.col("lost")).alias("first_ts"),
            from_epoch_hour(F.col("hour") - 1).alias("last_ts"),
            F.col("lost").cast("int").alias("lost_hours"),
            (F.col("lost") - F.col("heard")).cast("int").alias("silent_hours"),
        )
    )


def _aggregate_consecutive_runs(
    slots: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per run of consecutive hours within each ``group_cols`` group."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("reading_ts")
    )
    return (
        slots.withColumn("run", to_epoch_hour("reading_ts") - row_number)
        .groupBy(*group_cols, "run")
        .agg(
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
            F.count("*").cast("int").alias("duration_hours"),
            *agg_exprs,
        )
        .drop("run")
    )
