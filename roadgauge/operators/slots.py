"""Aggregate reports and readings into slots, one per location and hour, and build hourly grids.

Slot aggregation uses map-side partial aggregation. Afterwards each location has at most one row
per hour, so downstream windows and joins are not affected by skew on ``location_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.functions.clock import (
    HOURS_PER_DAY,
    from_epoch_hour,
    to_epoch_hour,
    truncate_to_hour,
)
from roadgauge.functions.columns import is_finite, long_array
from roadgauge.functions.volume import clamp_volume
from roadgauge.session import get_shuffle_partitions

SLOT_KEYS = ["location_id", "reading_ts"]
SLOT_MEANS_SCHEMA = (
    "location_id string, reading_ts timestamp_ntz, row_count bigint, volume double"
)


def filter_reports_with_slot(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null ``location_id`` and ``reading_ts``."""
    return reports.filter(
        F.col("location_id").isNotNull() & F.col("reading_ts").isNotNull()
    )


def filter_reports_with_volume(reports: DataFrame) -> DataFrame:
    """Keep reports with non-null slot keys and a finite volume."""
    return filter_reports_with_slot(reports).filter(is_finite("raw_volume"))


def latest_report() -> Column:
    """Return an aggregate for the last received report, as a struct; ties go to the higher id."""
    return F.max(F.struct("received_at", "report_id", "raw_volume"))


def last_reports(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate to the latest report per slot, adding any extra per-slot aggregates.

    The result keeps the report columns, so the same function can merge it with newer
    reports.
    """
    grouped = (
        filter_reports_with_slot(reports)
        .withColumn("reading_ts", truncate_to_hour("reading_ts"))
        .groupBy(SLOT_KEYS)
    )
    return (
        grouped.agg(latest_report().alias("last"), *extra_aggs)
        .select("*", "last.*")
        .drop("last")
    )


def get_latest_slot_volumes(reports: DataFrame) -> DataFrame:
    """Return the latest ``traffic_volume`` of each reported slot, or null if it was retracted."""
    return last_reports(reports).select(
        *SLOT_KEYS, clamp_volume("raw_volume").alias("traffic_volume")
    )


def compute_slot_means(readings: DataFrame) -> DataFrame:
    """Compute ``row_count`` and mean ``volume`` for each slot that has readings."""
    grouped = readings.withColumn("reading_ts", truncate_to_hour("reading_ts")).groupBy(
        SLOT_KEYS
    )
    return grouped.agg(
        F.count("*").alias("row_count"), F.avg("traffic_volume").alias("volume")
    )


def observed(readings: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``traffic_volume``."""
    return readings.filter(F.col("traffic_volume").isNotNull())


def get_hour_range(df: DataFrame) -> range:
    """Return the epoch hours from the min to the max ``reading_ts``; empty if there are no rows."""
    min_hour, max_hour = df.agg(
        to_epoch_hour(F.min("reading_ts")), to_epoch_hour(F.max("reading_ts"))
    ).first()
    return range(0) if min_hour is None else range(min_hour, max_hour + 1)


def expand_to_full_days(hours: range) -> range:
    """Expand a range of epoch hours to cover whole days."""
    if not hours:
        return hours
    first_day = hours[0] // HOURS_PER_DAY
    last_day = hours[-1] // HOURS_PER_DAY
    return range(first_day * HOURS_PER_DAY, (last_day + 1) * HOURS_PER_DAY)


def full_day_hours_array(hours: range) -> Column:
    """Return the result of :func:`expand_to_full_days` as an array column."""
    day_hours = expand_to_full_days(hours)
    return (
        F.sequence(F.lit(day_hours[0]), F.lit(day_hours[-1]))
        if day_hours
        else long_array([])
    )


def join_to_hourly_grid(
    slots: DataFrame, locations: DataFrame, hours: Column
) -> DataFrame:
    """Left-join slots onto a grid with one row per location and epoch hour in ``hours``.

    Locations are repartitioned first so that the explode runs in parallel across the cluster.
    """
    repartitioned = locations.repartition(
        get_shuffle_partitions(locations.sparkSession), "location_id"
    )
    grid = repartitioned.withColumn("reading_ts", F.explode(hours))
    return grid.withColumn("reading_ts", from_epoch_hour("reading_ts")).join(
        slots, SLOT_KEYS, "left"
    )


def fill_missing_hours(
    slots: DataFrame, locations: DataFrame, hours: range
) -> DataFrame:
    """Return one row per location and epoch hour in ``hours``, with nulls for missing slots.

    Unlike :func:`join_to_hourly_grid`, this joins on location only, and each slot generates the
    missing hours before it. If slots are bucketed by location, neither they nor the grid shuffle.
    """
    epoch_hour = to_epoch_hour("reading_ts")
    hour_window = Window.partitionBy("location_id").orderBy("_hour")
    slots = slots.withColumn("_hour", epoch_hour).filter(
        epoch_hour.between(hours.start, hours.stop - 1)
    )
    fill_start = F.coalesce(F.lag("_hour").over(hour_window) + 1, F.lit(hours.start))
    is_last = F.lead("_hour").over(hour_window).isNull()
    fill_end = F.when(is_last, hours.stop - 1).otherwise(F.col("_hour"))
    value_columns = [
        name for name in slots.columns if name not in [*SLOT_KEYS, "_hour"]
    ]
    return (
        locations.join(slots.hint("merge"), "location_id", "left")
        .withColumns({"_first": fill_start, "_last": fill_end})
        .filter("_first <= _last")
        .withColumn("_shown", F.explode(F.sequence("_first", "_last")))
        .select(
            *locations.columns,
            from_epoch_hour("_shown").alias("reading_ts"),
            *[
                F.when(F.expr("_shown = _hour"), F.col(name)).alias(name)
                for name in value_columns
            ],
        )
    )
