"""Descriptive statistics for a table of readings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roadgauge.functions.volume import rounded_mean
from roadgauge.session import create_small_df

OVERALL_GROUP = ("all", "all")
PREVIEW_ROWS = 5


def group_by_sections(
    df: DataFrame,
    sections: Mapping[str, Column],
    always: Iterable[tuple[str, str]] = (),
) -> GroupedData:
    """Group the rows overall and by each section's column, in a single scan.

    Groups are keyed by ``section`` and ``group_value``; null values are excluded. The overall group
    and those in ``always`` are included even if empty, so count ``present`` to get row counts.
    """
    group_columns = {OVERALL_GROUP[0]: F.lit(OVERALL_GROUP[1]), **sections}
    group_keys = [
        F.struct(
            F.lit(section).alias("section"), value.cast("string").alias("group_value")
        )
        for section, value in group_columns.items()
    ]
    exploded = df.select(
        "*", F.lit(True).alias("present"), F.inline(F.array(*group_keys))
    )
    required_groups = create_small_df(
        df.sparkSession, [OVERALL_GROUP, *always], "section string, group_value string"
    )
    return (
        exploded.filter(F.col("group_value").isNotNull())
        .unionByName(required_groups, allowMissingColumns=True)
        .groupBy("section", "group_value")
    )


def volume_aggregates() -> list[Column]:
    """Return aggregates for the rounded mean, min and max volume."""
    return [
        rounded_mean("traffic_volume").alias("mean_volume"),
        F.min("traffic_volume").alias("min_volume"),
        F.max("traffic_volume").alias("max_volume"),
    ]


def dataset_profile(readings: DataFrame) -> DataFrame:
    """Compute the row count and the min and max volume."""
    return readings.agg(F.count("*").alias("row_count"), *volume_aggregates()).drop(
        "mean_volume"
    )


def stats_by_location(readings: DataFrame) -> DataFrame:
    """Compute the mean, min and max volume per location."""
    return readings.groupBy("location_id").agg(*volume_aggregates())


def mean_by_weather(readings: DataFrame) -> DataFrame:
    """Compute the mean volume per non-null weather condition."""
    with_weather = readings.filter(F.col("weather_condition").isNotNull())
    return with_weather.groupBy("weather_condition").agg(
        rounded_mean("traffic_volume").alias("mean_volume")
    )


def event_impact(readings: DataFrame) -> DataFrame:
    """Compute the mean volume without and with a major event; null for a group with no volumes."""

    def mean_for_flag(event_flag: int) -> Column:
        return rounded_mean(
            F.when(F.col("is_major_event") == event_flag, F.col("traffic_volume"))
        )

    return readings.agg(
        mean_for_flag(0).alias("mean_without_event"),
        mean_for_flag(1).alias("mean_with_event"),
    )


def summary_report(readings: DataFrame) -> DataFrame:
    """Compute row counts and volume statistics overall and by location, weather and event flag."""
    event_flag = F.col("is_major_event")
    sections = {
        "location": F.col("location_id"),
        "weather": F.col("weather_condition"),
        "event": F.when(event_flag.isin(0, 1), event_flag),
    }
    grouped = group_by_sections(
        readings, sections, always=[("event", "0"), ("event", "1")]
    )
    return grouped.agg(F.count("present").alias("row_count"), *volume_aggregates())


def event_period_count(readings: DataFrame, order_by: str = "reading_id") -> DataFrame:
    """Count the timestamps and dates with a major event, using each timestamp's first reading."""
    event_flags = readings.groupBy("reading_ts").agg(
        F.min_by("is_major_event", order_by).alias("event")
    )
    return event_flags.filter(F.col("event") == 1).agg(
        F.count("*").alias("event_hours"),
        F.count_distinct(F.col("reading_ts").cast("date")).alias("event_days"),
    )


def preview_readings(readings: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` readings, ordered by timestamp, location and id."""
    return readings.orderBy("reading_ts", "location_id", "reading_id").limit(num_rows)
