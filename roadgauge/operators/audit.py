"""Data quality checks of archived readings against their timestamps, the registry and calendars.

Each check aggregates the readings to a failure count and a first id per ``check_name`` and
location. It reads only the columns it needs and aggregates before it joins or shuffles.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.operators.context import Calendars, enrich_locations
from roadgauge.operators.slots import SLOT_KEYS
from roadgauge.session import create_small_df
from roadgauge.sources.schemas import READING_KEY
from roadgauge.sources.scratch import materialize

CHECKS = (
    "calendar",
    "holiday",
    "event",
    "weather",
    "unregistered",
    "name",
    "negative",
    "repeated",
)

# Stored columns derived from a reading's timestamp, keyed by the check that validates them.
_DERIVED_COLUMNS = {
    "calendar": ("hour_of_day", "day_of_week", "month_of_year"),
    "holiday": ("is_holiday",),
    "event": ("is_major_event",),
    "weather": ("weather_condition",),
}


def audit_readings(
    readings: DataFrame, locations: DataFrame, calendars: Calendars
) -> DataFrame:
    """Return the failed row and location counts and first failing id for each of :data:`CHECKS`."""
    name_counts_df = materialize(
        readings.groupBy("location_id", "location_name").agg(*_failure_aggregates())
    )
    all_checks_df = create_small_df(
        readings.sparkSession, zip(CHECKS), "check_name string"
    )
    return (
        _find_content_failures(readings, calendars)
        .unionByName(_find_registry_failures(name_counts_df, locations))
        .unionByName(_find_duplicates(readings, name_counts_df))
        .unionByName(all_checks_df, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            F.zeroifnull(F.sum("readings")).alias("failed_rows"),
            F.count_distinct("location_id").alias("failed_locations"),
            F.min("first_id").alias("first_reading_id"),
        )
    )


def _find_content_failures(readings: DataFrame, calendars: Calendars) -> DataFrame:
    """Find negative volumes and stored columns that differ from their timestamp-derived values."""
    stored_df = readings.withColumns(
        {check: F.struct(*cols) for check, cols in _DERIVED_COLUMNS.items()}
    )
    checks = {
        check: F.col(check) != F.struct(*cols)
        for check, cols in _DERIVED_COLUMNS.items()
    }
    checks["negative"] = F.col("traffic_volume") < 0
    failures_df = _explode_failed_checks(
        calendars.attach(stored_df, READING_KEY), checks
    )
    return failures_df.groupBy("check_name", "location_id").agg(*_failure_aggregates())


def _find_registry_failures(
    name_counts_df: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find location ids missing from the registry and names that do not match it."""
    registry_df = locations.select(
        "location_id", F.col("location_name").alias("proper_name")
    )
    checks = {
        "unregistered": ~F.col("registered"),
        "name": F.col("registered")
        & ~F.col("location_name").eqNullSafe(F.col("proper_name")),
    }
    failures_df = _explode_failed_checks(
        enrich_locations(name_counts_df, registry_df, ["first_id"]), checks
    )
    return failures_df.select("check_name", "location_id", "readings", "first_id")


def _find_duplicates(readings: DataFrame, name_counts_df: DataFrame) -> DataFrame:
    """Count readings after the first per location and time. The first two rows per key suffice."""
    row_num = F.row_number().over(Window.partitionBy(SLOT_KEYS).orderBy("reading_id"))
    first_two_by_location = (
        readings.withColumn("place", row_num)
        .filter("place <= 2")
        .groupBy("location_id")
    )
    duplicates_df = first_two_by_location.agg(
        F.count_if(F.col("place") == 1).alias("times"),
        F.min(F.when(F.col("place") == 2, F.col("reading_id"))).alias("first_id"),
    ).filter(F.isnotnull("first_id"))
    totals_df = name_counts_df.groupBy("location_id").agg(
        F.sum("readings").alias("rows")
    )
    return duplicates_df.join(totals_df, "location_id").select(
        F.lit("repeated").alias("check_name"),
        "location_id",
        (F.col("rows") - F.col("times")).alias("readings"),
        "first_id",
    )


def _failure_aggregates() -> list[Column]:
    return [F.count("*").alias("readings"), F.min("reading_id").alias("first_id")]


def _explode_failed_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and failed check."""
    failed_check = F.explode(
        F.array([F.when(condition, name) for name, condition in checks.items()])
    )
    return df.withColumn("check_name", failed_check).filter(F.isnotnull("check_name"))
