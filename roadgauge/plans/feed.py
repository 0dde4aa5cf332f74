"""Sensor feed enrichment, latest hourly volumes, congestion levels and the map layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions import clock, volume
from roadgauge.functions.columns import long_array
from roadgauge.operators import context, slots
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.slots import SLOT_KEYS
from roadgauge.sources.schemas import REPORT_KEY
from roadgauge.sources.scratch import materialize
from roadgauge.sources.tables import load


def current_slot_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest volume per location and hour, after deduplication and corrections."""
    reports_df = load(spark, data_dir, "sensor_feed").distinct()
    clamped_volume = volume.clamp_volume("raw_volume").alias("traffic_volume")
    latest_df = slots.last_reports(reports_df, F.count("*").alias("report_count"))
    return latest_df.select(*SLOT_KEYS, "report_id", clamped_volume, "report_count")


def enrich_locations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join each report to its location attributes. If ``strict``, fail on an unknown location."""
    locations_df = load(spark, data_dir, "locations")
    reports_df = _load_distinct_reports(spark, data_dir, "location_id")
    attribute_cols = [name for name in locations_df.columns if name != "location_id"]
    enriched_df = context.enrich_locations(reports_df, locations_df, REPORT_KEY, strict)
    return enriched_df.select("report_id", "location_id", "registered", *attribute_cols)


def attach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with the weather for its hour and the event flag for its date."""
    reports_df = _load_distinct_reports(spark, data_dir, "reading_ts")
    reports_df = context.attach_weather(
        reports_df, load(spark, data_dir, "hourly_weather"), REPORT_KEY
    )
    reports_df = context.flag_event(
        reports_df, load(spark, data_dir, "event_days"), REPORT_KEY
    )
    hour_ts = clock.truncate_to_hour("reading_ts").alias("hour_ts")
    return reports_df.select(
        "report_id", hour_ts, "weather_condition", "is_major_event"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hour, day of week, month, and weekend and holiday flags for each report."""
    reports_df = _load_distinct_reports(spark, data_dir, "reading_ts").withColumns(
        {
            **clock.calendar_columns("reading_ts"),
            "is_weekend": clock.is_weekend("reading_ts").cast("int"),
        }
    )
    holidays_df = load(spark, data_dir, "holidays")
    return context.flag_holiday(reports_df, holidays_df, REPORT_KEY).drop("reading_ts")


def flag_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports whose reading time falls on a Saturday or Sunday."""
    is_weekend = clock.is_weekend("reading_ts").cast("int").alias("is_weekend")
    return _load_distinct_reports(spark, data_dir, "reading_ts").select(
        "report_id", is_weekend
    )


def flag_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports whose reading time falls on a weekend or a public holiday."""
    return calendar_features(spark, data_dir).select("report_id", "is_holiday")


def clamp_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each report's volume to a non-negative integer."""
    reports_df = _load_distinct_reports(spark, data_dir, "raw_volume")
    return reports_df.select(
        "report_id", volume.clamp_volume("raw_volume").alias("volume")
    )


def congestion_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's congestion level with its colour, symbol and travel advice."""
    return clamp_volume(spark, data_dir).withColumns(volume.level_columns("volume"))


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly congestion map, with circles for known volumes and gray markers otherwise."""
    latest_df = materialize(
        slots.get_latest_slot_volumes(load(spark, data_dir, "sensor_feed"))
    )
    # Safe to collect: a year of reports has at most 8,784 distinct hours.
    hour_rows = latest_df.select(clock.to_epoch_hour("reading_ts")).distinct().collect()
    epoch_hours = long_array(sorted(hour for (hour,) in hour_rows))
    # Descriptions can be long, so join them last to avoid shuffling a copy for every hour.
    locations_df = load(spark, data_dir, "locations")
    grid_df = slots.join_to_hourly_grid(
        latest_df, locations_df.select("location_id"), epoch_hours
    )
    marker_cols = volume.marker_columns("location_name", "traffic_volume")
    return lookup_join(grid_df, locations_df, ["location_id"], ["reading_ts"]).select(
        "reading_ts",
        "location_id",
        "latitude",
        "longitude",
        *[column.alias(name) for name, column in marker_cols.items()],
        F.when(F.col("traffic_volume").isNotNull(), F.col("description")).alias(
            "description"
        ),
    )


def _load_distinct_reports(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    """Load ``report_id`` and one column. Redeliveries are exact copies and deduplicate map-side."""
    return load(spark, data_dir, "sensor_feed").select("report_id", column).distinct()
