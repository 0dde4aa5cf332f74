"""Congestion reports by location and time, computed from the archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgauge.functions.baseline import is_rush_hour
from roadgauge.functions.volume import HIGH_THRESHOLD, traffic_level
from roadgauge.models.profiles import cluster_profiles, build_working_day_profiles
from roadgauge.operators import spatial
from roadgauge.operators.ordering import compute_exact_medians
from roadgauge.operators.runs import find_high_traffic_runs
from roadgauge.operators.slots import SLOT_KEYS, observed, compute_slot_means
from roadgauge.operators.summaries import volume_aggregates
from roadgauge.sources.scratch import materialize
from roadgauge.sources.tables import load

NUM_PEAK_HOURS = 3
DETOUR_RADIUS_M = 1_000
ZONE_LINK_M = 500


def congested_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's name, volume statistics and congestion level by mean volume."""
    high_share = F.avg((F.col("traffic_volume") >= HIGH_THRESHOLD).cast("int")).alias(
        "high_share"
    )
    readings = load(spark, data_dir, "readings")
    location_stats = readings.groupBy("location_id").agg(
        *volume_aggregates(), high_share
    )
    return location_stats.join(
        load(spark, data_dir, "locations"), "location_id", "left"
    ).select(
        "location_id",
        "location_name",
        "mean_volume",
        "min_volume",
        "max_volume",
        traffic_level("mean_volume").alias("traffic_level"),
        "high_share",
    )


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median volume and level per location and hour of week on non-event days."""
    non_event_readings = load(spark, data_dir, "readings").filter("is_major_event = 0")
    group_keys = ["location_id", "day_of_week", "hour_of_day"]
    medians = compute_exact_medians(non_event_readings, group_keys, "traffic_volume")
    return medians.withColumn(
        "traffic_level", traffic_level("median")
    ).withColumnsRenamed({"mean": "mean_volume", "median": "median_volume"})


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each location's peak hours on working days and days off; flag assumed rush hours."""
    non_event_readings = observed(load(spark, data_dir, "readings")).filter(
        "is_major_event = 0"
    )
    hourly_means = non_event_readings.groupBy(
        "location_id", "is_holiday", "hour_of_day"
    ).agg(F.avg("traffic_volume").alias("mean_volume"))
    rank_window = Window.partitionBy("location_id", "is_holiday")
    rank = F.row_number().over(
        rank_window.orderBy(F.desc("mean_volume"), "hour_of_day")
    )
    return hourly_means.select(
        "location_id",
        "is_holiday",
        rank.alias("peak_rank"),
        "hour_of_day",
        "mean_volume",
        is_rush_hour("hour_of_day").alias("is_rush_hour"),
    ).filter(F.col("peak_rank") <= NUM_PEAK_HOURS)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive high-traffic hours per location, with their duration and peak."""
    return find_high_traffic_runs(_load_hourly_volumes(spark, data_dir))


def quieter_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each congested slot, find the nearest uncongested location in the same hour."""
    locations = load(spark, data_dir, "locations")
    hourly = _load_hourly_volumes(spark, data_dir)
    hourly = materialize(
        hourly.join(spatial.positions(locations), "location_id", "left_semi")
    )
    is_high = F.col("volume") >= HIGH_THRESHOLD
    congested = hourly.filter(is_high)
    uncongested = hourly.filter(~is_high)
    nearest = spatial.find_nearest_slots(
        congested, uncongested, locations, DETOUR_RADIUS_M, k=1
    )
    return congested.join(nearest, SLOT_KEYS, "left").withColumnsRenamed(
        {"other_id": "alternative_id", "other_volume": "alternative_volume"}
    )


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbouring locations that are congested in the same hour into connected zones."""
    congested = _load_hourly_volumes(spark, data_dir).filter(
        F.col("volume") >= HIGH_THRESHOLD
    )
    zones = spatial.assign_connected_zones(
        congested, load(spark, data_dir, "locations"), ZONE_LINK_M
    )
    return zones.select("reading_ts", "location_id", "zone_id", "zone_size")


def location_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by working-day profile to show where one rush-hour pattern fits poorly."""
    return cluster_profiles(
        build_working_day_profiles(load(spark, data_dir, "readings"))
    )


def _load_hourly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_slot_means(observed(load(spark, data_dir, "readings"))).drop(
        "row_count"
    )
