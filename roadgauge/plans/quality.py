"""Data quality reports for the historical readings and the live sensor feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.clock import calendar_columns, to_epoch_hour, add_hours
from roadgauge.functions.columns import is_finite, safe_divide
from roadgauge.operators import slots
from roadgauge.operators.audit import audit_readings
from roadgauge.operators.context import Calendars
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.ordering import compute_exact_medians
from roadgauge.operators.runs import find_constant_runs, find_outage_runs
from roadgauge.operators.slots import SLOT_KEYS
from roadgauge.sources import filesystem
from roadgauge.sources.buckets import read_bucketed, write_bucketed
from roadgauge.sources.schemas import READING_KEY
from roadgauge.sources.scratch import materialize, resolve_output_dir
from roadgauge.sources.tables import load, table_path, write_table

LATE_AFTER_HOURS = 2
STUCK_AFTER_HOURS = 4
MEMORY_HOURS = (1, 24, 7 * 24, 30 * 24)
# A spike is at least SPIKE_FROM_RATIO times the median of MIN_COMPARABLE_ROWS or more comparable
# readings. The ratio is higher than an unlisted event could explain.
SPIKE_FROM_RATIO = 3
MIN_COMPARABLE_ROWS = 5
# HyperLogLog sketches with 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def stored_slots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return hourly mean volumes, bucketed by location for shuffle-free joins.

    Rows are aggregated to hourly slots first, so locations with many readings do not skew buckets.
    The table in ``output`` is reused until the readings change.
    """
    version = filesystem.fingerprint(spark, table_path(data_dir, "readings"))
    path = f"{resolve_output_dir(spark, output, 'grid')}/slots-{version}"
    if not filesystem.exists(spark, f"{path}/_SUCCESS"):
        hourly_df = slots.compute_slot_means(load(spark, data_dir, "readings"))
        write_bucketed(hourly_df, path, "location_id", ["reading_ts"])
    return read_bucketed(spark, path, slots.SLOT_MEANS_SCHEMA, "location_id")


def hourly_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return mean volumes on a dense location-hour grid, including hours with no readings."""
    hourly_df = stored_slots(spark, data_dir, output)
    locations_df = load(spark, data_dir, "locations").select("location_id")
    grid_df = slots.fill_missing_hours(
        hourly_df,
        locations_df,
        slots.expand_to_full_days(slots.get_hour_range(hourly_df)),
    )
    return grid_df.fillna({"row_count": 0}).select(
        *SLOT_KEYS, "row_count", F.col("volume").alias("mean_volume")
    )


def outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a registered location reported no volume."""
    readings_df = load(spark, data_dir, "readings")
    locations_df = load(spark, data_dir, "locations")
    return find_outage_runs(
        slots.compute_slot_means(readings_df),
        locations_df,
        slots.get_hour_range(readings_df),
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more consecutive hours in which a location's volume was constant."""
    hourly_df = slots.compute_slot_means(
        slots.observed(load(spark, data_dir, "readings"))
    )
    return find_constant_runs(hourly_df, STUCK_AFTER_HOURS)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely miscounts: readings far above their location's median for comparable hours."""
    readings_df = slots.observed(load(spark, data_dir, "readings"))
    group_keys = ["location_id", "hour_of_day", "is_holiday", "is_major_event"]
    medians_df = compute_exact_medians(readings_df, group_keys, "traffic_volume")
    medians_df = medians_df.filter(F.col("observed_rows") >= MIN_COMPARABLE_ROWS)
    medians_df = materialize(
        medians_df.select(*group_keys, F.col("median").alias("typical_volume"))
    )
    ratio = safe_divide("traffic_volume", "typical_volume").alias("ratio")
    ratios_df = lookup_join(
        readings_df, medians_df, group_keys, READING_KEY, "inner"
    ).select("reading_id", *SLOT_KEYS, "traffic_volume", "typical_volume", ratio)
    return ratios_df.filter(F.col("ratio") >= SPIKE_FROM_RATIO)


def readings_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings inconsistent with their timestamp or the location, calendar or weather data."""
    readings_df = load(spark, data_dir, "readings")
    locations_df = load(spark, data_dir, "locations")
    return audit_readings(
        readings_df, locations_df, Calendars.from_folder(spark, data_dir)
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that scoring could mishandle if state expired after 1 hour or 1, 7 or 30 days.

    ``late_requests`` counts requests first delivered more than the horizon after they were made,
    which could be dropped. ``late_retries`` counts requests retried more than the horizon after
    their first delivery, which could be double-counted.
    """
    requests = load(spark, data_dir, "request_deliveries").groupBy("request_id")
    requests = requests.agg(
        F.min("requested_at").alias("made"),
        F.min("delivered_at").alias("first"),
        F.max("delivered_at").alias("last"),
    )

    def count_late(arrival_col: str, reference_col: str) -> Column:
        return F.count_if(
            F.col(arrival_col) > add_hours(reference_col, F.col("horizon_hours"))
        )

    horizons_df = requests.withColumn(
        "horizon_hours", F.explode(F.lit(list(MEMORY_HOURS)))
    )
    return horizons_df.groupBy("horizon_hours").agg(
        F.count("*").alias("requests"),
        count_late("first", "made").alias("late_requests"),
        count_late("last", "first").alias("late_retries"),
    )


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability and missing, duplicate and late report counts per registered location."""
    feed_df = slots.filter_reports_with_slot(load(spark, data_dir, "sensor_feed"))
    has_volume = is_finite("raw_volume")
    is_late = F.col("received_at") > add_hours("reading_ts", LATE_AFTER_HOURS)
    agg_exprs = {
        "reports": F.count("*"),
        "redeliveries": F.sum(F.col("count") - 1),
        "missing_reports": F.count_if(~has_volume),
        "late_reports": F.count_if(is_late),
        "live_hours": F.max(has_volume.cast("long")),
    }
    delivery_counts_df = feed_df.groupBy(feed_df.columns).count()
    per_hour_df = delivery_counts_df.groupBy(
        "location_id", to_epoch_hour("reading_ts")
    ).agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    per_location_df = per_hour_df.groupBy("location_id").agg(
        *[F.sum(n).alias(n) for n in agg_exprs]
    )
    locations_df = load(spark, data_dir, "locations").select("location_id")
    health_df = locations_df.join(per_location_df, "location_id", "left").fillna(0)
    total_hours = len(slots.get_hour_range(feed_df))
    return health_df.withColumn(
        "availability", F.col("live_hours") / max(total_hours, 1)
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's live volumes with its historical mean for the same hour of week."""
    join_keys = ["location_id", "day_of_week", "hour_of_day"]
    baseline = slots.observed(load(spark, data_dir, "readings")).groupBy(join_keys)
    baseline = baseline.agg(F.avg("traffic_volume").alias("past"))
    latest_df = slots.observed(
        slots.get_latest_slot_volumes(load(spark, data_dir, "sensor_feed"))
    )
    joined_df = latest_df.withColumns(calendar_columns("reading_ts")).join(
        baseline, join_keys
    )
    means_df = joined_df.groupBy("location_id").agg(
        F.count("*").alias("compared_hours"),
        F.avg("traffic_volume").alias("feed_mean"),
        F.avg("past").alias("past_mean"),
    )
    return means_df.withColumn("drift_ratio", safe_divide("feed_mean", "past_mean"))


def approx_daily_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct locations and location-hours in the feed, per day and overall.

    HyperLogLog sketches are stored per day, and the overall row is computed by merging them.
    """
    reports_df = slots.filter_reports_with_volume(load(spark, data_dir, "sensor_feed"))
    key_hashes = {
        "location_count": F.xxhash64("location_id"),
        "location_hours": F.xxhash64("location_id", to_epoch_hour("reading_ts")),
    }
    daily_df = reports_df.groupBy(
        F.col("reading_ts").cast("date").cast("string").alias("period")
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_agg(expr, SKETCH_PRECISION).alias(name)
            for name, expr in key_hashes.items()
        ],
    )
    output = resolve_output_dir(spark, output, "coverage")
    daily_df = write_table(daily_df, f"{output}/daily_sketches")
    overall_df = daily_df.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in key_hashes],
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in key_hashes}
    return daily_df.unionByName(overall_df).withColumns(estimates)
