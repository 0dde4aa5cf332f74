"""Measure the traffic impact of major events and check the event calendar for completeness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.columns import safe_divide
from roadgauge.operators.context import flag_event
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.ordering import compute_exact_medians
from roadgauge.operators.slots import observed
from roadgauge.sources.schemas import READING_KEY
from roadgauge.sources.scratch import materialize
from roadgauge.sources.tables import load

# A day is a spike when network-wide volume reaches this multiple of the summed medians.
SPIKE_RATIO = 1.5


def event_uplift_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's event uplift, stratified by hour of day, holiday flag and weather."""

    def volume_for_flag(event_flag: int) -> Column:
        return F.when(
            F.col("is_major_event") == event_flag,
            F.col("traffic_volume").cast("double"),
        )

    readings = observed(load(spark, data_dir, "readings")).filter(
        F.isnotnull("weather_condition")
    )
    strata = readings.groupBy(
        "location_id", "hour_of_day", "is_holiday", "weather_condition"
    )
    matched_strata = strata.agg(
        F.count(volume_for_flag(1)).alias("rows"),
        F.sum(volume_for_flag(1)).alias("total"),
        F.avg(volume_for_flag(0)).alias("usual"),
    ).dropna(subset=["total", "usual"])
    location_means = matched_strata.groupBy("location_id").agg(
        F.sum("rows").alias("event_rows"),
        (F.sum("total") / F.sum("rows")).alias("event_mean"),
        (F.sum(F.col("usual") * F.col("rows")) / F.sum("rows")).alias("usual_mean"),
    )
    return location_means.withColumn("uplift", safe_divide("event_mean", "usual_mean"))


def event_day_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with network-wide traffic spikes and compare them with the event calendar."""
    readings = observed(load(spark, data_dir, "readings"))
    group_keys = ["location_id", "hour_of_day", "is_holiday"]
    medians = materialize(
        compute_exact_medians(readings, group_keys, "traffic_volume").select(
            *group_keys, "median"
        )
    )
    spike_ratio = safe_divide(
        F.sum(F.col("traffic_volume").cast("double")), F.sum("median")
    )
    daily_stats = (
        lookup_join(readings, medians, group_keys, READING_KEY)
        .groupBy(F.col("reading_ts").cast("date").alias("reading_ts"))
        .agg(F.count("*").alias("observed_rows"), spike_ratio.alias("spike_ratio"))
    )
    return flag_event(
        daily_stats, load(spark, data_dir, "event_days"), ["reading_ts"]
    ).select(
        F.col("reading_ts").alias("reading_date"),
        "observed_rows",
        "spike_ratio",
        F.coalesce(F.col("spike_ratio") >= SPIKE_RATIO, F.lit(False)).alias("detected"),
        (F.col("is_major_event") == 1).alias("listed"),
    )
