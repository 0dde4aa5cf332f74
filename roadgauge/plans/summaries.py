"""Summary reports on the readings table: size, volume statistics, and weather and event impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.operators import summaries
from roadgauge.operators.slots import observed
from roadgauge.sources.tables import load

QUANTILES = {"p50": 0.5, "p85": 0.85, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def readings_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings in one table: overall and by location, weather and event flag."""
    return summaries.summary_report(load(spark, data_dir, "readings"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and the minimum and maximum volume."""
    return summaries.dataset_profile(load(spark, data_dir, "readings"))


def stats_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum volume for each location."""
    return summaries.stats_by_location(load(spark, data_dir, "readings"))


def mean_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean volume for each non-null weather condition."""
    return summaries.mean_by_weather(load(spark, data_dir, "readings"))


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide mean volume with and without a major event."""
    return summaries.event_impact(load(spark, data_dir, "readings"))


def event_period_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct hours and days with a major event."""
    return summaries.event_period_count(load(spark, data_dir, "readings"))


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings."""
    return summaries.preview_readings(load(spark, data_dir, "readings"))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume percentiles per location and overall, to validate the level thresholds."""
    readings = observed(load(spark, data_dir, "readings"))
    percentiles = F.percentile_approx(
        "traffic_volume", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return summaries.group_by_sections(
        readings, {"location": F.col("location_id")}
    ).agg(
        F.count("present").alias("observed_rows"),
        *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )
