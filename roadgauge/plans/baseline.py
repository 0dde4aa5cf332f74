"""Apply the rule-based baseline to the archive as a benchmark for trained models."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.accuracy import error_measures, grade
from roadgauge.functions.baseline import band_factor, band_name
from roadgauge.models.calibration import calibrate
from roadgauge.operators.context import attach_baseline
from roadgauge.operators.slots import observed
from roadgauge.operators.summaries import group_by_sections
from roadgauge.sources.schemas import READING_KEY
from roadgauge.sources.tables import load


def daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's time-of-day band and the band's low and high traffic multipliers."""
    return load(spark, data_dir, "readings").select(
        "reading_id",
        band_name("hour_of_day").alias("band"),
        band_factor("hour_of_day", "low").cast("double").alias("low_factor"),
        band_factor("hour_of_day", "high").cast("double").alias("high_factor"),
    )


def expected_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's expected volume and bounds, and whether its volume is within them."""
    in_range = F.col("traffic_volume").between(
        F.col("lower_bound"), F.col("upper_bound")
    )
    return _load_with_baseline(spark, data_dir).select(
        "reading_id",
        "expected",
        "lower_bound",
        "upper_bound",
        in_range.alias("in_range"),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and grade the baseline against observed volumes, overall and per location."""
    readings = observed(_load_with_baseline(spark, data_dir))
    grouped = group_by_sections(readings, {"location": F.col("location_id")})
    return _compute_graded_metrics(grouped).filter("row_count > 0 OR section = 'all'")


def grade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the baseline per time-of-day band to show the hours where it performs poorly."""
    readings = observed(_load_with_baseline(spark, data_dir))
    return _compute_graded_metrics(
        readings.groupBy(band_name("hour_of_day").alias("band"))
    ).filter("row_count > 0")


def calibrate_baseline_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline's base traffic and multipliers to the archive."""
    return calibrate(load(spark, data_dir, "readings"))


def _load_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = load(spark, data_dir, "readings")
    locations = load(spark, data_dir, "locations")
    return attach_baseline(readings, locations, READING_KEY)


def _compute_graded_metrics(grouped: GroupedData) -> DataFrame:
    metrics = grouped.agg(*error_measures("traffic_volume", "expected"))
    return metrics.withColumn("grade", grade("r2"))
