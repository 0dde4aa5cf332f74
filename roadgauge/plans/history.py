"""Incremental jobs. Rerun with the same ``output`` to resume from the stored state."""

from pyspark.sql import DataFrame, SparkSession

from roadgauge.operators.history import DailySummary, VolumeHistory
from roadgauge.sources.scratch import resolve_output_dir
from roadgauge.sources.tables import load


def upsert_feed_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected reports into the stored table of hourly volumes."""
    history = VolumeHistory(spark, resolve_output_dir(spark, output, "history"))
    history.start_from(load(spark, data_dir, "readings"))
    history.merge(load(spark, data_dir, "sensor_feed"))
    return history.volumes()


def incremental_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily summary per location, including late data and corrections."""
    summary = DailySummary(spark, resolve_output_dir(spark, output, "daily-summary"))
    summary.catch_up(load(spark, data_dir, "sensor_feed"))
    return summary.rows()
