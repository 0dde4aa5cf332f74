"""Streaming congestion metrics: the latest level and a rolling mean per location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.clock import to_epoch_day, truncate_to_hour, add_hours
from roadgauge.functions.volume import clamp_volume, traffic_level
from roadgauge.operators.history import REPORT_ORDER
from roadgauge.operators.slots import filter_reports_with_volume
from roadgauge.sources.schemas import REPORT_KEY
from roadgauge.sources.scratch import resolve_output_dir
from roadgauge.sources.tables import load
from roadgauge.streaming.job import ForeachBatchJob

WINDOW_HOURS = 3
WINDOW = ["location_id", "window_start"]


class LiveCongestion(ForeachBatchJob):
    """Maintain a status table with each registered location's latest volume and congestion level.

    The state holds one report per location. Each micro-batch emits only the locations it affects.
    """

    output_mode = "update"

    SCHEMA = (
        "location_id string, location_name string, hour_ts timestamp_ntz, report_id bigint, "
        "traffic_volume bigint, traffic_level string, received_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str, locations: DataFrame) -> None:
        super().__init__(spark, path)
        self._locations = locations
        version_cols = ["hour_ts", *REPORT_ORDER]
        self._status = self.revisions(
            "status", self.SCHEMA, F.lit(0), ["location_id"], version_cols
        )

    def plan(self, reports_df: DataFrame) -> DataFrame:
        report_struct = F.struct(
            truncate_to_hour("reading_ts").alias("hour_ts"),
            "received_at",
            "report_id",
            clamp_volume("raw_volume").alias("traffic_volume"),
        )
        latest_df = (
            filter_reports_with_volume(reports_df)
            .groupBy("location_id")
            .agg(F.max(report_struct).alias("latest"))
        )
        return latest_df.select("location_id", "latest.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.join(
            self._locations.select("location_id", "location_name"), "location_id"
        )
        self._status.append(
            updates_df.withColumn("traffic_level", traffic_level("traffic_volume"))
        )

    def result(self) -> DataFrame:
        return self._status.current().drop("received_at")


class RollingCongestion(ForeachBatchJob):
    """Aggregate three-hour sliding windows per location, revising them for arbitrarily late reports.

    The state holds the report IDs seen and each window's aggregates. Each micro-batch emits only the
    windows it affects. Report counts only grow, so the revision with the highest is the latest.
    """

    output_mode = "update"

    SCHEMA = (
        "location_id string, window_start timestamp_ntz, reports bigint, mean_volume double, "
        "max_volume bigint, traffic_level string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        epoch_day = to_epoch_day("window_start")
        self._windows = self.revisions(
            "windows", self.SCHEMA, epoch_day, WINDOW, ["reports"]
        )

    def plan(self, reports_df: DataFrame) -> DataFrame:
        volume = clamp_volume("raw_volume")
        hour = truncate_to_hour("reading_ts")
        window_starts = F.array(
            [add_hours(hour, -offset) for offset in range(WINDOW_HOURS)]
        )
        return (
            filter_reports_with_volume(reports_df)
            .dropDuplicates(REPORT_KEY)
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(WINDOW)
            .agg(
                F.count("*").alias("reports"),
                F.avg(volume).alias("mean_volume"),
                F.max(volume).alias("max_volume"),
            )
            .withColumn("traffic_level", traffic_level("mean_volume"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.append(batch_df)

    def result(self) -> DataFrame:
        return self._windows.current()


def stream_live_congestion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each location's latest volume and congestion level as reports arrive."""
    path = resolve_output_dir(spark, output, "live")
    return LiveCongestion(spark, path, load(spark, data_dir, "locations")).replay(
        data_dir
    )


def stream_rolling_congestion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Smooth noisy reports into a three-hour rolling mean and congestion level per location."""
    return RollingCongestion(
        spark, resolve_output_dir(spark, output, "rolling")
    ).replay(data_dir)
