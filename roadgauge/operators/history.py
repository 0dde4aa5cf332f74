"""Tables updated incrementally from the feed, including late-arriving reports and corrections.

All tables are partitioned by reading date, so a load reads only the affected partitions. Writes
are append-only: changed rows are appended and existing rows are never rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadgauge.functions.clock import to_epoch_day, truncate_to_hour
from roadgauge.functions.columns import first_match
from roadgauge.functions.volume import clamp_volume
from roadgauge.operators.slots import SLOT_KEYS, last_reports, filter_reports_with_slot
from roadgauge.sources import filesystem
from roadgauge.sources.journal import Journal
from roadgauge.sources.loads import LOADS, Load, arrived_on, cut_loads, daily_tallies
from roadgauge.sources.revisions import Revisions
from roadgauge.sources.schemas import SCHEMAS

# Deduplication order: each slot keeps the report that sorts last by these columns.
REPORT_ORDER = ["received_at", "report_id"]


class LatestReports:
    """The latest report for each slot across all loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        day = to_epoch_day("reading_ts")
        self.table = Revisions(
            spark, path, SCHEMAS["sensor_feed"], day, SLOT_KEYS, REPORT_ORDER
        )

    def merge(self, reports: DataFrame) -> set[int]:
        """Upsert reports and return the affected days. Idempotent and order-independent."""
        days = self.table.days_of(filter_reports_with_slot(reports))
        if days:
            self.table.append(last_reports(reports))
        return days


class VolumeHistory:
    """One volume per slot, bootstrapped from the archive and updated from the feed.

    Each row stores both the archived volume and the latest report. The result is therefore the
    same regardless of how the feed is batched into loads or which loads are replayed.
    """

    SCHEMA = (
        "location_id string, reading_ts timestamp_ntz, traffic_volume bigint, outcome string, "
        "archived struct<volume: bigint>, "
        "report struct<received_at: timestamp_ntz, report_id: bigint, volume: bigint>"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Revisions(
            spark, path, self.SCHEMA, to_epoch_day("reading_ts"), SLOT_KEYS, ["report"]
        )

    def start_from(self, readings: DataFrame) -> None:
        """Bootstrap the table with the latest reading per slot, unless already initialized."""
        if not filesystem.exists(self.table.spark, f"{self.table.path}/_SUCCESS"):
            by_slot = readings.withColumn(
                "reading_ts", truncate_to_hour("reading_ts")
            ).groupBy(SLOT_KEYS)
            latest = by_slot.agg(
                F.struct(F.max_by("traffic_volume", "reading_id").alias("volume"))
            )
            self._store(
                latest.toDF(*SLOT_KEYS, "archived").withColumn("report", F.lit(None))
            )

    def merge(self, reports: DataFrame) -> None:
        """Upsert reports, inserting new slots and updating those with a newer report.

        A null volume never overwrites the archived one. ``outcome`` records how each row differs
        from the archive.
        """
        days = self.table.days_of(filter_reports_with_slot(reports))
        report_struct = F.struct(
            *REPORT_ORDER, clamp_volume("raw_volume").alias("volume")
        )
        updates = last_reports(reports).select(
            *SLOT_KEYS, report_struct.alias("newest")
        )
        joined = updates.join(self.table.current(days), SLOT_KEYS, "left")
        changed = joined.filter("report is null or report < newest")
        self._store(changed.withColumn("report", F.col("newest")))

    def volumes(self) -> DataFrame:
        """Return the current volume and ``outcome`` for each slot."""
        return self.table.current().drop("archived", "report")

    def _store(self, df: DataFrame) -> None:
        report = F.col("report").cast(
            StructType.fromDDL(self.SCHEMA)["report"].dataType
        )
        volume = F.coalesce(report["volume"], "archived.volume")
        outcome = first_match(
            [
                (F.isnull("archived"), "inserted"),
                (~volume.eqNullSafe(F.col("archived.volume")), "updated"),
            ],
            "kept",
        )
        self.table.append(
            df.withColumns({"traffic_volume": volume, "outcome": outcome})
        )


class DailySummary:
    """Daily aggregates per location: reported and observed hours, total and peak volume."""

    SCHEMA = (
        "location_id string, reading_date date, reported_hours int, observed_hours int, "
        "total_volume bigint, max_volume bigint, revision bigint"
    )
    KEY = ("location_id", "reading_date")

    def __init__(self, spark: SparkSession, path: str) -> None:
        day = to_epoch_day("reading_date")
        self.table = Revisions(
            spark, f"{path}/summary", self.SCHEMA, day, self.KEY, ["revision"]
        )
        self._slots = LatestReports(spark, f"{path}/last_reports")
        self._loads = Journal(spark, f"{path}/loads")

    def catch_up(self, feed: DataFrame, num_loads: int = LOADS) -> None:
        """Resume any interrupted loads, then process new data incrementally.

        New data is detected by comparing each arrival day's tally with the checkpoint, so
        late-arriving files are ingested regardless of their ``received_at``.
        """
        checkpoint = self._loads.latest()
        self._finish(feed, checkpoint)
        tallies = daily_tallies(feed, "received_at", "report_id")
        previous = checkpoint.get("tallies", {})
        if changed_days := [
            day for day, tally in tallies.items() if tally != previous.get(day)
        ]:
            pending = cut_loads(
                arrived_on(feed, "received_at", changed_days), "received_at", num_loads
            )
            checkpoint = {"tallies": tallies, "days": changed_days, "pending": pending}
            self._loads.append(checkpoint)
            self._finish(feed, checkpoint)

    def _finish(self, feed: DataFrame, checkpoint: dict) -> None:
        while checkpoint.get("pending"):
            changed = arrived_on(feed, "received_at", checkpoint["days"])
            self.apply(
                Load(*checkpoint["pending"].pop(0)).select(changed, "received_at")
            )
            self._loads.append(checkpoint)

    def apply(self, reports: DataFrame) -> None:
        """Recompute the summary for each location and date affected by these reports."""
        days = self._slots.merge(reports)
        if not days:
            return
        volume = clamp_volume("raw_volume")
        date = F.col("reading_ts").cast("date").alias("reading_date")
        affected_keys = (
            filter_reports_with_slot(reports).select("location_id", date).distinct()
        )
        revision = (
            self.table.current(days).agg(F.zeroifnull(F.max("revision"))).first()[0] + 1
        )
        summary = (
            self._slots.table.current(days)
            .groupBy("location_id", date)
            .agg(
                F.count("*").alias("reported_hours"),
                F.count(volume).alias("observed_hours"),
                F.sum(volume).alias("total_volume"),
                F.max(volume).alias("max_volume"),
            )
            .join(affected_keys, affected_keys.columns, "left_semi")
        )
        self.table.append(summary.withColumn("revision", F.lit(revision)))

    def rows(self) -> DataFrame:
        """Return the current summary."""
        return self.table.current().drop("revision")
