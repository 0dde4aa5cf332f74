"""Streaming alerts for out-of-range traffic volumes and location outages."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadgauge.functions.clock import to_epoch_day, from_epoch_hour, to_epoch_hour
from roadgauge.functions.columns import first_match
from roadgauge.functions.volume import clamp_volume
from roadgauge.operators.context import Calendars, attach_baseline
from roadgauge.operators.slots import filter_reports_with_volume
from roadgauge.sources.schemas import REPORT_KEY
from roadgauge.sources.scratch import resolve_output_dir
from roadgauge.sources.tables import load
from roadgauge.streaming.job import AppendOnlyJob, ForeachBatchJob

ALERT_AFTER_HOURS = 3

# The first and last active hour of an interval with no gap long enough to trigger an alert.
HourInterval = tuple[int, int]


class BaselineAlerts(AppendOnlyJob):
    """Emit an alert for each report whose volume is outside the rule-based baseline range.

    Deduplication runs after filtering, so the state holds only the IDs of reports that alerted.
    """

    TABLE = "alerts"
    SCHEMA = (
        "report_id bigint, location_id string, reading_ts timestamp_ntz, traffic_volume bigint, "
        "lower_bound bigint, upper_bound bigint, direction string"
    )

    def __init__(
        self, spark: SparkSession, path: str, locations: DataFrame, calendars: Calendars
    ) -> None:
        super().__init__(spark, path)
        self._locations = locations
        self._calendars = calendars

    def plan(self, reports_df: DataFrame) -> DataFrame:
        enriched_df = self._calendars.attach(
            filter_reports_with_volume(reports_df), REPORT_KEY
        )
        volume = clamp_volume("raw_volume")
        direction = first_match(
            [
                (volume < F.col("lower_bound"), "below"),
                (volume > F.col("upper_bound"), "above"),
            ]
        )
        return (
            attach_baseline(enriched_df, self._locations, REPORT_KEY)
            .withColumns({"traffic_volume": volume, "direction": direction})
            .where(F.isnotnull("direction"))
            .dropDuplicates(REPORT_KEY)
        )


class OutageAlerts(ForeachBatchJob):
    """Maintain one alert per gap of three or more hours in which a location reported no volume.

    Each location's state holds its intervals of active hours. A batch writes the gaps between them
    that are new, updated or withdrawn. The gap after the last interval is stored open-ended and
    extends to the latest active hour across all locations.
    """

    SCHEMA = (
        "location_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, withdrawn boolean, "
        "revision bigint"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        key_cols = ["location_id", "first_ts"]
        epoch_day = to_epoch_day("first_ts")
        self._alerts = self.revisions(
            "alerts", self.SCHEMA, epoch_day, key_cols, ["revision"]
        )

    def plan(self, reports_df: DataFrame) -> DataFrame:
        hours_df = filter_reports_with_volume(reports_df).select(
            "location_id", to_epoch_hour("reading_ts")
        )
        # Deduplicate so each group gets an hour only once, however many devices report the location.
        by_location = (
            hours_df.toDF("location_id", "hour").dropDuplicates().groupBy("location_id")
        )
        changes_df = by_location.applyInPandasWithState(
            _update_outage_state,
            "location_id string, first long, last long, withdrawn boolean, revision long",
            "revision long, firsts array<long>, lasts array<long>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        timestamp_cols = {
            "first_ts": from_epoch_hour("first"),
            "last_ts": from_epoch_hour("last"),
        }
        return changes_df.withColumns(timestamp_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.append(batch_df)

    def result(self) -> DataFrame:
        gaps_df = self._alerts.current().where("not withdrawn")
        first_hour = to_epoch_hour("first_ts")
        latest_active_hour = gaps_df.agg(F.max(first_hour) - 1).first()[0]
        last_hour = F.coalesce(to_epoch_hour("last_ts"), F.lit(latest_active_hour))
        alerts_df = gaps_df.select(
            "location_id",
            "first_ts",
            from_epoch_hour(last_hour).alias("last_ts"),
            (last_hour - first_hour + 1).cast("int").alias("lost_hours"),
            F.isnull("last_ts").alias("ongoing"),
        )
        return alerts_df.where(F.col("lost_hours") >= ALERT_AFTER_HOURS)


def stream_baseline_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag incoming reports outside the baseline for their location, hour, weather and day."""
    path = resolve_output_dir(spark, output, "alerts")
    locations_df = load(spark, data_dir, "locations")
    job = BaselineAlerts(
        spark, path, locations_df, Calendars.from_folder(spark, data_dir)
    )
    return job.replay(data_dir)


def stream_outage_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on three hours without a volume, and revise the alert if late reports fill the gap."""
    return OutageAlerts(spark, resolve_output_dir(spark, output, "outages")).replay(
        data_dir
    )


def _update_outage_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a location's new active hours into its state and emit the gaps that changed."""
    revision, *bounds = state.get if state.exists else (0, [], [])
    old_intervals = list(zip(*bounds))
    hours = [hour for batch in batches for hour in batch["hour"].tolist()]
    new_intervals = _merge_intervals([*old_intervals, *zip(hours, hours)])
    state.update((revision + 1, *map(list, zip(*new_intervals))))

    old_gaps = _find_gaps(old_intervals)
    new_gaps = _find_gaps(new_intervals)
    changed_starts = {start for start, _ in old_gaps.items() ^ new_gaps.items()}
    rows = [
        (*key, start, new_gaps.get(start), start not in new_gaps, revision)
        for start in changed_starts
    ]
    if rows:
        columns = ["location_id", "first", "last", "withdrawn", "revision"]
        yield pd.DataFrame(rows, columns=columns).astype({"last": "Int64"})


def _merge_intervals(intervals: list[HourInterval]) -> list[HourInterval]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start - merged[-1][1] <= ALERT_AFTER_HOURS:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _find_gaps(intervals: list[HourInterval]) -> dict[int, int | None]:
    """Map each gap's first missing hour to its last, or to None for the final, open-ended gap."""
    gap_ends = [start - 1 for start, _ in intervals[1:]] + [None]
    return {end + 1: gap_end for (_, end), gap_end in zip(intervals, gap_ends)}
