"""Tests for aggregating combined readings to one row per location and hour."""

from roadgauge.plans.archive import _aggregate_hourly
from roadgauge.session import create_small_df
from tests.tables import at
from tests.work import capture_materialized_tables


def test_computes_counts_and_medians_in_single_pass(spark, monkeypatch):
    volumes_by_location = {
        "A": [10, 10, 10, 21, None, -1],
        "B": [3, 1, 9],
        "C": [None],
        "D": [-1],
    }
    rows = [
        (location_id, at(0), volume, "implausible_volume" if volume == -1 else None)
        for location_id, volumes in volumes_by_location.items()
        for volume in volumes
    ]
    schema = "location_id string, reading_ts timestamp_ntz, traffic_volume bigint, reason string"
    materialized_tables = capture_materialized_tables(monkeypatch)
    hourly_df = _aggregate_hourly(create_small_df(spark, rows, schema)).orderBy(
        "location_id"
    )
    actual = hourly_df.select(
        "traffic_volume", "source_rows", "implausible_rows"
    ).collect()
    assert actual == [(15, 6, 1), (3, 3, 0), (None, 1, 0), (None, 1, 1)]
    assert not any("Join" in plan for *_, plan in materialized_tables)
