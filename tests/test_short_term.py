"""Tests for pairing each reading with its forecast horizons."""

import pytest

from roadgauge.models.short_term import forecast_hours
from roadgauge.operators.context import Calendars
from roadgauge.operators.slots import get_hour_range
from roadgauge.session import create_small_df
from tests.tables import at
from tests.work import capture_materialized_tables


def test_history_is_not_materialized_per_horizon(spark, empty_dir, monkeypatch):
    rows = [("A", at(hour), 100) for hour in range(20) if hour != 17]
    schema = "location_id string, reading_ts timestamp_ntz, traffic_volume bigint"
    slots_df = create_small_df(spark, rows, schema)
    materialized = capture_materialized_tables(monkeypatch)
    calendars = Calendars.from_folder(spark, empty_dir)
    forecasts = sorted(
        forecast_hours(
            slots_df, calendars, get_hour_range(slots_df)[16], [1, 2, 3]
        ).collect()
    )
    assert [row.actual_volume for row in forecasts] == [
        None,
        100,
        100,
        100,
        *[None] * 5,
    ]
    assert [row.predicted_volume for row in forecasts] == pytest.approx(
        [100] * 9, abs=0.01
    )
    assert max(
        count for columns, count, _ in materialized if "origin_ts" in columns
    ) == len(rows)
