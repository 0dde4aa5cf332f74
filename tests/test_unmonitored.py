"""Tests for forecasting unmonitored locations from other locations' traffic volumes."""

import pytest

from roadgauge.models.unmonitored import forecast_unmonitored
from tests.compare import get_executed_plan


def test_forecast_grid_avoids_per_effect_window_sort(spark):
    locations_df = spark.range(1, 4).selectExpr(
        "string(id) as location_id", "id * 100 as base_traffic"
    )
    readings_df = locations_df.selectExpr(
        "location_id",
        "2 * base_traffic as traffic_volume",
        "'Clear' as weather_condition",
        *[f"0 as {name}" for name in ("hour_of_day", "is_holiday", "is_major_event")],
    )
    forecasts_df = forecast_unmonitored(readings_df, locations_df)
    rows = forecasts_df.collect()
    expected = [200 * int(row.location_id) for row in rows]
    assert len(rows) == 3 * 384
    assert [row.predicted_volume for row in rows] == pytest.approx(expected)
    assert "Window" not in get_executed_plan(forecasts_df)
