"""Test column expressions against manually calculated values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadgauge.functions import accuracy, clock, geo, volume
from roadgauge.session import create_small_df


def evaluate(spark, expression, data_type: str, values: list) -> list:
    df = create_small_df(spark, [[value] for value in values], f"x {data_type}")
    return [value for (value,) in df.select(expression).collect()]


def test_clamp_volume_truncates_and_nulls_invalid_values(spark):
    raw = [-3.7, 0.9, 299.9, -1e300, None, math.nan, math.inf, -math.inf, 1e300]
    assert (
        evaluate(spark, volume.clamp_volume("x"), "double", raw)
        == [0, 0, 299, 0] + [None] * 5
    )


def test_traffic_level_lower_bounds_are_inclusive(spark):
    levels = evaluate(
        spark, volume.traffic_level("x"), "double", [299.9, 300, 599, 600]
    )
    assert levels == [
        "Low Traffic",
        "Moderate Traffic",
        "Moderate Traffic",
        "High Traffic",
    ]


def test_traffic_level_is_null_for_missing_volume(spark):
    assert evaluate(spark, volume.traffic_level("x"), "double", [None, math.nan]) == [
        None,
        None,
    ]


def test_level_thresholds_are_configurable(spark):
    marker = volume.level_columns("x", thresholds=(10, 20))["marker"]
    assert evaluate(spark, marker, "int", [9, 10, 20]) == ["green", "orange", "red"]


def test_marker_columns_with_and_without_volume(spark):
    marker = F.struct(*volume.marker_columns(F.lit("Cross"), "x").values())
    assert [tuple(row) for row in evaluate(spark, marker, "bigint", [601, None])] == [
        ("red", "#EF4444", 300.5, "Cross: 601 vehicles/hr"),
        ("gray", None, None, "Cross"),
    ]


@pytest.mark.parametrize(
    ("values", "mean"), [([2, 3], 2), ([3, 4], 4), ([10, None], 10)]
)
def test_rounded_mean_rounds_half_to_even(spark, values, mean):
    assert evaluate(spark, volume.rounded_mean("x"), "bigint", values) == [mean]


def test_hour_in_session_timezone_dst_gap_is_preserved(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    expected = [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23), None]
    assert (
        evaluate(spark, clock.truncate_to_hour("x"), "timestamp_ntz", timestamps)
        == expected
    )
    round_trip = clock.from_epoch_hour(clock.to_epoch_hour("x"))
    assert evaluate(spark, round_trip, "timestamp_ntz", timestamps) == expected


def test_week_starts_on_monday(spark):
    fields = F.array(*clock.calendar_columns("x").values())
    timestamps = [datetime(2024, 1, 1, 9), datetime(2024, 3, 31, 23)]
    assert evaluate(spark, fields, "timestamp_ntz", timestamps) == [
        [9, 0, 1],
        [23, 6, 3],
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(100, 110), (200, 190), (300, 330), (400, 400)],
            (4, 12.5, math.sqrt(275), 0.978),
        ),
        ([(5, 5), (5, 5), (9, None), (None, 1)], (2, 0, 0, 1)),
        ([(5, 4), (5, 6)], (2, 1, 1, 0)),
        ([], (0, None, None, None)),
    ],
)
def test_error_measures(spark, pairs, expected):
    df = create_small_df(spark, pairs, "actual bigint, predicted double")
    metrics = df.agg(*accuracy.error_measures("actual", "predicted")).first()
    assert tuple(metrics) == pytest.approx(expected)


def test_grade_lower_bounds_are_exclusive(spark):
    grades = evaluate(spark, accuracy.grade("x"), "double", [0.851, 0.85, 0.701, 0.70])
    assert grades == ["excellent", "good", "good", "needs tuning"]


def test_great_circle_distances(spark):
    distance_col = geo.haversine_distance_m(F.lit(0.0), F.lit(179.5), F.lit(0.0), "x")
    metres_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    distances = evaluate(spark, distance_col, "double", [179.5, -179.5, -0.5, None])
    assert distances == pytest.approx(
        [0, metres_per_degree, 180 * metres_per_degree, None]
    )
