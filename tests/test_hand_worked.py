"""Test reports against manually calculated results for a minimal road network."""

from datetime import date

import pytest

from roadgauge import catalog
from roadgauge.operators import sampling
from tests.compare import assert_same_rows
from tests.tables import at, make_reading, write_data_dir

EVENT = {"is_major_event": 1, "weather_condition": "Rainy"}
TABLES = {
    "locations": [("A", "Ring"), ("B", "Bridge"), ("C", "Bridge")],
    "readings": [
        make_reading(0, "B", at(1), 101),
        make_reading(1, "A", at(0), 100),
        make_reading(2, "A", at(0), None),
        make_reading(3, "A", at(24), 301, **EVENT),
        make_reading(4, "B", at(24), 302, **EVENT),
        make_reading(5, "B", at(25), None, is_major_event=1, weather_condition=None),
    ],
    "sensor_feed": [
        (1, "A", at(0.5), 1.0, at(1)),
        (1, "A", at(0.5), 1.0, at(1)),
        (2, "A", at(25), 1.0, at(26)),
        (3, "A", None, 1.0, at(26)),
    ],
    "scenarios": [
        (1, at(0), date(2024, 3, 9), 9, "Ring", "Rainy", True, None),
        (2, at(0), date(2024, 1, 5), 24, "Bridge", "Clear", False, True),
        (3, at(0), None, 0, "ring", None, None, None),
    ],
    "hourly_weather": [(at(0), "Foggy")],
    "event_days": [(date(2024, 1, 2), "Fair"), (date(2024, 1, 2), "Match")],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_data_dir(tmp_path_factory.mktemp("tiny"), **TABLES)
    return lambda job_name: catalog.jobs()[job_name](spark, data_dir).collect()


def test_hourly_grid_covers_two_full_days_for_three_locations(run):
    observed = {("A", 0): (2, 100.0), ("B", 1): (1, 101.0), ("A", 24): (1, 301.0)}
    observed |= {("B", 24): (1, 302.0), ("B", 25): (1, None)}
    slots = [(site, hour) for site in "ABC" for hour in range(48)]
    expected = [
        (site, at(hour), *observed.get((site, hour), (0, None))) for site, hour in slots
    ]
    assert_same_rows(run("hourly_grid"), expected)


def test_preview_excludes_last_reading(run):
    assert sorted(row.reading_id for row in run("preview_readings")) == [0, 1, 2, 3, 4]


def test_missingness_report_counts_masked_rows_and_existing_nulls(run):
    masked_ids = {row.reading_id for row in run("mask_exact") if row.masked}
    missing_count = len(masked_ids | {2, 5})
    missing_pct = {2: 33.3, 3: 50.0, 4: 66.7}[missing_count]
    assert len(masked_ids) == 2
    assert run("missingness_report") == [
        (6, 4, missing_count, missing_pct, 6 - missing_count)
    ]


def test_bernoulli_mask_count_is_within_six_standard_deviations(spark):
    masked_count = (
        sampling.mask_bernoulli(spark.range(60_000), "id", ["id"])
        .filter("masked")
        .count()
    )
    assert abs(masked_count - 24_000) <= 6 * 120
