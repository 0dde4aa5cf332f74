"""Tests for the hourly grid built from time slots bucketed by location."""

from unittest import mock

import pyarrow.parquet as pq

from roadgauge.operators.slots import fill_missing_hours, get_hour_range
from roadgauge.plans import quality
from roadgauge.session import create_small_df
from tests.compare import get_executed_plan
from tests.tables import at, make_reading, write_data_dir


def test_only_locations_table_is_shuffled(shuffling_spark, small_dir):
    plan = get_executed_plan(quality.hourly_grid(shuffling_spark, small_dir))
    before_exchange, after_exchange = plan.split("Exchange")
    assert "SortMergeJoin" in before_exchange and "Bucketed: true" in after_exchange
    assert "row_count" not in after_exchange.splitlines()[1]
    assert shuffling_spark.catalog.listTables() == []


def test_hot_location_does_not_skew_bucket_sizes(spark, tmp_path):
    sites = [f"site-{n}" for n in range(200)] + ["hub"] * 100
    slots = [(site, at(hour)) for site in sites for hour in range(24)]
    rows = [make_reading(n, *slot, 1) for n, slot in enumerate(slots)]
    quality.stored_slots(
        spark, write_data_dir(tmp_path, readings=rows), f"{tmp_path}/out"
    )
    sizes = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("out/*/*.parquet")
    ]
    assert (len(sizes), sum(sizes)) == (8, 201 * 24)
    assert max(sizes) < 1.5 * sum(sizes) / 8


def test_stored_slots_are_reused_across_sessions_until_readings_change(spark, tmp_path):
    def get_mean_volumes(session) -> list[float]:
        grid_df = quality.hourly_grid(
            session, f"{tmp_path}/data", f"{tmp_path}/it's here"
        )
        return [row.mean_volume for row in grid_df.filter("row_count > 0").collect()]

    def write_inputs(volume: int) -> None:
        locations = [{"location_id": site, "location_name": site} for site in "ABC"]
        rows = [make_reading(n, site, at(n), volume) for n, site in enumerate("ABC")]
        write_data_dir(tmp_path / "data", locations=locations, readings=rows)

    write_inputs(5)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert get_mean_volumes(spark) == [5] * 3
    with mock.patch.object(quality, "write_bucketed") as mock_write:
        assert get_mean_volumes(other_session) == [5] * 3
    mock_write.assert_not_called()
    write_inputs(900)
    assert get_mean_volumes(other_session) == [900] * 3


def test_slots_outside_hour_range_are_excluded(spark):
    rows = [("A", at(hour), hour) for hour in (0, 2, 9)]
    slots_df = create_small_df(
        spark, rows, "location_id string, reading_ts timestamp_ntz, volume int"
    )
    grid_df = fill_missing_hours(
        slots_df,
        slots_df.select("location_id").distinct(),
        get_hour_range(slots_df)[1:4],
    )
    assert grid_df.collect() == [
        ("A", at(1), None),
        ("A", at(2), 2),
        ("A", at(3), None),
    ]
