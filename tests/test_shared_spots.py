"""Tests for spatial nearest-neighbour search when several locations share coordinates."""

from roadgauge.operators import spatial
from roadgauge.operators.spatial import find_nearest_slots
from roadgauge.session import create_small_df
from tests.tables import at
from tests.work import capture_materialized_tables


def test_duplicate_coordinates_do_not_force_ranking_all_candidates(spark, monkeypatch):
    location_rows = [*[(site, 33.0, -42.0) for site in "ABCDE"], ("F", 33.001, -42.0)]
    locations_df = create_small_df(
        spark, location_rows, "location_id string, latitude double, longitude double"
    )
    schema = "location_id string, reading_ts timestamp_ntz, volume double"
    slots_df = create_small_df(spark, [(site, at(0), 1.0) for site in "BCDEF"], schema)
    materialized = capture_materialized_tables(monkeypatch)
    nearest_df = find_nearest_slots(slots_df, slots_df, locations_df, 500, k=1).select(
        "location_id", "other_id"
    )
    assert dict(nearest_df.collect()) == dict(zip("BCDEF", "CBBBB"))
    assert not any("row_number" in plan for *_, plan in materialized)


def test_candidate_cubes_exclude_empty_cubes(spark):
    location_rows = [("A", 33.0, -42.0), ("B", 33.0, -42.0), ("C", 34.0, -42.0)]
    locations_df = create_small_df(
        spark, location_rows, "location_id string, latitude double, longitude double"
    )
    candidates = spatial._explode_candidate_cubes(
        spatial.positions(locations_df), 500
    ).collect()
    assert sorted(row.location_id for row in candidates) == ["A", "B", "C"]
