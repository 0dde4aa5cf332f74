"""Tests for spatial search over densely clustered locations and connected components of long chains."""

import random
from collections import defaultdict

import pytest

from roadgauge.operators import spatial
from roadgauge.operators.components import connected_components
from roadgauge.plans import congestion
from roadgauge.plans.common_sql import DISTANCES, HOURLY_VOLUMES
from roadgauge.session import create_small_df
from roadgauge.sources.tables import load
from tests.compare import assert_same_rows, connect_duckdb
from tests.tables import at, make_reading, write_data_dir


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with three equal groups of locations: metres apart, co-located and spread out."""
    rng = random.Random(3)

    def sample_point(latitude: float, spread_deg: float) -> tuple[float, float]:
        return latitude + rng.uniform(0, spread_deg), rng.uniform(0, spread_deg)

    points = [
        *[sample_point(50.02, 0.0004) for _ in range(200)],
        *[(50.0243, 0.001)] * 200,
        *[sample_point(50.0, 0.07) for _ in range(200)],
    ]
    rng.shuffle(points)
    locations = [(f"L{n}", f"L{n}", *point) for n, point in enumerate(points)]
    readings = [
        make_reading(hour * 1_000 + n, f"L{n}", at(hour), rng.choice(volumes))
        for hour, volumes in enumerate(
            [[None, 100, 700], [None] * 60 + [5], [900] * 60 + [5]]
        )
        for n in range(len(points))
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("crowded"), locations=locations, readings=readings
    )


def test_dense_locations_reduce_initial_search_radius(spark, crowded_dir, small_dir):
    def get_search_radii(data_dir: str) -> list[float]:
        return spatial._choose_search_radii(
            spatial.positions(load(spark, data_dir, "locations")), 2_000
        )

    assert get_search_radii(small_dir) == [2_000]
    assert get_search_radii(crowded_dir)[0] < 50


def test_dense_congestion_zones_match_flood_fill(spark, crowded_dir):
    with connect_duckdb(crowded_dir) as connection:
        pairs = connection.sql(f"FROM {DISTANCES} WHERE distance_m <= 500").fetchall()
        congested = connection.sql(
            f"FROM {HOURLY_VOLUMES} WHERE volume >= 600 ORDER BY 1"
        ).fetchall()
    adjacency = defaultdict(list)
    for location, other, _ in pairs:
        adjacency[location].append(other)

    expected, unvisited = [], {(hour, location) for location, hour, _ in congested}
    for root, hour, _ in congested:
        zone = [root] if (hour, root) in unvisited else []
        unvisited.discard((hour, root))
        for location in zone:
            neighbours = [
                other for other in adjacency[location] if (hour, other) in unvisited
            ]
            unvisited -= {(hour, other) for other in neighbours}
            zone += neighbours
        expected += [(hour, location, root, len(zone)) for location in zone]
    assert_same_rows(
        congestion.congestion_zones(spark, crowded_dir).collect(), expected
    )


def test_connected_components_of_chains_and_stars_are_computed_per_group(
    shuffling_spark,
):
    chain = [("chain", n, n + 1) for n in range(200) if n != 120]
    star = [("star", 0, n) for n in range(1, 201)]
    edges_df = create_small_df(
        shuffling_spark, chain + star * 2, "graph string, node int, other int"
    )
    members = defaultdict(list)
    for row in connected_components(edges_df, ["graph"]).orderBy("node").collect():
        members[row.graph, row.component].append(row.node)
    assert sorted(members.values()) == [
        [*range(121)],
        [*range(201)],
        [*range(121, 201)],
    ]
