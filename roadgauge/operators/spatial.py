"""Spatial neighbour search between slots in the same hour.

Positions are indexed in a grid of cubes over Earth-centred (ECEF) coordinates, and candidate pairs
come from an equi-join on hour and cube.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.functions.columns import is_finite
from roadgauge.functions.geo import chord_length_m, to_ecef, haversine_distance_m
from roadgauge.operators.components import connected_components
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.slots import SLOT_KEYS
from roadgauge.sources.scratch import materialize

AXES = ("x", "y", "z")
POSITION_COLUMNS = ("latitude", "longitude", *AXES)

# The search starts at a radius whose cubes hold at most this many positions, then expands.
MAX_POSITIONS_PER_CUBE = 128
_RADIUS_GROWTH_FACTOR = 4
_MAX_RADIUS_REDUCTIONS = 8
# Tolerance for Euclidean distance checks, so floating-point error cannot drop a boundary pair.
_MARGIN_M = 1e-6
# Just under 1 / sqrt(3): any two points in a cube with this side are less than 1 apart.
_LINKED_CUBE_SIDE = 0.57
_CUBES_PER_BLOCK = 4


def positions(locations: DataFrame) -> DataFrame:
    """Return the id and position of each location with a finite latitude and longitude."""
    valid_locations = locations.filter(is_finite("latitude") & is_finite("longitude"))
    valid_locations = valid_locations.withColumns(to_ecef("latitude", "longitude"))
    return valid_locations.select("location_id", *POSITION_COLUMNS)


def find_nearest_slots(
    queries: DataFrame,
    candidates: DataFrame,
    locations: DataFrame,
    radius_m: float,
    k: int,
) -> DataFrame:
    """Find each query slot's k nearest same-hour candidates at other locations within the radius.

    ``queries`` holds distinct slots and ``candidates`` distinct slots with a ``volume``. Each
    result row is a query slot with ``other_id``, ``other_volume`` and ``distance_m``; ties go to
    the lower id. If locations are dense, the search starts with a small radius and retries with a
    larger one only for slots that still have fewer than k neighbours.
    """
    coords = positions(locations)
    radii = _choose_search_radii(coords, radius_m)
    queries = queries.select(SLOT_KEYS)
    # At most k co-located candidates can be selected; keep one extra, as one may be the query slot.
    candidates = _limit_slots_per_position(
        candidates.select(*SLOT_KEYS, "volume"), coords, k + 1
    )
    candidates = candidates.withColumnRenamed("location_id", "other_id")
    candidates = candidates.select(
        "reading_ts", "other_id", *_alias_as_other("volume", *POSITION_COLUMNS)
    )

    resolved_dfs = []
    for radius in radii[:-1]:
        neighbours = _find_nearest_within_radius(queries, candidates, coords, radius, k)
        neighbours = neighbours.withColumn(
            "found", F.count("*").over(Window.partitionBy(SLOT_KEYS))
        )
        resolved_dfs.append(
            materialize(neighbours.filter(F.col("found") == k).drop("found"))
        )
        queries = materialize(queries.join(resolved_dfs[-1], SLOT_KEYS, "left_anti"))
    result = _find_nearest_within_radius(queries, candidates, coords, radius_m, k)
    for resolved_df in resolved_dfs:
        result = result.unionByName(resolved_df)
    return result


def assign_connected_zones(
    slots: DataFrame, locations: DataFrame, max_link_m: float
) -> DataFrame:
    """Group each hour's slots into connected components with links up to ``max_link_m`` metres.

    Adds ``zone_id``, the zone's lowest location id, and ``zone_size``. Cubes are small enough that
    all locations in one are linked, so the graph uses cubes as nodes and has bounded degree. Edges
    between cubes come from a semi-join, which stops at the first pair within range.
    """
    max_chord_m = chord_length_m(max_link_m)
    cube_side = _LINKED_CUBE_SIDE * max_chord_m
    coords = positions(locations).withColumn("cube", _cube_key(cube_side))
    members = materialize(
        slots.select(SLOT_KEYS).join(coords, "location_id").drop(*AXES)
    )

    other_members = members.select(
        *_alias_as_other("reading_ts", "cube", "latitude", "longitude")
    )
    join_condition = (
        (F.col("reading_ts") == F.col("other_reading_ts"))
        & (F.col("near_cube") == F.col("other_cube"))
        & (_distance_m() <= max_link_m)
    )
    links = members.join(
        _find_neighbour_cubes(coords, cube_side, max_chord_m), "location_id"
    )
    links = links.join(other_members, join_condition, "left_semi")
    edges = links.withColumnsRenamed({"cube": "node", "near_cube": "other"})
    components = connected_components(edges, ["reading_ts"]).withColumnRenamed(
        "node", "cube"
    )

    members = lookup_join(members, components, ["reading_ts", "cube"], ["location_id"])
    members = materialize(
        members.select(*SLOT_KEYS, F.coalesce("component", "cube").alias("zone"))
    )
    zones = members.groupBy("reading_ts", "zone").agg(
        F.min("location_id").alias("zone_id"),
        F.count("*").cast("int").alias("zone_size"),
    )
    return lookup_join(members, zones, ["reading_ts", "zone"], ["location_id"]).drop(
        "zone"
    )


def _with_positions(slots: DataFrame, coords: DataFrame) -> DataFrame:
    """Add positions with a sort-merge join; sorted by location, they compress well in a shuffle."""
    return slots.join(coords.hint("merge"), "location_id")


def _limit_slots_per_position(
    slots: DataFrame, coords: DataFrame, limit: int
) -> DataFrame:
    """Add positions and keep the first ``limit`` slots per hour and position, by location id."""
    position_keys = ["latitude", "longitude"]
    coords = coords.withColumn(
        "is_crowded", F.count("*").over(Window.partitionBy(position_keys)) > limit
    )
    slot_coords = materialize(_with_positions(slots, coords))
    row_num = F.row_number().over(
        Window.partitionBy("reading_ts", *position_keys).orderBy("location_id")
    )
    capped = (
        slot_coords.filter("is_crowded")
        .withColumn("turn", row_num)
        .filter(F.col("turn") <= limit)
    )
    return (
        slot_coords.filter("not is_crowded")
        .union(capped.drop("turn"))
        .drop("is_crowded")
    )


def _choose_search_radii(coords: DataFrame, radius_m: float) -> list[float]:
    """Return ascending radii up to ``radius_m``, from the largest within the per-cube limit."""
    distinct_coords = coords.select(*AXES).distinct()
    radii = [radius_m]
    while len(radii) <= _MAX_RADIUS_REDUCTIONS:
        max_count = (
            distinct_coords.groupBy(_cube_key(2 * radii[0]))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if (max_count or 0) <= MAX_POSITIONS_PER_CUBE:
            break
        radii.insert(0, radii[0] / _RADIUS_GROWTH_FACTOR)
    return radii


def _explode_candidate_cubes(coords: DataFrame, radius_m: float) -> DataFrame:
    """Explode each position to its eight surrounding cubes and prune by bounding-box distance."""
    bounding_boxes = coords.groupBy(_cube_key(2 * radius_m).alias("cube")).agg(
        *_bounding_box_aggregates()
    )
    exploded = coords.withColumn(
        "cube", F.explode(_surrounding_cubes(2 * radius_m))
    ).join(bounding_boxes, "cube")
    return exploded.filter(_box_distance_sq() <= radius_m**2).select(
        *coords.columns, "cube"
    )


def _find_nearest_within_radius(
    queries: DataFrame,
    candidates: DataFrame,
    coords: DataFrame,
    radius_m: float,
    k: int,
) -> DataFrame:
    padded_radius_m = radius_m + _MARGIN_M
    euclidean_sq = sum((F.col(a) - F.col(f"other_{a}")) ** 2 for a in AXES)
    distance_window = Window.partitionBy(SLOT_KEYS).orderBy("distance_m", "other_id")
    # A hash is a smaller join key than the cube struct; the distance filter removes collisions.
    candidates = candidates.withColumn(
        "cube", F.xxhash64(_cube_key(2 * padded_radius_m, "other_"))
    )
    return (
        _with_positions(queries, _explode_candidate_cubes(coords, padded_radius_m))
        .withColumn("cube", F.xxhash64("cube"))
        .join(candidates, ["cube", "reading_ts"])
        .filter(
            (euclidean_sq <= padded_radius_m**2)
            & (F.col("location_id") != F.col("other_id"))
        )
        .select(
            *SLOT_KEYS, "other_id", "other_volume", _distance_m().alias("distance_m")
        )
        .filter(F.col("distance_m") <= radius_m)
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= k)
        .drop("place")
    )


def _find_neighbour_cubes(
    coords: DataFrame, cube_side: float, radius_m: float
) -> DataFrame:
    """Pair each location with higher-keyed cubes (``near_cube``) whose bounding box is in range."""
    block_side = _CUBES_PER_BLOCK * cube_side
    cubes = coords.groupBy(
        F.col("cube").alias("near_cube"), _cube_key(block_side).alias("block")
    )
    bounding_boxes = cubes.agg(*_bounding_box_aggregates())
    return materialize(
        coords.withColumn("block", F.explode(_surrounding_cubes(block_side)))
        .join(bounding_boxes, "block")
        .filter(
            (F.col("cube") < F.col("near_cube"))
            & (_box_distance_sq() <= (radius_m + _MARGIN_M) ** 2)
        )
        .select("location_id", "near_cube")
    )


def _bounding_box_aggregates() -> list[Column]:
    """Return per-axis min and max aggregates for the bounding box of a group's positions."""
    return [F.min(a).alias(f"min_{a}") for a in AXES] + [
        F.max(a).alias(f"max_{a}") for a in AXES
    ]


def _box_distance_sq() -> Column:
    """Return the squared distance from a position to a bounding box."""
    return sum(
        F.greatest(
            F.col(f"min_{a}") - F.col(a), F.col(a) - F.col(f"max_{a}"), F.lit(0.0)
        )
        ** 2
        for a in AXES
    )


def _cube_key(cube_side: float, prefix: str = "") -> Column:
    """Return the key of the grid cube that contains a position."""
    return F.struct([F.floor(F.col(prefix + a) / cube_side).alias(a) for a in AXES])


def _surrounding_cubes(cube_side: float) -> Column:
    """Return the eight cubes that cover all points within ``cube_side / 2`` of a position."""
    lower_index = {a: F.floor(F.col(a) / cube_side - 0.5) for a in AXES}
    axis_indices = [
        [(lower_index[a] + offset).alias(a) for offset in (0, 1)] for a in AXES
    ]
    return F.array([F.struct(*indices) for indices in itertools.product(*axis_indices)])


def _alias_as_other(*columns: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in columns]


def _distance_m() -> Column:
    return haversine_distance_m(
        "latitude", "longitude", "other_latitude", "other_longitude"
    )
