"""Distance calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadgauge.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def haversine_distance_m(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = F.sin(
        F.radians(as_column(other_latitude) - as_column(latitude)) / 2
    )
    sin_half_dlon = F.sin(
        F.radians(as_column(other_longitude) - as_column(longitude)) / 2
    )
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return F.when(haversine.isNotNull(), 2 * EARTH_RADIUS_M * F.asin(F.sqrt(clamped)))


def to_ecef(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred (ECEF) ``x``, ``y`` and ``z`` in metres.

    A grid over these coordinates has no discontinuity at the poles or the antimeridian.
    """
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return {
        "x": xy_radius * F.cos(F.radians(longitude)),
        "y": xy_radius * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(latitude)),
    }


def chord_length_m(arc_length_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(arc_length_m / EARTH_RADIUS_M, math.pi) / 2)
    )
