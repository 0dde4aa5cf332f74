"""Column expressions for integer traffic volumes, congestion levels and map styling."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadgauge.functions.columns import ColumnOrName, as_column, is_finite


class TrafficLevel(NamedTuple):
    traffic_level: str
    color: str
    marker: str
    symbol: str
    advice: str


# Congestion levels in ascending order, followed by the inclusive lower bounds (vehicles per hour)
# of the moderate and high levels.
TRAFFIC_LEVELS = (
    TrafficLevel("Low Traffic", "#10B981", "green", "🟢", "travel now"),
    TrafficLevel(
        "Moderate Traffic",
        "#F59E0B",
        "orange",
        "🟡",
        "expect delays and allow extra time",
    ),
    TrafficLevel("High Traffic", "#EF4444", "red", "🔴", "change route or time"),
)
MODERATE_THRESHOLD = 300
HIGH_THRESHOLD = 600
THRESHOLDS = (MODERATE_THRESHOLD, HIGH_THRESHOLD)

# Map styling: marker colour when the volume is missing, and circle radius in metres per vehicle.
DEFAULT_MARKER_COLOUR = "gray"
RADIUS_PER_VEHICLE = 0.5


def clamp_volume(volume: ColumnOrName) -> Column:
    """Truncate to a long and clamp negatives to 0; return null if non-finite or on overflow."""
    volume = as_column(volume)
    return F.when(is_finite(volume), F.greatest(volume, F.lit(0)).try_cast("long"))


def rounded_mean(volume: ColumnOrName) -> Column:
    """Aggregate to the mean, rounded to an integer using half-even (banker's) rounding."""
    return F.bround(F.avg(volume)).cast("long")


def level_index(
    volume: ColumnOrName, thresholds: tuple[int, int] = THRESHOLDS
) -> Column:
    """Return the volume's index into :data:`TRAFFIC_LEVELS`, or null if the volume is missing."""
    volume = as_column(volume)
    moderate, high = thresholds
    return (
        F.when(volume < moderate, 0).when(volume < high, 1).when(is_finite(volume), 2)
    )


def level_columns(
    volume: ColumnOrName, thresholds: tuple[int, int] = THRESHOLDS
) -> dict[str, Column]:
    """Return a column for each field of the volume's :class:`TrafficLevel`, keyed by field name."""
    index = level_index(volume, thresholds)
    return {
        field: F.get(F.lit(list(values)), index)
        for field, values in zip(TrafficLevel._fields, zip(*TRAFFIC_LEVELS))
    }


def traffic_level(
    volume: ColumnOrName, thresholds: tuple[int, int] = THRESHOLDS
) -> Column:
    """Return the name of the volume's congestion level."""
    names = F.lit([level.traffic_level for level in TRAFFIC_LEVELS])
    return F.get(names, level_index(volume, thresholds))


def marker_columns(
    location_name: ColumnOrName, volume: ColumnOrName
) -> dict[str, Column]:
    """Return the marker, circle colour, circle radius and tooltip columns for a map.

    Locations with a missing volume get a plain gray marker.
    """
    name = as_column(location_name)
    volume = as_column(volume)
    level = level_columns(volume)
    tooltip = F.concat(name, F.lit(": "), volume.cast("string"), F.lit(" vehicles/hr"))
    return {
        "marker": F.coalesce(level["marker"], F.lit(DEFAULT_MARKER_COLOUR)),
        "color": level["color"],
        "radius": volume * RADIUS_PER_VEHICLE,
        "tooltip": F.coalesce(tooltip, name),
    }
