"""Short-term forecasts of the next few hours from each location's latest counts.

Each location has a seasonal profile (``shape``) learned from history: its typical volume for each
hour of a working or non-working day, relative to its mean and scaled by a factor on event days.
Deseasonalizing recent counts gives the current *level* over short, medium and long windows. The
forecast is the target hour's ``shape`` times a blend of the levels, with weights fitted per horizon.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.functions.clock import to_epoch_hour, add_hours
from roadgauge.functions.columns import first_match
from roadgauge.operators.context import Calendars
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.slots import SLOT_KEYS
from roadgauge.sources.scratch import materialize

LEVEL_WINDOW_HOURS = (1, 6, 168)
# Weight of the network-wide prior in a location's profile, in equivalent observed hours.
NETWORK_WEIGHT = 2
# Values more than this factor from the long-term level are treated as miscounts and clipped.
SPIKE_FACTOR = 3.0
MIN_SHAPE = 0.01

_HOUR_TYPE_COLUMNS = ["hour_of_day", "is_holiday"]
_LEVEL_COLUMNS = [f"level_{hours}" for hours in LEVEL_WINDOW_HOURS]


def forecast_hours(
    slots_df: DataFrame,
    calendars: Calendars,
    start_epoch_hour: int,
    horizons: Sequence[int],
) -> DataFrame:
    """Forecast each horizon from every observed slot at or after ``start_epoch_hour``.

    Only earlier hours are used for training, and no forecast uses counts after its ``origin_ts``.
    """
    enriched_df = materialize(calendars.attach(slots_df, SLOT_KEYS))
    is_training = to_epoch_hour("reading_ts") < start_epoch_hour
    profiles = _SeasonalProfiles(enriched_df.filter(is_training))

    location_window = Window.partitionBy("location_id").orderBy(
        to_epoch_hour("reading_ts")
    )
    trailing_windows = [
        location_window.rangeBetween(1 - hours, 0) for hours in LEVEL_WINDOW_HOURS
    ]
    volume = F.col("traffic_volume").cast("double")
    levels = [
        F.sum(volume).over(window) / F.sum("shape").over(window)
        for window in trailing_windows
    ]
    outcome = F.struct("traffic_volume", "shape")
    future_outcomes = [
        F.first(outcome).over(location_window.rangeBetween(hours, hours))
        for hours in horizons
    ]
    origins_df = profiles.attach(enriched_df).select(
        "location_id",
        F.col("reading_ts").alias("origin_ts"),
        F.col("traffic_volume").alias("last_volume"),
        *[
            _clip_to_level(level, levels[-1]).alias(name)
            for level, name in zip(levels, _LEVEL_COLUMNS)
        ],
        F.array(future_outcomes).alias("later"),
    )
    targets_df = materialize(origins_df).select(
        "*", F.posexplode("later").alias("step", "outcome")
    )
    hours_ahead = F.lit(list(horizons))[F.col("step")]
    targets_df = targets_df.select("*", "outcome.*", hours_ahead.alias("horizon_hours"))
    targets_df = targets_df.withColumn(
        "reading_ts", add_hours("origin_ts", F.col("horizon_hours"))
    )

    blended_level = first_match(
        (
            F.col("horizon_hours") == horizon,
            sum(F.col(n) * w for n, w in zip(_LEVEL_COLUMNS, weights)),
        )
        for horizon, weights in _fit_blend_weights(
            targets_df.filter(is_training), horizons
        ).items()
    )
    test_df = targets_df.filter(
        to_epoch_hour("origin_ts") >= start_epoch_hour
    ).withColumn("blend", blended_level)
    return profiles.attach(calendars.attach(test_df, SLOT_KEYS)).select(
        "location_id",
        "origin_ts",
        "horizon_hours",
        "last_volume",
        F.greatest(F.col("blend") * F.col("shape"), F.lit(0.0)).alias(
            "predicted_volume"
        ),
        F.col("traffic_volume").alias("actual_volume"),
    )


class _SeasonalProfiles:
    """Typical hourly volumes relative to each location's mean, learned from historical slots."""

    def __init__(self, history_df: DataFrame) -> None:
        means_df = materialize(
            history_df.groupBy("location_id").agg(F.avg("traffic_volume").alias("mean"))
        )
        relative_volume = F.try_divide("traffic_volume", "mean")
        history_df = lookup_join(
            history_df, means_df, ["location_id"], ["reading_ts"]
        ).withColumn("relative", relative_volume)
        non_event_mean, event_mean = (
            F.avg(F.when(F.col("is_major_event") == flag, relative_volume))
            for flag in (0, 1)
        )
        self._event_factor = round(
            history_df.agg(F.try_divide(event_mean, non_event_mean)).first()[0] or 1.0,
            6,
        )

        non_event_df = history_df.filter("is_major_event = 0")
        # A day type missing from the history falls back to the other day type's profile.
        day_type_means = [
            F.avg(F.when(F.col("is_holiday") == flag, relative_volume))
            for flag in (0, 1)
        ]
        day_type_means = F.array(
            [F.coalesce(mean, F.avg(relative_volume)) for mean in day_type_means]
        ).alias("kinds")
        network_df = non_event_df.groupBy("hour_of_day").agg(day_type_means)
        network_df = network_df.selectExpr(
            "hour_of_day", "posexplode(kinds) as (is_holiday, network)"
        )
        location_df = non_event_df.groupBy("location_id", *_HOUR_TYPE_COLUMNS).agg(
            F.median("relative").alias("own"), F.count("relative").alias("seen")
        )
        self._network = materialize(network_df)
        self._own = materialize(location_df)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the seasonal factor ``shape``, which is positive even for rows with no history."""
        df = lookup_join(
            df, self._own, ["location_id", *_HOUR_TYPE_COLUMNS], ["reading_ts"]
        )
        df = lookup_join(df, self._network, _HOUR_TYPE_COLUMNS, SLOT_KEYS)
        num_observed = F.zeroifnull("seen")
        weighted_sum = num_observed * F.zeroifnull("own") + NETWORK_WEIGHT * F.coalesce(
            "network", F.lit(1.0)
        )
        event_factor = F.when(
            F.col("is_major_event") == 1, self._event_factor
        ).otherwise(1.0)
        seasonal_factor = event_factor * weighted_sum / (num_observed + NETWORK_WEIGHT)
        return df.withColumn("shape", F.greatest(seasonal_factor, F.lit(MIN_SHAPE)))


def _fit_blend_weights(
    history_df: DataFrame, horizons: Sequence[int]
) -> dict[int, list[float]]:
    """Fit least-squares level weights, normalizing by the long-term level so no site dominates."""
    long_term_level = F.col(_LEVEL_COLUMNS[-1])
    target_level = _clip_to_level(
        F.col("traffic_volume") / F.col("shape"), long_term_level
    )
    ratios = [
        value / long_term_level for value in [*map(F.col, _LEVEL_COLUMNS), target_level]
    ]
    cross_products = F.array([F.sum(x * y) for x in ratios[:-1] for y in ratios])
    valid_df = history_df.filter((long_term_level > 0) & F.isnotnull("traffic_volume"))
    sums_by_horizon = dict(
        valid_df.groupBy("horizon_hours").agg(cross_products).collect()
    )

    num_levels = len(_LEVEL_COLUMNS)
    weights_by_horizon = {}
    for horizon in horizons:
        normal_equations = np.reshape(
            sums_by_horizon.get(horizon, np.zeros(num_levels * (num_levels + 1))),
            (num_levels, -1),
        )
        # A small ridge penalty towards equal weights keeps this solvable with little or no history.
        weights = np.linalg.solve(
            normal_equations[:, :-1] + np.eye(num_levels),
            normal_equations[:, -1] + 1 / num_levels,
        )
        weights_by_horizon[horizon] = weights.round(6).tolist()
    return weights_by_horizon


def _clip_to_level(value: Column, level: Column) -> Column:
    return F.least(F.greatest(value, level / SPIKE_FACTOR), level * SPIKE_FACTOR)
