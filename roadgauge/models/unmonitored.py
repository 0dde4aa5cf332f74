"""Forecast traffic at each location as if it were unmonitored, using only the other locations.

The location registry gives each location's size, and the other locations' counts give the volume
per unit of size in each *scenario*: a combination of hour, weather and the holiday and event flags.
Where few locations have observed a scenario, the estimate shrinks towards a prior, the product of
the four marginal effects.

The model is a set of sums, so leave-one-out is a subtraction and all locations are cross-validated
in one pass. The sums are decimals, which makes that subtraction exact.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgauge.functions.baseline import WEATHER_FACTORS
from roadgauge.functions.clock import HOURS_PER_DAY
from roadgauge.functions.columns import safe_divide
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.slots import observed
from roadgauge.session import estimate_num_partitions
from roadgauge.sources.scratch import materialize

SCENARIO_VALUES = {
    "hour_of_day": list(range(HOURS_PER_DAY)),
    "weather_condition": list(WEATHER_FACTORS),
    "is_holiday": [0, 1],
    "is_major_event": [0, 1],
}
# Weight of the prior, expressed as an equivalent number of locations that observed the scenario.
PRIOR_LOCATIONS = 1

_SUM_COLUMNS = ("volume", "size", "witnesses")


def forecast_unmonitored(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return a leave-one-out ``predicted_volume`` for each registered location and scenario.

    The prediction is null only if no other location has a count. ``observed_rows`` and
    ``mean_actual`` describe the location's own held-out counts.
    """
    key_cols = ["location_id", *SCENARIO_VALUES]
    actuals_df = observed(readings).groupBy(key_cols)
    actuals_df = actuals_df.agg(
        F.count("*").alias("observed_rows"),
        F.avg("traffic_volume").alias("mean_actual"),
    )
    num_grid_rows = locations.count() * math.prod(map(len, SCENARIO_VALUES.values()))
    num_partitions = estimate_num_partitions(readings.sparkSession, num_grid_rows)
    grid_df = estimate_planned_sizes(locations).repartition(
        num_partitions, "location_id"
    )
    for name, values in SCENARIO_VALUES.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(values)))
    terms = F.col("mean_actual"), F.col("planned"), F.lit(1)
    actuals_df = actuals_df.repartition(num_partitions, *key_cols).hint("merge")
    grid_df = (
        grid_df.repartition(num_partitions, *key_cols)
        .join(actuals_df, key_cols, "left")
        .withColumns(
            {
                name: F.when(F.isnotnull("mean_actual"), term)
                .otherwise(0)
                .cast("decimal(26, 6)")
                for name, term in zip(_SUM_COLUMNS, terms)
            }
        )
    )
    grid_df = materialize(grid_df.fillna({"observed_rows": 0}))

    totals_df = grid_df.groupBy(*SCENARIO_VALUES).agg(
        *[F.sum(name).alias(f"all_{name}") for name in _SUM_COLUMNS]
    )
    totals_df = materialize(totals_df)
    # Use a non-null join key so that the inner join below drops no rows.
    grid_df = grid_df.withColumn("site", F.concat_ws("/", "location_id", F.lit("")))
    df = lookup_join(
        grid_df.repartition(num_partitions, "site"),
        totals_df,
        list(SCENARIO_VALUES),
        ["location_id"],
    )
    df = df.withColumns(
        {name: F.col(f"all_{name}") - F.col(name) for name in _SUM_COLUMNS}
    )
    df = df.join(materialize(_compute_leave_one_out_rates(df)).hint("merge"), "site")

    prior = overall_rate = F.col("rates")["all"]
    for name in SCENARIO_VALUES:
        prior *= F.coalesce(
            safe_divide(F.col("rates")[_effect(name)], overall_rate), F.lit(1.0)
        )
    num_locations = F.col("witnesses").cast("double")
    weighted_rate = num_locations * F.zeroifnull(_rate(F.col("volume"), F.col("size")))
    rate = (weighted_rate + PRIOR_LOCATIONS * prior) / (num_locations + PRIOR_LOCATIONS)
    predicted = F.col("planned") * F.when(rate < 0, 0.0).otherwise(rate)
    return df.select(
        *key_cols, "observed_rows", "mean_actual", predicted.alias("predicted_volume")
    )


def estimate_planned_sizes(locations: DataFrame) -> DataFrame:
    """Return each location's ``planned`` size, which is its base traffic when positive.

    Otherwise fall back to the mean of its road class (the id prefix before the first underscore),
    then to the network mean. If no location has base traffic, all locations get the same size.
    """
    base_df = locations.select(
        "location_id",
        F.substring_index("location_id", "_", 1).alias("road_class"),
        F.when(F.col("base_traffic") > 0, F.col("base_traffic")).alias("base"),
    )
    class_means_df = materialize(
        base_df.groupBy("road_class").agg(F.avg("base").alias("usual"))
    )
    fallback = F.lit(base_df.agg(F.avg("base")).first()[0] or 1.0)
    joined_df = lookup_join(base_df, class_means_df, ["road_class"], ["location_id"])
    return joined_df.select(
        "location_id", F.coalesce("base", "usual", fallback).alias("planned")
    )


def _compute_leave_one_out_rates(df: DataFrame) -> DataFrame:
    """Return a per-site map of the other sites' volume per unit of size, by effect and ``all``."""
    grouping_sets = [["site"], *[["site", name] for name in SCENARIO_VALUES]]
    rate = _rate(F.sum("volume"), F.sum("size")).alias("rate")
    rates_df = df.groupingSets(grouping_sets, "site", *SCENARIO_VALUES).agg(rate)
    entry = F.struct(F.coalesce(*map(_effect, SCENARIO_VALUES), F.lit("all")), "rate")
    return rates_df.groupBy("site").agg(
        F.map_from_entries(F.collect_list(entry)).alias("rates")
    )


def _effect(name: str) -> Column:
    """Build a compact map key, ``<index>=<value>``, for one scenario column."""
    return F.concat(
        F.lit(f"{list(SCENARIO_VALUES).index(name)}="), F.col(name).cast("string")
    )


def _rate(volume: Column, size: Column) -> Column:
    return safe_divide(volume.cast("double"), size.cast("double"))
