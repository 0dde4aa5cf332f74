"""Calibration of the baseline factors against observed volumes.

A reading's fitted volume is its location's factor times one factor each for band, weather, holiday
and event. Matching fitted and observed totals at every level is a Poisson regression. The location
factors have a closed form given the others, so Newton's method only solves for about ten unknowns,
regardless of network size. Each iteration is a single pass over one row per location.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.errors import RoadgaugeError
from roadgauge.functions.baseline import BANDS, NORMAL_BAND, WEATHER_FACTORS, band_name
from roadgauge.functions.columns import first_match
from roadgauge.session import create_small_df
from roadgauge.sources.scratch import materialize

# Levels of each shared factor. The first is the reference level, whose factor is fixed at 1.
FACTOR_LEVELS = {
    "band": [NORMAL_BAND.name, *[band.name for band in BANDS]],
    "weather": list(WEATHER_FACTORS),
    "holiday": [0, 1],
    "event": [0, 1],
}
TOLERANCE = 1e-11
MAX_ITERATIONS = 100
# Maximum change in any log factor per iteration.
_MAX_STEP_SIZE = 2.0

_CONTEXTS = [
    dict(zip(FACTOR_LEVELS, levels))
    for levels in itertools.product(*FACTOR_LEVELS.values())
]
_SHARED_FACTORS = [
    (kind, level) for kind, levels in FACTOR_LEVELS.items() for level in levels
]


def calibrate(readings: DataFrame) -> DataFrame:
    """Return the ``row_count`` and fitted ``factor`` for each ``factor_kind`` and ``factor_level``.

    Uses only readings with a positive volume, a standard weather condition and flags of 0 or 1.
    """
    locations_df = _aggregate_by_location(readings)
    context_totals = (
        locations_df.select(F.inline("cells"))
        .groupBy("context")
        .sum("rows", "volume")
        .collect()
    )
    row_counts, volume = np.zeros((2, len(_CONTEXTS)))
    for context, context_rows, context_volume in context_totals:
        row_counts[context], volume[context] = context_rows, context_volume

    design = np.array(
        [
            [float(c[kind] == level) for kind, level in _SHARED_FACTORS]
            for c in _CONTEXTS
        ]
    )
    is_observed = row_counts @ design > 0
    is_free = is_observed & np.array(
        [level != FACTOR_LEVELS[kind][0] for kind, level in _SHARED_FACTORS]
    )
    log_factors = np.zeros(len(_SHARED_FACTORS))
    if is_free.any():
        log_factors[is_free] = _solve_log_factors(
            locations_df, design[:, is_free], volume @ design[:, is_free]
        )

    shared_factors = [
        (kind, str(level), int(count), float(np.exp(log_factor)))
        for (kind, level), count, log_factor in zip(
            _SHARED_FACTORS, row_counts @ design, log_factors
        )
        if count
    ]
    multiplier = F.lit(np.exp(design @ log_factors).tolist())
    exposure = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell["rows"] * multiplier[cell["context"]],
    )
    location_factors_df = locations_df.select(
        F.lit("location"), "location_id", "rows", F.col("volume") / exposure
    )
    schema = "factor_kind string, factor_level string, row_count bigint, factor double"
    return create_small_df(readings.sparkSession, shared_factors, schema).union(
        location_factors_df
    )


def _aggregate_by_location(readings: DataFrame) -> DataFrame:
    """Return each location's row count and volume, both in total and per observed context."""
    factor_cols = {
        "band": band_name("hour_of_day"),
        "weather": F.col("weather_condition"),
        "holiday": F.col("is_holiday"),
        "event": F.col("is_major_event"),
    }
    valid_df = readings.where(F.col("traffic_volume") > 0).withColumns(factor_cols)
    for kind in ("weather", "holiday", "event"):
        valid_df = valid_df.where(F.col(kind).isin(FACTOR_LEVELS[kind]))
    context = F.lit(0)
    for kind, levels in FACTOR_LEVELS.items():
        level_index = first_match(
            (F.col(kind) == level, i) for i, level in enumerate(levels)
        )
        context = context * len(levels) + level_index
    cells_df = (
        valid_df.groupBy("location_id", *FACTOR_LEVELS)
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("traffic_volume") * 1.0).alias("volume"),
        )
        .withColumn("context", context)
    )
    return materialize(
        cells_df.groupBy("location_id").agg(
            F.collect_list(F.struct("context", "rows", "volume")).alias("cells"),
            F.sum("rows").alias("rows"),
            F.sum("volume").alias("volume"),
        )
    )


def _solve_log_factors(
    locations_df: DataFrame, design: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve for the log factors at which each ``design`` column's fitted total meets its target."""
    log_factors = step = np.zeros(len(target))
    best_residual = np.inf
    for _ in range(MAX_ITERATIONS):
        fitted, hessian = _compute_fitted_totals(
            locations_df, design, log_factors + step
        )
        residual = np.linalg.norm(fitted / target - 1)
        if residual < TOLERANCE:
            return log_factors + step
        if residual < best_residual:
            log_factors = log_factors + step
            best_residual = residual
            # Scaling lets one eigenvalue cutoff distinguish confounded levels from rare ones.
            scale = np.sqrt(fitted)
            eigvals, eigvecs = np.linalg.eigh(hessian / np.outer(scale, scale))
            eigvecs = eigvecs[:, eigvals > 1e-12]
            eigvals = eigvals[eigvals > 1e-12]
            step = eigvecs @ (eigvecs.T @ ((target - fitted) / scale) / eigvals) / scale
            step = step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)
        else:
            step = step / 2
    raise RoadgaugeError(
        f"the baseline factors did not settle in {MAX_ITERATIONS} steps"
    )


def _compute_fitted_totals(
    locations_df: DataFrame, design: np.ndarray, log_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each level's fitted total and its derivatives, summed over all locations."""
    partial_sums_df = locations_df.select(
        "volume", "cells.context", "cells.rows"
    ).mapInPandas(
        partial(_sum_batches, design, np.exp(design @ log_factors)),
        "entry long, value double",
    )
    sums = dict(partial_sums_df.groupBy("entry").sum("value").collect())
    matrix = np.array([sums[entry] for entry in range(len(sums))]).reshape(
        -1, len(log_factors)
    )
    return matrix[0], matrix[1:]


def _sum_batches(
    design: np.ndarray, multiplier: np.ndarray, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        location_idx = np.repeat(np.arange(len(batch)), batch["context"].map(len))
        share = np.zeros((len(batch), len(design)))
        share[location_idx, np.concatenate(batch["context"].values)] = np.concatenate(
            batch["rows"].values
        )
        share *= multiplier
        share /= share.sum(axis=1, keepdims=True)

        volume = batch["volume"].to_numpy()
        fitted = volume @ share
        level_share = share @ design
        hessian = (design.T * fitted) @ design - (level_share.T * volume) @ level_share
        values = np.vstack([fitted @ design, hessian]).ravel()
        yield pd.DataFrame({"entry": np.arange(len(values)), "value": values})
