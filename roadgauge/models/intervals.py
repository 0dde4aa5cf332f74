"""Prediction intervals using split conformal inference (Lei et al., JASA 113, 2018).

Errors grow with traffic volume, so they are measured relative to the prediction. Each congestion
level gets its own margin, chosen to reach the target coverage on that level's calibration rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.functions.columns import first_match
from roadgauge.functions.volume import TRAFFIC_LEVELS, traffic_level

# Added to the prediction when scaling errors, so a zero prediction has a non-zero interval width.
BASE_SCALE = 10.0
# Growth factor of the logarithmic error bins, which bounds the number of bins.
BIN_GROWTH = 1.002


def compute_error_margins(
    calibration_df: DataFrame, actual_col: str, coverage: float
) -> dict[str, float]:
    """Return the relative error margin that achieves ``coverage`` for each predicted level.

    Levels with no calibration rows fall back to the largest margin, or to 1 if there is none.
    """
    relative_error = F.abs(F.col(actual_col) - _interval_centre()) / (
        _interval_centre() + BASE_SCALE
    )
    bin_upper_bound = (
        F.pow(BIN_GROWTH, F.ceil(F.log(BIN_GROWTH, 1 + relative_error))) - 1
    )
    binned_df = calibration_df.select(
        traffic_level(_interval_centre()).alias("level"),
        bin_upper_bound.alias("margin"),
    )
    level_window = Window.partitionBy("level")
    count_below = F.sum("count").over(level_window.orderBy("margin")) - F.col("count")
    is_within_quantile = count_below < coverage * (
        F.sum("count").over(level_window) + 1
    )
    histogram_df = (
        binned_df.groupBy("level", "margin")
        .count()
        .withColumn("needed", is_within_quantile)
    )
    margins = dict(
        histogram_df.filter("needed").groupBy("level").max("margin").collect()
    )
    max_margin = max(margins.values(), default=1.0)
    return {
        level.traffic_level: margins.get(level.traffic_level, max_margin)
        for level in TRAFFIC_LEVELS
    }


def build_interval_columns(margins: dict[str, float]) -> dict[str, Column]:
    """Build the interval bounds for ``prediction`` and a flag for both being in the same level."""
    level = traffic_level(_interval_centre())
    margin = first_match((level == name, margin) for name, margin in margins.items())
    half_width = margin * (_interval_centre() + BASE_SCALE)
    lower = F.greatest(_interval_centre() - half_width, F.lit(0.0))
    upper = _interval_centre() + half_width
    is_level_certain = traffic_level(lower) == traffic_level(upper)
    return {
        "lower_volume": lower,
        "upper_volume": upper,
        "level_certain": is_level_certain,
    }


def _interval_centre() -> Column:
    return F.greatest("prediction", F.lit(0.0))
