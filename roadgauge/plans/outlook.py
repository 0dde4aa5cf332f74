"""Short-term forecasts, forecasts for unmonitored locations, and prediction intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.accuracy import error_measures
from roadgauge.functions.clock import DAYS_PER_WEEK, HOURS_PER_DAY, to_epoch_day
from roadgauge.models.forest import ForestSettings, fit_forest
from roadgauge.models.intervals import compute_error_margins, build_interval_columns
from roadgauge.models.short_term import forecast_hours
from roadgauge.models.unmonitored import forecast_unmonitored
from roadgauge.operators import sampling
from roadgauge.operators.context import Calendars
from roadgauge.operators.encoding import encode_readings
from roadgauge.operators.observing import ObservedMetrics
from roadgauge.operators.slots import observed, get_latest_slot_volumes
from roadgauge.sources.schemas import READING_KEY
from roadgauge.sources.scratch import materialize, resolve_output_dir, scratch_scope
from roadgauge.sources.tables import load, write_report, write_table

HORIZONS = (1, 2, 3)
COVERAGE = 0.9
# Fraction of training rows held out of the forest fit to calibrate the prediction intervals.
CALIBRATION_FRACTION = 0.15


def next_hours_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each location's next three hours from every observation in the feed's last week.

    Writes ``forecasts`` and per-horizon ``errors`` to ``output``. The errors include a persistence
    baseline that repeats the last volume.
    """
    output = resolve_output_dir(spark, output, "next-hours")
    with scratch_scope(spark):
        slots_df = materialize(
            observed(get_latest_slot_volumes(load(spark, data_dir, "sensor_feed")))
        )
        last_day = slots_df.agg(F.max(to_epoch_day("reading_ts"))).first()[0] or 0
        first_hour = (last_day + 1 - DAYS_PER_WEEK) * HOURS_PER_DAY
        predictions_df = forecast_hours(
            slots_df, Calendars.from_folder(spark, data_dir), first_hour, HORIZONS
        )
        forecasts_df = write_table(predictions_df, f"{output}/forecasts")
    errors_df = forecasts_df.groupBy("horizon_hours").agg(
        F.struct(*error_measures("actual_volume", "predicted_volume")).alias(
            "forecast"
        ),
        F.struct(*error_measures("actual_volume", "last_volume")).alias("repeating"),
    )
    write_report(errors_df, f"{output}/errors")
    return forecasts_df


def unmonitored_location_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each registered location using only location attributes and other locations' data.

    Writes ``forecasts`` and their ``errors`` against the held-out volumes to ``output``.
    """
    output = resolve_output_dir(spark, output, "unmonitored")
    error_metrics = ObservedMetrics(error_measures("mean_actual", "predicted_volume"))
    with scratch_scope(spark):
        tables = [load(spark, data_dir, name) for name in ("readings", "locations")]
        forecasts_df = write_table(
            error_metrics.watch(forecast_unmonitored(*tables)), f"{output}/forecasts"
        )
    write_report(error_metrics.report(), f"{output}/errors")
    return forecasts_df


def prediction_intervals(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return test set predictions with prediction intervals calibrated to 90% coverage."""
    encoded_df, _ = encode_readings(load(spark, data_dir, "readings"))
    split_df = materialize(sampling.split_train_test(observed(encoded_df), READING_KEY))
    train_df = split_df.filter(sampling.is_train())
    is_calibration = sampling.masked_rows(train_df, READING_KEY, CALIBRATION_FRACTION)
    forest = fit_forest(train_df.filter(~is_calibration), "traffic_volume", settings)
    calibration_df = forest.predict_in_bulk(
        train_df.filter(is_calibration), READING_KEY
    )
    margins = compute_error_margins(calibration_df, "traffic_volume", COVERAGE)
    predictions_df = forest.predict_in_bulk(
        split_df.filter(~sampling.is_train()), READING_KEY
    )
    return predictions_df[["reading_id", "traffic_volume", "prediction"]].withColumns(
        build_interval_columns(margins)
    )
