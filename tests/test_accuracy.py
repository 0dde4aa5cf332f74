"""Held-out accuracy tests for every job that uses a random forest, at the default tree depth.

Jobs that load the saved model share one full-size forest. Jobs that train their own use a tenth
of the trees, which only makes their accuracy thresholds harder to meet.
"""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.functions.accuracy import error_measures
from roadgauge.models.forest import ForestSettings
from roadgauge.models.training import TrainingSettings
from roadgauge.operators.requests import requests_to_readings
from roadgauge.plans import outlook, training
from roadgauge.sources.tables import load

SMALL_FOREST_SETTINGS = ForestSettings(trees=10)
SMALL_TRAINING_SETTINGS = TrainingSettings(forest=SMALL_FOREST_SETTINGS)
CONTEXT_JOIN_KEYS = [
    "location_id",
    "hour_of_day",
    "weather_condition",
    "is_holiday",
    "is_major_event",
]


def r2(df: DataFrame, prediction_col: str = "prediction") -> float:
    return df.agg(*error_measures("traffic_volume", prediction_col)).first().r2


def correlation_with_history(
    predictions_df: DataFrame, readings_df: DataFrame
) -> float:
    avg_volume_df = readings_df.groupBy(CONTEXT_JOIN_KEYS).agg(
        F.avg("traffic_volume").alias("usual")
    )
    return (
        predictions_df.join(avg_volume_df, CONTEXT_JOIN_KEYS)
        .agg(F.corr("predicted_volume", "usual"))
        .first()[0]
    )


def join_request_inputs(scored_df: DataFrame, data_dir: str) -> DataFrame:
    spark = scored_df.sparkSession
    requests_df = load(spark, data_dir, "scenarios").distinct()
    inputs_df = requests_to_readings(requests_df, load(spark, data_dir, "locations"))
    return inputs_df.join(
        scored_df.select("request_id", "predicted_volume"), "request_id"
    )


def test_forest_on_observed_readings_meets_r2_threshold(spark, medium_dir):
    assert r2(training.fit_forest(spark, medium_dir, SMALL_FOREST_SETTINGS)) > 0.85


def test_leakage_free_training_with_missing_data_meets_r2_threshold(spark, medium_dir):
    predictions_df = training.train_volume_model_split_first(
        spark, medium_dir, settings=SMALL_TRAINING_SETTINGS
    )
    assert r2(predictions_df) > 0.80


def test_reloaded_bundle_preserves_predictions_and_accuracy(spark, medium_dir):
    predictions_df = training.model_bundle_round_trip(
        spark, medium_dir, settings=SMALL_TRAINING_SETTINGS
    )
    assert predictions_df.filter("NOT prediction_before <=> prediction_after").isEmpty()
    readings_df = load(spark, medium_dir, "readings")
    assert r2(predictions_df.join(readings_df, "reading_id"), "prediction_after") > 0.85


def test_old_and_retrained_models_meet_r2_threshold_on_latest_week(spark, medium_dir):
    models = training.retrain_and_promote(
        spark, medium_dir, settings=SMALL_FOREST_SETTINGS
    ).collect()
    assert all(model.r2 > 0.70 for model in models)


def test_prediction_intervals_have_90_percent_coverage(spark, medium_dir):
    intervals_df = outlook.prediction_intervals(
        spark, medium_dir, SMALL_FOREST_SETTINGS
    ).drop("reading_id")
    actual, predicted, lower, upper, is_certain = np.array(intervals_df.collect()).T
    is_covered = (lower <= actual) & (actual <= upper)
    assert 0.87 <= is_covered.mean() <= 0.93
    assert all(
        is_covered[np.digitize(predicted, [300, 600]) == n].mean() >= 0.8
        for n in range(3)
    )
    assert (upper - lower).mean() < 0.6 * actual.mean() and r2(intervals_df) > 0.85
    assert (
        (0 <= lower).all()
        and (lower <= predicted.clip(0)).all()
        and (predicted <= upper).all()
    )
    assert (
        is_certain == (np.digitize(lower, [300, 600]) == np.digitize(upper, [300, 600]))
    ).all()


def test_forecasts_outperform_persistence_baseline(spark, medium_dir, tmp_path):
    outlook.next_hours_forecast(spark, medium_dir, str(tmp_path))
    horizon_metrics = spark.read.json(f"{tmp_path}/errors").collect()
    assert sorted(row.horizon_hours for row in horizon_metrics) == [1, 2, 3]
    for row in horizon_metrics:
        assert row.forecast.r2 > 0.70 and row.forecast.mae < 0.75 * row.repeating.mae


def test_unmonitored_location_forecast_meets_r2_threshold(spark, medium_dir, tmp_path):
    forecast_df = outlook.unmonitored_location_forecast(
        spark, medium_dir, str(tmp_path)
    )
    metrics = forecast_df.agg(
        *error_measures("mean_actual", "predicted_volume")
    ).first()
    assert (
        metrics.r2 > 0.9
        and forecast_df.filter("predicted_volume >= 0").count() == forecast_df.count()
    )
    assert spark.read.json(f"{tmp_path}/errors").first().asDict() == pytest.approx(
        metrics.asDict()
    )
