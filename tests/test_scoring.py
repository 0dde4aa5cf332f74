"""Check that all scoring paths match row-by-row predictions from the saved trees."""

import functools
import subprocess
import sys
from collections.abc import Callable
from datetime import date
from pathlib import Path
from textwrap import dedent

import pytest
from pyspark.ml.linalg import Vectors
from roadgauge.models.bundle import ModelStore
from roadgauge.operators.encoding import FEATURES
from roadgauge.operators.requests import requests_to_readings
from roadgauge.plans import common_sql, preparation_sql
from roadgauge.sources.tables import load, table_path
from tests.compare import connect_duckdb
from tests.tables import at

LEVELS = ["Low Traffic", "Moderate Traffic", "High Traffic"]


def level(volume: int) -> str:
    return LEVELS[min(volume // 300, 2)]


@pytest.fixture(scope="module")
def volume_of(spark, awkward_model) -> Callable[..., int]:
    """Return a function that predicts an integer volume from the seven feature values."""
    subforests = ModelStore(spark, awkward_model).load().forest.load_groves()

    @functools.cache
    def predict_volume(*features: int) -> int:
        return max(
            0,
            int(
                sum(m.predict(Vectors.dense(features)) for m in subforests)
                / len(subforests)
            ),
        )

    return predict_volume


@pytest.fixture(scope="module")
def features(awkward_dir) -> dict[int, list[int]]:
    """Return the feature values of every scorable request, keyed by request ID."""
    with connect_duckdb(awkward_dir) as connection:
        rows = connection.sql(preparation_sql.ASSEMBLE_FEATURES).fetchall()
    return {request_id: values for request_id, values in rows if values}


@pytest.fixture(scope="module")
def scored(awkward_dir, features, volume_of) -> list[tuple]:
    """Return the expected scoring output."""
    with connect_duckdb(awkward_dir) as connection:
        requests = connection.sql(
            f"SELECT request_id, location_id, timed FROM {common_sql.REQUESTS}"
        )
        rows = []
        for request_id, location_id, has_valid_time in requests.fetchall():
            if request_id in features:
                volume = volume_of(*features[request_id])
                rows.append((request_id, location_id, "ok", volume, level(volume)))
            else:
                error_status = (
                    "unknown_location" if location_id is None else "unseen_label"
                )
                rows.append(
                    (
                        request_id,
                        location_id,
                        error_status if has_valid_time else "bad_time",
                        None,
                        None,
                    )
                )
    assert {row[2] for row in rows} == {
        "ok",
        "bad_time",
        "unknown_location",
        "unseen_label",
    }
    return rows


def test_saved_pipeline_gives_same_predictions_in_new_application(
    spark, awkward_dir, awkward_model, tmp_path
):
    script = """
        import sys
        from pyspark.ml import PipelineModel
        from pyspark.sql import SparkSession
        package, model, readings, output = sys.argv[1:]
        sys.path.append(package)
        builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
        rows = builder.getOrCreate().read.parquet(readings)
        PipelineModel.load(model).transform(rows).write.parquet(output)
    """
    store = ModelStore(spark, awkward_model)
    paths = store.version_path(store.version_in_service()), table_path(
        awkward_dir, "readings"
    )
    command = [sys.executable, "-c", dedent(script), Path(__file__).parents[1], *paths]
    # Run from a different working directory so the Python workers cannot import the package.
    subprocess.run(
        [*command, f"{tmp_path}/predicted"], check=True, cwd=tmp_path, timeout=300
    )

    actual_df = spark.read.parquet(f"{tmp_path}/predicted")
    expected_df = store.load().predict(
        load(spark, awkward_dir, "readings"), ["reading_id"]
    )
    columns = ["reading_id", "location_code", "weather_code", "prediction"]
    assert sorted(actual_df[columns].collect()) == sorted(
        expected_df[columns].collect()
    )


def test_missing_holiday_flag_is_derived_from_calendar(spark, awkward_dir):
    requests_df = load(spark, awkward_dir, "scenarios").drop("is_holiday")
    readings_df = requests_to_readings(
        requests_df, *(load(spark, awkward_dir, t) for t in ("locations", "holidays"))
    )
    holiday_dates = (
        readings_df.filter("is_holiday = 1").select("request_date").distinct().collect()
    )
    assert sorted(holiday_dates) == [(date(2024, 3, 9),), (date(2024, 3, 10),)]
