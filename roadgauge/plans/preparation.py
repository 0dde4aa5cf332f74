"""Training data preparation: masking, encoding, imputation and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession

from roadgauge.models import training
from roadgauge.models.cells import aggregate_feature_cells
from roadgauge.models.training import TrainingSet, TrainingSettings
from roadgauge.operators import encoding, sampling
from roadgauge.operators.imputation import missingness_aggregates
from roadgauge.operators.requests import requests_to_readings
from roadgauge.sources.schemas import READING_KEY, REQUEST_KEY
from roadgauge.sources.scratch import resolve_output_dir
from roadgauge.sources.tables import load, write_report

_MASK_COLUMNS = ["reading_id", "traffic_volume", "masked", "masked_volume"]


def mask_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate sensor failure by masking the volume of exactly 40% of the readings."""
    readings_df = load(spark, data_dir, "readings")
    return sampling.mask_exact(readings_df, "traffic_volume", READING_KEY).select(
        _MASK_COLUMNS
    )


def mask_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate sensor failure by masking each volume independently with probability 0.4."""
    readings_df = load(spark, data_dir, "readings")
    return sampling.mask_bernoulli(readings_df, "traffic_volume", READING_KEY).select(
        _MASK_COLUMNS
    )


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed volumes before exact masking, and missing and remaining volumes after it."""
    return mask_exact(spark, data_dir).agg(
        *missingness_aggregates("traffic_volume", "masked_volume")
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings to an exact, deterministic 80/20 train/test split."""
    readings_df = load(spark, data_dir, "readings").select("reading_id", "location_id")
    return sampling.split_train_test(readings_df, READING_KEY)


def export_encoders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the location and weather vocabularies and write them to a standalone table."""
    vocabulary = encoding.fit_vocabulary(load(spark, data_dir, "readings"))
    output = resolve_output_dir(spark, output, "vocabulary")
    return encoding.write_vocabulary(vocabulary, f"{output}/encoders")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the location and weather of each reading with non-null weather."""
    readings_df = load(spark, data_dir, "readings").filter(
        "weather_condition IS NOT NULL"
    )
    vocabulary = encoding.fit_vocabulary(readings_df)
    encoded_df = encoding.encode_labels(
        readings_df, vocabulary, READING_KEY, strict=True
    )
    return encoded_df.select("reading_id", "location_code", "weather_code")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each request's seven features in training order, or null if it cannot be encoded."""
    vocabulary = encoding.fit_vocabulary(load(spark, data_dir, "readings"))
    requests_df = load(spark, data_dir, "scenarios").distinct()
    request_readings_df = requests_to_readings(
        requests_df, load(spark, data_dir, "locations")
    )
    encoded_df = encoding.encode_labels(request_readings_df, vocabulary, REQUEST_KEY)
    return encoded_df.select(
        "request_id", encoding.build_feature_array().alias("features")
    )


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Build the training set by encoding, masking, KNN-imputing and splitting the readings."""
    encoded_df, _ = encoding.encode_readings(load(spark, data_dir, "readings"))
    training_set = training.prepare_training_set(encoded_df, settings)
    write_preparation_reports(
        training_set, resolve_output_dir(spark, output, "training-set")
    )
    return training_set.rows.select(
        "reading_id", *encoding.FEATURES, "masked", "label", "split"
    )


def training_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed readings into one weighted mean per feature vector for forest training."""
    encoded_df, _ = encoding.encode_readings(load(spark, data_dir, "readings"))
    return aggregate_feature_cells(encoded_df, "traffic_volume", encoding.FEATURES)


def write_preparation_reports(training_set: TrainingSet, folder: str) -> None:
    """Write the masking and imputation reports for a training set."""
    for name, report in training_set.reports.items():
        write_report(report, f"{folder}/{name}")
