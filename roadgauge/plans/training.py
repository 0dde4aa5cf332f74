"""Jobs that train random forest models, save them and promote them for serving."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.accuracy import error_measures
from roadgauge.functions.clock import to_epoch_day, to_epoch_hour
from roadgauge.models import training
from roadgauge.models.bundle import ModelStore, fit_bundle, filter_trainable_readings
from roadgauge.models.forest import ForestSettings
from roadgauge.models.location_forests import LOCAL_FEATURES, predict_per_location
from roadgauge.models.training import TrainingRun, TrainingSettings
from roadgauge.operators.encoding import (
    all_not_null,
    encode_labels,
    encode_readings,
    fit_vocabulary,
    write_vocabulary,
)
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.sampling import is_train, split_within_groups
from roadgauge.operators.slots import SLOT_KEYS, get_hour_range, observed
from roadgauge.plans.dataset import Feed
from roadgauge.plans.preparation import write_preparation_reports
from roadgauge.session import run_actions_concurrently, create_small_df
from roadgauge.sources import filesystem
from roadgauge.sources.csv_exchange import read_export, with_reading_ids
from roadgauge.sources.schemas import DISPLAY_COLUMNS, READING_KEY
from roadgauge.sources.scratch import materialize, resolve_output_dir, get_run_dir
from roadgauge.sources.tables import load, read_table, table_path, write_report

# Number of most recent days held out to evaluate a retrained model.
TRIAL_DAYS = 7
REGIONAL_FOREST = ForestSettings(region_codes=64)


def train_and_save(
    spark: SparkSession,
    readings_path: str,
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
    csv: bool = False,
    one_record_per_line: bool = False,
) -> DataFrame:
    """Train on a Parquet table or a CSV export, promote the model and return the summary.

    In addition to the bundle, writes standalone ``encoders`` to ``model_path``, plus ``reports`` on
    masking, imputation, feature importance, accuracy and category binning. Set
    ``one_record_per_line`` if no CSV record spans lines, so that large files are read in parallel.
    """
    if csv:
        export_df = read_export(spark, readings_path, one_record_per_line)
        readings = with_reading_ids(export_df.drop(*DISPLAY_COLUMNS))
    else:
        readings = read_table(spark, readings_path, "readings")
    return _save_training_run(
        training.train(readings, settings), ModelStore(spark, model_path)
    )


def get_serving_model_store(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> ModelStore:
    """Return the model store at ``model_path``.

    Defaults to the store that :func:`train_volume_model` uses for ``data_dir`` in this application.
    If that default store has no serving version yet, a model is trained first.
    """
    store = ModelStore(spark, model_path or _get_default_model_path(spark, data_dir))
    if not model_path and not store.version_in_service():
        train_volume_model(spark, data_dir)
    return store


def train_volume_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run the full training pipeline: mask, encode, impute, split, fit, evaluate, rank and save."""
    model_path = output or _get_default_model_path(spark, data_dir)
    return train_and_save(spark, table_path(data_dir, "readings"), model_path, settings)


def train_volume_model_split_first(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train with simulated sensor loss and no data leakage; evaluate on observed volumes only."""
    run = training.train(
        load(spark, data_dir, "readings"), replace(settings, split_first=True)
    )
    _save_training_run(
        run, ModelStore(spark, resolve_output_dir(spark, output, "model"))
    )
    return run.rows.select(
        "reading_id", "traffic_volume", "split", "masked", "label", "prediction"
    )


def fit_forest(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a random forest on observed readings and predict on a 20% holdout set."""
    predictions = training.predict_holdout(load(spark, data_dir, "readings"), settings)
    return predictions.select("reading_id", "traffic_volume", "split", "prediction")


def fit_forest_by_region(
    spark: SparkSession, data_dir: str, settings: ForestSettings = REGIONAL_FOREST
) -> DataFrame:
    """Fit one forest on a large network, region by region, and predict on a 20% holdout set."""
    return fit_forest(spark, data_dir, settings)


def fit_forest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one forest per location, for networks with too many locations for a single forest."""
    encoded_df, _ = encode_readings(load(spark, data_dir, "readings"))
    split_df = materialize(
        split_within_groups(observed(encoded_df), "location_id", READING_KEY)
    )
    labeled_df = split_df.withColumn(
        "label", F.when(is_train(), F.col("traffic_volume"))
    )
    predictions = predict_per_location(labeled_df, "label")
    test_df = lookup_join(
        split_df.filter(~is_train()),
        predictions,
        ["location_id", *LOCAL_FEATURES],
        READING_KEY,
    )
    return test_df.unionByName(
        split_df.filter(is_train()), allowMissingColumns=True
    ).select("reading_id", "location_id", "traffic_volume", "split", "prediction")


def feature_importance(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Rank the saved model's seven features by importance."""
    return training.rank_importances(
        spark, get_serving_model_store(spark, data_dir, model).importances()
    )


def rank_importances(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return the saved model's top feature and its importance as a percentage."""
    importances = get_serving_model_store(spark, data_dir, model).importances()
    top_feature = training.rank_importances(spark, importances, top=1)
    return top_feature.select(
        "feature", F.bround(F.col("importance") * 100, 1).alias("percent")
    )


def save_model_bundle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit on all observed readings (no masking or holdout), then save and describe the bundle."""
    bundle = fit_bundle(load(spark, data_dir, "readings"), READING_KEY, settings)
    ModelStore(spark, resolve_output_dir(spark, output, "model")).save(bundle)
    return bundle.describe()


def load_model_bundle(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Load and describe the serving bundle, as a sanity check before scoring."""
    return get_serving_model_store(spark, data_dir, model).load().describe()


def model_bundle_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Return predictions from a new bundle before and after saving and reloading, to compare."""
    readings = load(spark, data_dir, "readings").filter(
        F.col("weather_condition").isNotNull()
    )
    run = training.train(readings, settings)
    store = ModelStore(spark, resolve_output_dir(spark, output, "model"))
    store.save(run.bundle)
    before_df = run.bundle.forest.predict(run.rows, "prediction_before")
    inputs = readings.drop("reading_ts", *DISPLAY_COLUMNS)
    after_df = store.load().predict(inputs, READING_KEY, "prediction_after")
    return after_df.join(
        before_df.select("reading_id", "prediction_before"), READING_KEY
    ).select(
        "reading_id",
        "location_code",
        "weather_code",
        "prediction_before",
        "prediction_after",
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Retrain with newer sensor data and promote only if RMSE improves on the latest week."""
    history_df = load(spark, data_dir, "readings")
    is_newer = to_epoch_hour("reading_ts") >= get_hour_range(history_df).stop
    new_df = materialize(
        filter_trainable_readings(Feed.from_folder(spark, data_dir).readings()).filter(
            is_newer
        )
    )
    last_day = new_df.agg(F.max(to_epoch_day("reading_ts"))).first()[0]
    is_holdout = to_epoch_day("reading_ts") > F.lit(last_day) - TRIAL_DAYS
    encoded_df = encode_labels(
        new_df.filter(is_holdout),
        fit_vocabulary(filter_trainable_readings(history_df)),
        SLOT_KEYS,
    )
    holdout_df = materialize(encoded_df.filter(all_not_null()).select(new_df.columns))
    store = ModelStore(spark, resolve_output_dir(spark, output, "model"))

    def fit_and_evaluate(name: str, train_df: DataFrame) -> dict:
        bundle = fit_bundle(train_df, [*READING_KEY, *SLOT_KEYS], settings)
        metrics_df = bundle.predict(holdout_df, SLOT_KEYS).agg(
            *error_measures("traffic_volume", "prediction")
        )
        metrics = {
            "name": name,
            "train_rows": filter_trainable_readings(train_df).count(),
            **metrics_df.first().asDict(),
        }
        return {**metrics, "version": store.add(bundle)}

    def fit_baseline() -> dict:
        current = fit_and_evaluate("current", history_df)
        if not store.version_in_service():
            store.promote(current["version"])
        return current

    combined_df = history_df.unionByName(
        new_df.filter(~is_holdout), allowMissingColumns=True
    )
    current, candidate = run_actions_concurrently(
        spark, fit_baseline, lambda: fit_and_evaluate("candidate", combined_df)
    )

    is_better = candidate["row_count"] > 0 and candidate["rmse"] < current["rmse"]
    best = candidate if is_better else current
    store.promote(best["version"])
    fields = ("name", "train_rows", "row_count", "mae", "rmse", "r2")
    return create_small_df(
        spark,
        [
            [*[model[field] for field in fields], model is best]
            for model in (current, candidate)
        ],
        "model_name string, train_rows bigint, test_rows bigint, mae double, rmse double, "
        "r2 double, served boolean",
    )


def _save_training_run(run: TrainingRun, store: ModelStore) -> DataFrame:
    """Save and promote the run's bundle, write its reports, and return its summary."""
    spark = run.rows.sparkSession
    reports_dir = f"{store.path}/reports"
    # Saving runs a series of tiny jobs, so compute the summary alongside to keep the cluster busy.
    _, summary = run_actions_concurrently(
        spark, lambda: store.save(run.bundle), lambda: materialize(run.summary())
    )
    importances = training.rank_importances(spark, run.bundle.forest.facts.importances)
    inputs = run.bundle.describe().withColumn(
        "bins", F.lit(run.bundle.forest.facts.bins)
    )
    run_actions_concurrently(
        spark,
        lambda: write_vocabulary(run.bundle.vocabulary, f"{store.path}/encoders"),
        lambda: write_preparation_reports(run, reports_dir),
        lambda: write_report(importances, f"{reports_dir}/importances"),
        lambda: write_report(summary, f"{reports_dir}/summary"),
        lambda: write_report(inputs, f"{reports_dir}/inputs"),
    )
    return summary


def _get_default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Return a path keyed by the readings' fingerprint, so that a stale model is not reused."""
    fingerprint = filesystem.fingerprint(spark, table_path(data_dir, "readings"))
    return f"{get_run_dir(spark)}/model-{fingerprint}"
