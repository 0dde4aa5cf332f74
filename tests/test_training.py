"""Tests for training, persisting and evaluating random forest models."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from roadgauge.errors import ModelNotFoundError, NoObservationsError
from roadgauge.functions.accuracy import error_measures
from roadgauge.models import cells
from roadgauge.models.bundle import ModelStore
from roadgauge.models.forest import (
    ForestSettings,
    assemble_feature_vector,
    fit_forest,
    plan_fit_parallelism,
)
from roadgauge.models.training import prepare_training_set, rank_importances
from roadgauge.operators.encoding import FEATURES, encode_readings, read_vocabulary
from roadgauge.operators.imputation import missingness_aggregates, recovery_aggregates
from roadgauge.plans import outlook, preparation_sql, training
from roadgauge.session import create_small_df
from roadgauge.sources.tables import load
from tests.awkward import build_edge_case_tables
from tests.compare import assert_matches_sql, connect_duckdb, get_executed_plan
from tests.faults import stopping_at
from tests.tables import (
    FAST_FOREST_SETTINGS,
    FAST_TRAINING_SETTINGS,
    at,
    make_reading,
    write_data_dir,
)


def report(model_dir: str, name: str) -> list[dict]:
    files = sorted(Path(model_dir, "reports", name).glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def write_modified_volumes(output_dir: Path, reading_ids: set[int]) -> str:
    rows = build_edge_case_tables()["readings"]
    for row in rows:
        if row["reading_id"] in reading_ids and row["traffic_volume"] is not None:
            row["traffic_volume"] += 50_000
    return write_data_dir(output_dir, readings=reversed(rows))


def test_training_writes_encoders_and_reports(spark, awkward_dir, awkward_model):
    encoders = read_vocabulary(spark, f"{awkward_model}/encoders")
    assert_matches_sql(encoders, preparation_sql.EXPORT_ENCODERS, awkward_dir)
    [masking], [imputation] = report(awkward_model, "masking"), report(
        awkward_model, "imputation"
    )
    [summary] = report(awkward_model, "summary")
    assert (
        masking["missing_after"] == imputation["recovered"] == summary["imputed_rows"]
    )
    assert imputation["missing_after"] == 0
    assert {row["feature"] for row in report(awkward_model, "importances")} == set(
        FEATURES
    )
    assert all(
        row["bins"] >= (row["labels"] or 0) for row in report(awkward_model, "inputs")
    )


def test_bundle_round_trip_preserves_predictions(shuffling_spark, awkward_dir):
    result_df = training.model_bundle_round_trip(
        shuffling_spark, awkward_dir, settings=FAST_TRAINING_SETTINGS
    )
    codes_df = result_df.select("reading_id", "location_code", "weather_code")
    assert_matches_sql(codes_df, preparation_sql.ENCODE_LABELS, awkward_dir)
    for row in result_df.collect():
        assert -1 <= row.prediction_before == row.prediction_after < 2_000


def test_saving_bundle_overwrites_previous_and_persists_metadata(spark, tmp_path):
    for sites in ("A", "ABC"):
        rows = [
            make_reading(n, site, at(0), ord(site)) for n, site in enumerate(sites * 9)
        ]
        data_dir = write_data_dir(tmp_path / sites, readings=rows)
        saved_df = training.save_model_bundle(
            spark, data_dir, f"{tmp_path}/model", FAST_FOREST_SETTINGS
        )
    loaded_df = training.load_model_bundle(spark, data_dir, f"{tmp_path}/model")
    assert sorted(loaded_df.collect()) == sorted(saved_df.collect())
    assert [
        (row.feature, row.labels) for row in loaded_df.orderBy("position").collect()
    ] == [
        (name, {"location_code": 3, "weather_code": 1}.get(name)) for name in FEATURES
    ]
    top_features_df = training.rank_importances(spark, data_dir, f"{tmp_path}/model")
    assert top_features_df.collect() == [("location_code", 100)]


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match="train one first"):
        ModelStore(spark, str(tmp_path)).load()


def test_training_raises_when_all_volumes_are_null(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, readings=[make_reading(n, "A", at(n), None) for n in range(5)]
    )
    with pytest.raises(NoObservationsError):
        training.train_volume_model(spark, data_dir)


def test_forest_ignores_row_order_and_weights_trees_equally(spark):
    df = spark.range(600).select(
        "id", (F.col("id") % 40).alias("x"), F.lit(1).alias("unused")
    )
    df = df.withColumn("y", F.col("x") * 10 + F.col("id") % 7)
    settings = replace(FAST_FOREST_SETTINGS, trees=11)
    forests = [
        fit_forest(train_df, "y", settings, ["x", "unused"])
        for train_df in (df, df.orderBy(F.desc("id")).repartition(3))
    ]
    first, second = (sorted(forest.predict(df).collect()) for forest in forests)
    assert first == second
    assert np.mean([abs(row.prediction - row.y) for row in first]) < 3
    assert forests[0].facts.trees == 11
    assert forests[0].facts.importances == {"x": 1, "unused": 0}


def test_adjacent_high_cardinality_codes_are_separated_unless_bins_are_capped(spark):
    df = spark.range(12_000).selectExpr("id", "id % 1500 as code")
    df = df.withColumn("y", F.when(F.col("code") == 700, 1000).otherwise(0))

    def predict_adjacent_codes(settings) -> list[float]:
        predictions_df = fit_forest(df, "y", settings, ["code"]).predict(df)
        return [
            row.prediction
            for row in predictions_df.filter("id between 699 and 701").collect()
        ]

    assert predict_adjacent_codes(FAST_FOREST_SETTINGS) == [0, 1000, 0]
    assert predict_adjacent_codes(replace(FAST_FOREST_SETTINGS, max_bins=64))[1] < 200


@pytest.mark.parametrize(
    ("features", "largest_sample"),
    [
        pytest.param(["location_code"], cells.LARGEST_SAMPLE, id="one cell per site"),
        pytest.param(
            ["location_code", "day", "hour"], cells.LARGEST_SAMPLE, id="one per row"
        ),
        pytest.param(
            ["location_code", "day", "hour"], 10_000, id="more than MLlib can sample"
        ),
    ],
)
def test_rare_locations_are_predicted_exactly_in_skewed_data(
    spark, monkeypatch, features, largest_sample
):
    monkeypatch.setattr(cells, "LARGEST_SAMPLE", largest_sample)
    frequent_df = spark.range(1_000_000).selectExpr(
        "id % 20 * 2 + 1 as location_code", "id div 20 as n"
    )
    rare_df = spark.range(21 * 20).selectExpr("id % 21 * 2", "id div 21 * 2477")
    df = frequent_df.union(rare_df).selectExpr(
        "location_code",
        "n div 224 as day",
        "n % 224 as hour",
        "location_code * 100 as y",
    )
    forest = fit_forest(df, "y", replace(FAST_FOREST_SETTINGS, max_depth=10), features)
    predictions = forest.predict(df.filter("location_code % 2 = 0")).collect()
    assert [row.prediction for row in predictions] == [row.y for row in predictions]


@pytest.mark.parametrize("values", [1, 300, 46_341, 65_536, 3_000_000])
@pytest.mark.parametrize("count", [1, 10**6, cells.LARGEST_SAMPLE])
def test_threshold_sample_covers_all_units_at_any_cardinality(spark, count, values):
    _, bins = cells.ensure_threshold_coverage(spark.range(0), "id", count, values)
    assert bins > values and np.array(bins * bins).astype(np.int32) >= count


def test_bootstrap_units_preserve_cell_weights_and_meet_location_minimum(spark):
    cell_specs = {0: (1, 100_000), 1: (4, 10), 2: (1, 7), 3: (500, 3)}
    rows = [
        (site, n, weight)
        for site, (count, weight) in cell_specs.items()
        for n in range(count)
    ]
    cells_df = create_small_df(spark, rows, "site int, hour int, weight long")
    units_df = cells.split_into_bootstrap_units(cells_df, "site")
    assert sorted(units_df.groupBy("site", "hour").sum("weight").collect()) == rows
    assert sorted(units_df.groupBy("site").count().collect()) == [
        (0, 30),
        (1, 32),
        (2, 7),
        (3, 500),
    ]


def test_min_leaf_size_counts_rows_not_cells(spark):
    df = spark.range(1_000).selectExpr("int(id < 100) as x", "int(id < 100) * 50 as y")

    def fit_and_predict(min_leaf_rows: int) -> float:
        forest = fit_forest(
            df, "y", replace(FAST_FOREST_SETTINGS, min_leaf_rows=min_leaf_rows), ["x"]
        )
        return forest.predict(df.filter("x = 1")).first().prediction

    assert fit_and_predict(50) == 50
    assert fit_and_predict(300) < 10 and fit_and_predict(600) < 10


@pytest.mark.parametrize("split_first", [False, True])
def test_report_metrics_are_collected_during_training_set_write(
    spark, awkward_dir, split_first
):
    encoded_df, _ = encode_readings(load(spark, awkward_dir, "readings"))
    training_set = prepare_training_set(
        encoded_df, replace(FAST_TRAINING_SETTINGS, split_first=split_first)
    )
    aggregates_by_report = {
        "masking": missingness_aggregates("traffic_volume", "masked_volume"),
        "imputation": recovery_aggregates(
            "masked_volume", F.coalesce("label", "masked_volume")
        ),
    }
    for name, aggregates in aggregates_by_report.items():
        assert training_set.reports[name].inputFiles() == []
        assert (
            training_set.reports[name].collect()
            == training_set.rows.agg(*aggregates).collect()
        )


def test_forest_is_deterministic_across_core_counts(spark, monkeypatch):
    monkeypatch.setattr("roadgauge.models.forest.ROWS_PER_TASK", 100)
    df = spark.range(600).selectExpr("id", "id % 40 as x", "id % 40 * 10 + id % 7 as y")

    def fit_and_predict(cores: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        forest = fit_forest(df.repartition(cores), "y", FAST_FOREST_SETTINGS, ["x"])
        predictions_df = forest.predict(df)
        assert "Exchange" not in get_executed_plan(predictions_df)
        return predictions_df.collect()

    assert fit_and_predict(2) == fit_and_predict(64)


def test_predict_preserves_row_order_and_count(spark):
    features = ["hour_of_day", "location_code"]
    df = spark.range(0, 600, 1, 1).selectExpr(
        "id",
        "id % 24 as hour_of_day",
        "nullif(id % 5, 4) as location_code",
        "id % 5 * 100 as y",
    )
    predictions = (
        fit_forest(df, "y", FAST_FOREST_SETTINGS, features).predict(df).collect()
    )
    expected = [(0, 0), (1, 100), (2, 200), (3, 300), (None, None)] * 120
    assert [(row.location_code, row.prediction) for row in predictions] == expected


def test_predictions_match_mllib_transform(spark, small_dir):
    encoded_df, _ = encode_readings(load(spark, small_dir, "readings"))
    forest = fit_forest(encoded_df, "traffic_volume", ForestSettings(trees=19))
    df = assemble_feature_vector(forest.predict(encoded_df, "own"), FEATURES)
    weighted_sum = F.lit(0.0)
    for index, grove in enumerate(forest.load_groves()):
        df = grove.transform(df, {grove.predictionCol: f"grove_{index}"})
        weighted_sum += F.col(f"grove_{index}") * grove.getNumTrees
    actual, expected = np.array(df.select("own", weighted_sum / 19).collect()).T
    assert actual == pytest.approx(expected, rel=1e-12)


def test_large_training_set_uses_single_fit():
    assert plan_fit_parallelism(500_000, ForestSettings()) == (1, 8)
    assert plan_fit_parallelism(900_000_000, ForestSettings()) == (900, 1)


def test_importance_ties_are_broken_by_feature_name(spark):
    ranked = rank_importances(spark, {"b": 0.25, "c": 0.5, "a": 0.25}, top=2).collect()
    assert ranked == [("c", 0.5, 1), ("a", 0.25, 2)]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (training.train_volume_model_split_first, {"settings": FAST_TRAINING_SETTINGS}),
        (training.fit_forest, {"settings": FAST_FOREST_SETTINGS}),
        (training.fit_forest_per_location, {}),
    ],
)
def test_held_out_volumes_do_not_leak_into_training(
    spark, awkward_dir, tmp_path, job, options
):
    def run_job(data_dir: str) -> list:
        return sorted(job(spark, data_dir, **options).drop("traffic_volume").collect())

    rows = run_job(awkward_dir)
    held_out_ids = {row.reading_id for row in rows if row.split == "test"}
    assert {
        row.reading_id for row in rows if row.prediction is not None
    } == held_out_ids
    assert run_job(write_modified_volumes(tmp_path, held_out_ids)) == rows


def test_per_location_forests_are_accurate_and_stay_within_training_range(
    spark, medium_dir
):
    result_df = training.fit_forest_per_location(spark, medium_dir)
    assert (
        result_df.agg(*error_measures("traffic_volume", "prediction")).first().r2 > 0.85
    )
    train_volume = F.when(F.col("split") == "train", F.col("traffic_volume"))
    location_checks_df = result_df.groupBy("location_id").agg(
        F.count("prediction") == F.ceil(F.count("*") / 5),
        F.min(train_volume) <= F.min("prediction"),
        F.max(train_volume) >= F.max("prediction"),
    )
    assert all(all(row[1:]) for row in location_checks_df.collect())


def test_location_without_training_rows_gets_null_prediction(spark, tmp_path):
    rows = [
        make_reading(0, "once", at(0), 9),
        *[make_reading(n, "twice", at(n), 7) for n in (1, 2)],
    ]
    result_df = training.fit_forest_per_location(
        spark, write_data_dir(tmp_path, readings=rows)
    )
    test_rows = (
        result_df.filter("split = 'test'").select("location_id", "prediction").collect()
    )
    assert sorted(test_rows) == [("once", None), ("twice", 7)]


def test_future_volumes_do_not_leak_into_forecasts(spark, tmp_path):
    def run_forecast(last_volume: float) -> list:
        feed_rows = [
            (hour, "A", at(hour), 100.0 + hour % 24, at(hour)) for hour in range(215)
        ]
        feed_rows += [
            (215, "A", at(215), last_volume, at(215)),
            (216, "new", at(214), 7.0, at(215)),
        ]
        data_dir = write_data_dir(tmp_path / str(last_volume), sensor_feed=feed_rows)
        rows = (
            outlook.next_hours_forecast(spark, data_dir).drop("actual_volume").collect()
        )
        assert len(rows) == 3 * (7 * 24 + 1)
        return sorted(row for row in rows if row.origin_ts < at(215))

    rows = run_forecast(123.0)
    assert rows == run_forecast(9_000.0)
    for _, origin, horizon, _, predicted in rows[:-3]:
        assert predicted == pytest.approx(100 + (origin.hour + horizon) % 24, rel=0.001)
    assert all(5 < row.predicted_volume < 8 for row in rows[-3:])


def write_drift_dataset(
    output_dir: Path, early_feed_volume: float, last_week_volume: float
) -> str:
    """Write two days of historical readings at volume 100 and a feed extending ten days past them.

    The feed reports `early_feed_volume` until its final week, then `last_week_volume`.
    Location B appears in the historical readings, but only with a null volume.
    """
    return write_data_dir(
        output_dir,
        locations=[
            {"location_id": site, "location_name": f"{site} Road"} for site in "AB"
        ],
        hourly_weather=[(at(hour), "Clear") for hour in range(12 * 24)],
        readings=[
            *[make_reading(hour, "A", at(hour), 100) for hour in range(2 * 24)],
            make_reading(99, "B", at(0), None),
        ],
        scenarios=[(n, at(n), at(0).date(), 8, "B Road", "Clear") for n in range(6)],
        sensor_feed=[
            (
                hour,
                "A",
                at(hour),
                early_feed_volume if hour < 5 * 24 else last_week_volume,
                at(hour + 1),
            )
            for hour in range(24, 12 * 24)
        ],
    )


@pytest.mark.parametrize(
    ("early_feed", "last_week", "winner"),
    [(900.0, 900.0, "candidate"), (900.0, 100.0, "current"), (100.0, 100.0, "current")],
)
def test_retrained_model_is_promoted_only_if_better(
    spark, tmp_path, early_feed, last_week, winner
):
    data_dir = write_drift_dataset(tmp_path / "data", early_feed, last_week)
    model_path = f"{tmp_path}/model"
    rows = training.retrain_and_promote(
        spark, data_dir, model_path, FAST_FOREST_SETTINGS
    ).collect()
    assert [row[:3] for row in rows] == [("current", 48, 168), ("candidate", 120, 168)]
    assert [row.model_name for row in rows if row.served] == [winner]
    max_label = ModelStore(spark, model_path).load().forest.facts.label_range[1]
    assert max_label == (900 if winner == "candidate" else 100)


def test_interrupted_retraining_keeps_current_model_in_service(spark, tmp_path):
    data_dir = write_drift_dataset(tmp_path / "data", 900.0, 900.0)
    model_path = f"{tmp_path}/model"
    with stopping_at(ModelStore, "promote", call=2):
        training.retrain_and_promote(spark, data_dir, model_path, FAST_FOREST_SETTINGS)
    assert ModelStore(spark, model_path).load().forest.facts.label_range == [100, 100]


def test_unmonitored_forecast_ignores_target_location_volumes(spark, tmp_path):
    def run_forecast(**volumes: int | None) -> dict[str, list]:
        locations = [
            ("EXP_a", "a", None, None, 300),
            ("EXP_b", "b"),
            ("LOC_c", "c", 1.0, 2.0, 100),
        ]
        observations = [
            (site, at(n), v and v + n) for site, v in volumes.items() for n in range(77)
        ]
        rows = [
            make_reading(n, *observation) for n, observation in enumerate(observations)
        ]
        data_dir = write_data_dir(tmp_path / "data", locations=locations, readings=rows)
        result_df = outlook.unmonitored_location_forecast(
            spark, data_dir, f"{tmp_path}/out"
        )
        sorted_rows = sorted(result_df.collect())
        return {
            s[0]: [r.predicted_volume for r in sorted_rows if r[0] == s[0]]
            for s in locations
        }

    baseline = run_forecast(EXP_a=310, LOC_c=90)
    modified = run_forecast(EXP_a=10**15, LOC_c=90)
    with_nulls = run_forecast(EXP_a=None, LOC_c=90)
    assert (
        baseline["EXP_a"]
        == modified["EXP_a"]
        == with_nulls["EXP_a"]
        == with_nulls["EXP_b"]
    )
    assert (
        baseline["LOC_c"] != modified["LOC_c"] and with_nulls["LOC_c"] == [None] * 384
    )
