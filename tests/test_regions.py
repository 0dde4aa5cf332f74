"""Tests for forests whose top tree levels partition a large road network into regions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from roadgauge.functions.accuracy import error_measures
from roadgauge.models.attribution import effect_columns, explain
from roadgauge.models.forest import ForestSettings, fit_forest
from roadgauge.models.regions import compute_trunk_depth
from roadgauge.models.trees import compute_feature_importances
from roadgauge.plans import training

FEATURES = ["hour_of_day", "location_code"]
REGIONAL_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=12, region_codes=8)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data for 30 sites with non-contiguous codes and non-monotonic volumes."""
    features_df = spark.range(6_000).selectExpr("id", "id % 30 * 3 as location_code")
    features_df = features_df.selectExpr("*", "id div 30 % 2 as hour_of_day")
    return features_df.selectExpr(
        "*", "location_code * 37 % 101 + 500 * hour_of_day as y"
    )


@pytest.fixture(scope="module")
def forest(rows):
    return fit_forest(rows, "y", REGIONAL_FOREST_SETTINGS, FEATURES)


@pytest.mark.parametrize(
    ("codes", "region_codes", "levels"),
    [
        (1, 1, 0),
        (3, 1, 1),
        (64, 64, 0),
        (65, 64, 1),
        (300, 64, 3),
        (3_000, 64, 6),
        (10**6, 64, 7),
    ],
)
def test_trunk_depth_avoids_empty_regions_and_is_at_most_half_max_depth(
    codes, region_codes, levels
):
    assert compute_trunk_depth(codes, region_codes, 15) == levels


def test_regional_forest_fits_every_site_with_fewer_bins_than_sites(rows, forest):
    predictions = forest.predict(rows).collect()
    assert [row.prediction for row in predictions] == pytest.approx(
        [row.y for row in predictions]
    )
    assert (forest.facts.regions, forest.facts.trees) == (4, 3)
    assert forest.facts.bins < 30


def test_merged_trees_are_in_preorder_with_consistent_node_stats(forest):
    nodes = {(row.tree, row.node): row for row in forest.nodes().collect()}

    def visit(tree_id: int, node_id: int, depth: int) -> list[int]:
        node = nodes[tree_id, node_id]
        assert depth <= REGIONAL_FOREST_SETTINGS.max_depth
        if node.left < 0:
            return [node_id]
        left = nodes[tree_id, node.left]
        right = nodes[tree_id, node.right]
        p_left = left.weight / node.weight
        assert node.weight == left.weight + right.weight
        assert node.estimate == pytest.approx(
            p_left * left.estimate + (1 - p_left) * right.estimate
        )
        assert node.gain == pytest.approx(
            (p_left - p_left**2) * (left.estimate - right.estimate) ** 2
        )
        return [
            node_id,
            *visit(tree_id, node.left, depth + 1),
            *visit(tree_id, node.right, depth + 1),
        ]

    visited = [
        (tree_id, node_id) for tree_id in range(3) for node_id in visit(tree_id, 0, 0)
    ]
    assert visited == sorted(nodes) and len(nodes) == forest.facts.nodes
    assert {nodes[tree_id, 0].threshold for tree_id in range(3)} == {44.5}


def test_node_table_feature_importances_match_mllib(rows, forest):
    mllib_forest = fit_forest(
        rows, "y", replace(REGIONAL_FOREST_SETTINGS, region_codes=None), FEATURES
    )
    expected = list(mllib_forest.facts.importances.values())
    assert compute_feature_importances(mllib_forest.nodes(), 2) / 3 == pytest.approx(
        expected
    )
    assert list(forest.facts.importances.values()) == pytest.approx(expected, abs=0.01)


def test_regional_forest_supports_save_load_and_explain(rows, forest, tmp_path):
    PipelineModel([forest]).save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model")).stages[0]
    explained = explain(loaded, loaded.predict(rows), ["id"]).collect()
    sums = [sum(row[name] for name in effect_columns(FEATURES)) for row in explained]
    assert sums == pytest.approx([row.prediction for row in explained], abs=1e-9)
    assert sums == pytest.approx([row.y for row in explained], abs=1e-9)
    with pytest.raises(ValueError, match="node table"):
        loaded.load_groves()


def test_single_region_forest_matches_mllib_forest(rows):
    single_region_forest, mllib_forest = (
        fit_forest(
            rows, "y", replace(REGIONAL_FOREST_SETTINGS, region_codes=codes), FEATURES
        )
        for codes in (30, None)
    )
    assert sorted(single_region_forest.nodes().collect()) == sorted(
        mllib_forest.nodes().collect()
    )


def test_bootstrap_never_drops_single_row_regions(spark):
    df = spark.range(4).selectExpr("id as location_code", "100 + id as y")
    forest = fit_forest(
        df,
        "y",
        replace(REGIONAL_FOREST_SETTINGS, trees=10, region_codes=1),
        ["location_code"],
    )
    predictions = forest.predict(df).select("prediction", "y").collect()
    assert np.allclose(*np.array(predictions).T)


def test_regional_forest_holdout_accuracy(spark, medium_dir):
    settings = ForestSettings(trees=10, region_codes=8)
    predictions_df = training.fit_forest_by_region(spark, medium_dir, settings)
    assert (
        predictions_df.agg(*error_measures("traffic_volume", "prediction")).first().r2
        > 0.85
    )


def test_large_network_avoids_per_region_mllib_fits(spark, monkeypatch):
    monkeypatch.setattr("pyspark.ml.regression.RandomForestRegressor.fit", None)
    df = spark.range(12_000).selectExpr(
        "id % 200 as location_code", "id div 6000 as hour_of_day"
    )
    df = df.selectExpr("*", "location_code div 25 * 37 % 11 + 50 * hour_of_day as y")
    forest = fit_forest(
        df, "y", ForestSettings(trees=3, max_depth=4, region_codes=50), FEATURES
    )
    predictions = forest.predict(df).collect()
    assert [row.prediction for row in predictions] == pytest.approx(
        [row.y for row in predictions]
    )
    assert (forest.facts.regions, forest.facts.nodes) == (4, 3 * 31)
