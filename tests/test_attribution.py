"""Tests for feature attribution and the size of its intermediate tables."""

import pytest

from roadgauge.models.attribution import explain
from roadgauge.models.forest import ForestSettings, fit_forest
from tests.work import capture_materialized_tables


def test_explain_does_not_materialize_rows_per_tree(spark, monkeypatch):
    df = spark.range(400).selectExpr(
        "id", "id % 40 as x", "id % 3 as z", "id % 40 div 10 as y"
    )
    forest = fit_forest(df, "y", ForestSettings(trees=3, max_depth=3), ["x", "z"])
    materialized = capture_materialized_tables(monkeypatch)
    explained = explain(forest, df, ["id"]).collect()
    assert len(explained) == 400 and {row.z_effect for row in explained} == {0}
    sums = [row.base_volume + row.x_effect for row in explained]
    assert sums == pytest.approx([row.y for row in explained])
    assert max(count for _, count, _ in materialized) == 120
