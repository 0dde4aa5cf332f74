"""Tests that only locations with few cells are split into smaller bootstrap units."""

from roadgauge.models.cells import split_into_bootstrap_units
from tests.work import capture_materialized_tables


def test_unsplit_cells_are_not_shuffled_or_rematerialized(spark, monkeypatch):
    cells_df = spark.range(90).selectExpr(
        "id % 3 as site", "id as hour", "2L as weight"
    )
    materialized_tables = capture_materialized_tables(monkeypatch)
    units_df = split_into_bootstrap_units(cells_df, "site")
    assert sorted(units_df.collect()) == sorted(cells_df.collect())
    assert "Exchange" not in units_df._jdf.queryExecution().executedPlan().toString()
    assert sum(row_count for _, row_count, _ in materialized_tables) == 0
