"""Test that KNN search avoids unnecessary shuffles of neighbour lists, its widest rows."""

import pytest

from roadgauge.operators.imputation import impute_cells
from roadgauge.operators.neighbours import DonorIndex
from tests.work import capture_materialized_tables


def test_queries_at_tile_boundaries_do_not_merge_neighbour_lists(spark, monkeypatch):
    df = spark.range(61).selectExpr(
        "id", "id as location_code", "nullif(id % 2, 1) as y"
    )
    materialized = capture_materialized_tables(monkeypatch)
    nearest_df = DonorIndex(df, ["location_code"], "y", ["id"], k=2).nearest()
    actual = dict(nearest_df.select("location_code", "neighbours.id").collect())
    assert actual == {site: [site - 1, site + 1] for site in range(1, 60, 2)}
    assert not any("collect_list" in plan for *_, plan in materialized)


def test_imputation_does_not_materialize_neighbour_lists(spark, monkeypatch):
    df = spark.range(11).selectExpr(
        "id", "id as location_code", "if(id < 3, id * 10, null) as y"
    )
    materialized = capture_materialized_tables(monkeypatch)
    imputed = impute_cells(
        DonorIndex(df, ["location_code"], "y", ["id"], k=1)
    ).collect()
    assert sorted(imputed) == [
        (site, pytest.approx(20), site - 2) for site in range(3, 11)
    ]
    assert not any("neighbours" in columns for columns, *_ in materialized)
