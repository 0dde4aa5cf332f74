"""Check that row-level KNN imputation within tiles exactly matches cell-level imputation."""

import random
import re

import numpy as np
import pytest

from roadgauge.operators import neighbours
from roadgauge.operators.imputation import impute_cells, knn_impute
from roadgauge.operators.lattice import NUM_SHELLS, find_adjacent_donors
from roadgauge.session import create_small_df
from tests.work import capture_materialized_tables

FEATURES = ["site", "hour"]


@pytest.mark.parametrize("sizes", [[400], [12, 30], [9, 6, 3, 2, 2], [2] * 7], ids=str)
@pytest.mark.parametrize("k", [1, 5])
def test_adjacent_donors_match_brute_force_search(sizes, k):
    rng = np.random.default_rng(k)
    points, donors = (
        rng.integers(-1, sizes, (n, len(sizes))) * 1.0 for n in (5_000, 300)
    )
    points[0, 0] = donors[0, 0] = 2e9
    distances = np.square(points[:, None] - donors).sum(axis=2)
    expected_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    distances = np.take_along_axis(distances, expected_indices, axis=1)
    is_resolved, actual_indices, actual_distances = find_adjacent_donors(
        points, donors, k
    )
    assert is_resolved.any()
    np.testing.assert_array_equal(is_resolved, distances[:, -1] < NUM_SHELLS)
    np.testing.assert_array_equal(
        actual_indices[is_resolved], expected_indices[is_resolved]
    )
    np.testing.assert_array_equal(actual_distances[is_resolved], distances[is_resolved])


def test_typical_rows_are_imputed_without_ranking_or_join(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id", "id div 9 site", "id % 9 hour", "nullif(id % 2, 0) y"
    )
    materialized = capture_materialized_tables(monkeypatch)
    imputed_df = knn_impute(df, "y", ["id"], FEATURES, axis="site")
    assert [row.filled_volume for row in imputed_df.collect()] == [1] * 900
    assert not any("row_number" in plan for *_, plan in materialized)
    assert "Join" not in imputed_df._jdf.queryExecution().executedPlan().toString()


def test_skewed_all_null_and_distant_sites_match_cell_imputation(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROWS_PER_SITE", 100)
    rng, rows = random.Random(3), []
    for row_id in range(2_500):
        site = rng.choice([*range(150), *[7, 70] * 25, 5_000, None])
        is_missing = site in range(40, 110) or rng.random() < 0.5
        hour = rng.choice([*range(12), rng.randrange(-300, 900), None])
        rows.append(
            (row_id, site, hour, None if is_missing else rng.random(), f"note {row_id}")
        )
    df = create_small_df(
        shuffling_spark, rows, "id long, site int, hour int, y double, note string"
    )
    index = neighbours.DonorIndex(df, FEATURES, "y", ["id"], axis="site")
    imputed_by_cell = {row[:2]: row[2:] for row in impute_cells(index).collect()}
    expected = [
        row
        + (
            imputed_by_cell.get(row[1:3], (None, None))
            if row[3] is None
            else (row[3], None)
        )
        for row in rows
    ]
    assert (
        sorted(knn_impute(df, "y", ["id"], FEATURES, axis="site").collect()) == expected
    )


def test_preserves_columns_with_map_type_or_reserved_name(spark):
    extra_columns = ["map(id, 'a') as notes", "-id as tile"]
    df = spark.range(2).selectExpr(
        "id", "id as site", "nullif(id, 0) as y", *extra_columns
    )
    imputed_row = (
        knn_impute(df, "y", ["id"], ["site"], k=1, axis="site").filter("id = 0").first()
    )
    assert (imputed_row.notes, imputed_row.tile, imputed_row.filled_volume) == (
        {0: "a"},
        0,
        1,
    )


def test_tiles_use_single_sort_key_and_tolerate_key_collisions(spark, monkeypatch):
    volume_expr = "if(id between 60 and 500 or id % 2 = 0, null, id) y"
    df = spark.range(600).selectExpr(
        "id", "id div 3 - 50 site", "id % 3 hour", volume_expr
    )
    materialized = capture_materialized_tables(monkeypatch)
    imputed_rows = sorted(knn_impute(df, "y", ["id"], FEATURES, axis="site").collect())
    first_pass_plan = next(plan for *_, plan in materialized if "fill_tile" in plan)
    assert (
        re.findall(r"Sort \[(\w+)#\w+ ASC NULLS FIRST\]", first_pass_plan)
        == ["party"] * 2
    )
    monkeypatch.setattr(neighbours, "_PARTIES_PER_TILE", 2)
    assert (
        sorted(knn_impute(df, "y", ["id"], FEATURES, axis="site").collect())
        == imputed_rows
    )
