"""Test KNN imputation with fractional and missing features against a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadgauge.operators import blocks
from roadgauge.operators.blocks import BlockKnnSearch
from roadgauge.operators.imputation import knn_impute, numeric_knn_impute
from roadgauge.operators.neighbours import DonorIndex
from roadgauge.session import create_small_df
from tests.compare import assert_same_rows
from tests.tables import at

SCHEMA = "id bigint, north double, east double, hour int, flag int, value double"
FEATURES = ["north", "east", "hour", "flag"]


def brute_force_knn_impute(rows: list[tuple], k: int) -> list[tuple]:
    """Return each row's ID, donor IDs and observed or imputed value using brute-force KNN."""
    points = {row[0]: np.array(row[1:-1], float) for row in rows}
    donors = [
        row for row in rows if row[-1] is not None and np.isfinite(points[row[0]]).all()
    ]
    donor_points = np.array([points[row[0]] for row in donors])
    result = []
    for row_id, *_, value in rows:
        nearest = []
        if value is None:
            dist_sq = np.square(donor_points - points[row_id])[
                :, np.isfinite(points[row_id])
            ].sum(axis=1)
            nearest = sorted(
                (round(d, 9), r[0], r[-1]) for d, r in zip(dist_sq.tolist(), donors)
            )[:k]
            weights = [d == 0 if nearest[0][0] == 0 else d**-0.5 for d, *_ in nearest]
            value = float(np.average([donor[-1] for donor in nearest], weights=weights))
        result.append((row_id, [donor[1] for donor in nearest], value))
    return result


def generate_skewed_rows(missing_rate: float) -> list[tuple]:
    """Generate closely spaced sites with a hot key (1/3 of rows), a null region and outliers."""
    rng = random.Random(3)
    sites = [(n / 10, n % 7 * 0.3) for n in range(-60, 60)]
    sites += [(500.5 + n, -90.25) for n in range(9)]
    rows = [(-1, 1e18, 0.0, 0, 0, 5.0), (-2, 0.0, -1e6, 0, 0, None)]
    for row_id in rng.sample(range(10_000), 1_500):
        site = sites[0] if rng.random() < 1 / 3 else rng.choice(sites)
        values = [*site, rng.randrange(6), rng.randrange(2)]
        missing_values = [rng.choice([None, math.nan, math.inf]), None, None, None]
        values = [
            m if rng.random() < missing_rate else v
            for v, m in zip(values, missing_values)
        ]
        rows.append(
            (
                row_id,
                *values,
                None if site[0] > 99 or rng.random() < 0.4 else row_id / 7,
            )
        )
    return rows


@pytest.mark.parametrize(
    ("session", "k", "block_rows"), [("shuffling_spark", 5, 32), ("spark", 30, 25)]
)
def test_imputation_matches_brute_force(request, monkeypatch, session, k, block_rows):
    monkeypatch.setattr(blocks, "FAN_OUT", 6)
    monkeypatch.setattr(blocks, "MAX_VIEWS", 3)
    rows = [*generate_skewed_rows(0.15), (-3, None, None, None, None, None)]
    df = create_small_df(request.getfixturevalue(session), rows, SCHEMA).repartition(3)
    imputed_df = numeric_knn_impute(df, "value", ["id"], FEATURES, k, block_rows)
    actual = imputed_df.select("id", "donors.id", "filled_volume").collect()
    assert_same_rows(actual, brute_force_knn_impute(rows, k))


def test_fractional_axis_uses_exact_distances(spark):
    rows = generate_skewed_rows(0)
    df = create_small_df(spark, [*rows, (-3, None, 0.0, 0, 0, None)], SCHEMA)
    imputed_df = knn_impute(df, "value", ["id"], FEATURES, axis="north")
    expected = [
        (-3, None),
        *[(row_id, value) for row_id, _, value in brute_force_knn_impute(rows, 5)],
    ]
    assert_same_rows(imputed_df.select("id", "filled_volume").collect(), expected)
    with pytest.raises(TypeError, match="north is not a whole number"):
        DonorIndex(df, FEATURES, "value", ["id"], axis="north")


def test_search_probes_few_blocks_per_query(spark, monkeypatch):
    probe_counts = []
    original_search = BlockKnnSearch._search

    def search_spy(self, queries, donors):
        probe_counts.append(queries.count())
        return original_search(self, queries, donors)

    monkeypatch.setattr(BlockKnnSearch, "_search", search_spy)
    coords = {name: F.xxhash64("id", F.lit(name)) / 1e17 for name in ("north", "east")}
    df = spark.range(60_000).withColumns(
        {**coords, "value": F.expr("nullif(id % 5, 0)")}
    )
    assert (
        BlockKnnSearch(list(coords), ["id"], 5, 200).nearest(df, "value").count()
        == 12_000
    )
    assert sum(probe_counts) < 3 * 12_000


def test_block_search_computes_few_exact_distances_per_query(monkeypatch):
    distance_counts = []
    original_distances_sq = blocks._distances_sq

    def distances_sq_spy(points, donors):
        result = original_distances_sq(points, donors)
        distance_counts.append(result.size)
        return result

    monkeypatch.setattr(blocks, "_distances_sq", distances_sq_spy)
    axes = list("abcdefgh")
    points = np.random.default_rng(1).random((8, 4_400))
    donor_columns = dict.fromkeys(["rank", "donor", "value"], np.arange(4_400))
    table = pa.table(
        {**dict(zip(axes, points)), **donor_columns, "radius": np.full(4_400, np.inf)}
    )
    matches = blocks._search_block(axes, 5, table[4_000:], table[:4_000])
    dist_sq = np.square(points[:, 4_000:, None] - points[:, None, :4_000]).sum(axis=0)
    donor_ids = [
        [match["donor"] for match in row] for row in matches["neighbours"].to_pylist()
    ]
    assert donor_ids == dist_sq.argsort(axis=1)[:, :5].tolist()
    assert sum(distance_counts) < 50 * 400
