"""Test KNN search against manually calculated cases and a brute-force reference."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadgauge.operators import neighbours
from roadgauge.operators.encoding import FEATURES, encode_readings
from roadgauge.operators.imputation import knn_impute
from roadgauge.operators.neighbours import DonorIndex, find_approximate_donors
from roadgauge.session import create_small_df
from roadgauge.sources.tables import load

SCHEMA = "id bigint, site int, hour int, value double"


def distance_sq(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


@pytest.mark.parametrize(
    ("donors", "expected"),
    [
        pytest.param(
            [(0, 100), (0, 200), *[(1, 900)] * 3], 150, id="only exact matches count"
        ),
        pytest.param(
            [(1, 100), (2, 200), (4, 400)], 1200 / 7, id="fewer than five donors"
        ),
        pytest.param(
            [*[(d, 60) for d in range(1, 6)], (6, 9_999)], 60, id="the sixth is ignored"
        ),
        pytest.param(
            [(0, 10 * n) for n in range(1, 7)], 30, id="ties go to the lower key"
        ),
        pytest.param([(0, math.nan)], None, id="no donor"),
    ],
)
def test_knn_impute_weights_nearest_donors_by_inverse_distance(spark, donors, expected):
    rows = [
        (0, 0, 0, None),
        *[(n, site, 0, value) for n, (site, value) in enumerate(donors, 1)],
    ]
    df = create_small_df(spark, rows, SCHEMA)
    imputed_df = knn_impute(df, "value", ["id"], ["site", "hour"], axis="site").orderBy(
        "id"
    )
    imputed_value, *donor_values = [row.filled_volume for row in imputed_df.collect()]
    assert imputed_value == pytest.approx(expected)
    assert donor_values == [None if math.isnan(value) else value for _, value in donors]


@pytest.mark.parametrize(("k", "slack"), [(1, 1), (5, 1), (12, 1), (5, 1.5)])
def test_search_handles_distant_donors_and_long_null_ranges(shuffling_spark, k, slack):
    rng = random.Random(k)
    sites = [*range(150), *range(5_000, 5_040), 2_000_000]
    rows = []
    for row_id in range(1_500):
        site = rng.choice(sites)
        is_missing = 40 <= site < 110 or rng.random() < 0.6
        hour = rng.choice(
            [rng.randrange(24), rng.randrange(24), rng.randrange(-300, 900)]
        )
        rows.append((row_id, site, hour, None if is_missing else row_id))
    df = create_small_df(shuffling_spark, rows, SCHEMA)
    if slack == 1:
        nearest = DonorIndex(df, ["site", "hour"], "value", ["id"], k, "site").nearest()
    else:
        nearest = find_approximate_donors(
            df, ["site", "hour"], "value", ["id"], slack, k, "site"
        )
    nearest = {(row.site, row.hour): row.neighbours for row in nearest.collect()}

    assert nearest.keys() == {row[1:3] for row in rows if row[3] is None}
    for query, matches in nearest.items():
        ranking = sorted(
            (distance_sq(query, r[1:3]), r[0], r[3]) for r in rows if r[3] is not None
        )
        if slack == 1:
            assert matches == ranking[:k]
        else:
            assert len(set(matches)) == k and set(matches) <= set(ranking)
            assert all(
                approx[0] <= slack**2 * exact[0]
                for approx, exact in zip(matches, ranking)
            )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.integers(0, 2**32), st.integers(1, 700), st.integers(1, 12), st.integers(1, 40)
)
def test_pruned_batch_search_matches_brute_force(seed, num_donors, k, spread):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 4, (9, 3))
    donors = rng.integers(-spread, spread, (num_donors, 3))
    k = min(k, num_donors)
    nearest, _ = neighbours._find_nearest_in_batch(points * 1.0, donors.T * 1.0, k)
    pairwise_dist_sq = ((points[:, None] - donors) ** 2).sum(axis=2)
    assert (
        nearest.tolist()
        == pairwise_dist_sq.argsort(kind="stable")[:, :k].ravel().tolist()
    )


def test_finds_exact_match_for_extreme_feature_value():
    outlier = 2.0**31 - 1
    points = np.array([[outlier, 1], [0, 0]])
    donors = np.array([[outlier, 3], [0, 1], [outlier, 1]])
    nearest, dist_sq = neighbours._find_nearest_in_batch(points, donors.T, 2)
    assert nearest[:3].tolist() == [2, 0, 1]
    assert dist_sq[:3].tolist() == [0, 4, 1]
