"""Test clustering with simplex bounds against a pure-Python integer k-means reference."""

import hashlib
import math

import numpy as np
import pytest

from roadgauge.llm.clustering import ClusterSettings, cluster_vectors
from roadgauge.llm.simplex import Simplex
from roadgauge.session import create_small_df
from tests.llm.texts import assert_extra_columns_preserved, with_conflicting_columns

SETTINGS_2D = ClusterSettings(clusters=3, dimensions=2, scale=1)


def create_vectors_df(spark, embeddings, ids=None):
    rows = zip(ids or range(len(embeddings)), embeddings, strict=True)
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def reference_kmeans(embeddings: list, settings: ClusterSettings) -> tuple[list, list]:
    """Return (squared distance, cluster) pairs and the final centroids. IDs are list indices."""
    points = [[math.floor(settings.scale * x) for x in vector] for vector in embeddings]
    order = sorted(
        range(len(points)), key=lambda n: hashlib.sha256(f"1:{n}".encode()).hexdigest()
    )
    centroids = [points[n] for n in order[: settings.clusters]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        ]
        return min(distances), distances.index(min(distances))

    for _ in range(settings.iterations):
        labels = [find_nearest_centroid(point)[1] for point in points]
        for cluster in set(labels):
            members = [
                point for point, label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return list(map(find_nearest_centroid, points)), centroids


def assert_matches_reference_kmeans(
    spark, embeddings: list, settings: ClusterSettings
) -> list:
    result = cluster_vectors(create_vectors_df(spark, embeddings), settings)
    members = result.members.orderBy("vec_id").collect()
    clusters = result.clusters.collect()
    expected, centroids = reference_kmeans(embeddings, settings)

    def to_long_or_none(value: int) -> int | None:
        return value if value < 2**63 else None

    actual = [(row.distance, row.cluster) for row in members]
    assert actual == [
        (to_long_or_none(distance), cluster) for distance, cluster in expected
    ]
    assert [row.centroid for row in clusters] == centroids
    for row in clusters:
        distances = [
            distance for distance, cluster in expected if cluster == row.cluster
        ]
        assert (row.size, row.cluster_inertia) == (
            len(distances),
            to_long_or_none(sum(distances)),
        )
    assert result.inertia() == to_long_or_none(
        sum(distance for distance, _ in expected)
    )
    return members


@pytest.mark.parametrize(("pivots", "most_compared"), [(1, 16), (16, 4)])
def test_bounds_prune_comparisons_without_changing_results(
    shuffling_spark, pivots, most_compared
):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(10, 64))[rng.integers(10, size=400)]
    embeddings = (centers + rng.normal(scale=0.2, size=centers.shape)).tolist()
    settings = ClusterSettings(pivots=pivots)
    members = assert_matches_reference_kmeans(shuffling_spark, embeddings, settings)
    assert np.mean([row.compared for row in members]) < most_compared


def test_breaks_ties_by_lowest_cluster_id_and_keeps_empty_cluster_centroids(spark):
    lattice = np.random.default_rng(0).integers(-1, 2, (200, 2)).astype(float).tolist()
    members = assert_matches_reference_kmeans(
        spark, lattice, ClusterSettings(12, 2, 2, 1)
    )
    assert len({row.cluster for row in members}) < 12


@pytest.mark.parametrize("wild", [3e9, 1e17])
def test_extreme_values_are_compared_exactly(spark, wild):
    embeddings = [[wild * sign, float(n)] for n in range(6) for sign in (-1, 0, 1)] + [
        [0.0, wild]
    ]
    assert_matches_reference_kmeans(spark, embeddings, SETTINGS_2D)


@pytest.mark.parametrize(
    ("rank", "size"), [(1, 100), (3, 10**15), (40, 100), (40, 10**7)]
)
def test_distances_are_within_simplex_bounds(rank, size):
    rng = np.random.default_rng(rank)
    points = rng.integers(-size, size, (300, rank)) @ rng.integers(-3, 4, (rank, 40))
    simplex = Simplex.spanning(points[:20], 12)
    assert len(simplex.pivots) == min(rank + 1, 12)
    lower, upper = simplex.bounds(*[simplex.apexes(points)] * 2)
    distances = np.linalg.norm((points[:, None] - points).astype(float), axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()
    if rank < 12:
        assert (upper - lower).max() < 0.01 * distances.max()


def test_drops_invalid_vectors_and_keeps_other_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid = [[0.5, -0.5], [0.5, -0.5], [9.0, 9.0], [1e300, 0.0]]
    df = create_vectors_df(spark, invalid + valid, [*range(7), 7, 7, None, 8])
    settings = ClusterSettings(dimensions=2, scale=1)
    result = cluster_vectors(
        with_conflicting_columns(df, "cluster", "point", "apex"), settings
    )
    assert_extra_columns_preserved(result.members)
    members = result.members_with("size").orderBy("vec_id").collect()
    actual = [(row.vec_id, row.distance, row.size, row.point) for row in members]
    assert actual == [
        (None, 0, 1, "mine"),
        (7, 0, 2, "mine"),
        (7, 0, 2, "mine"),
        (8, 0, 1, "mine"),
    ]
    assert members[0].cluster == 3


def test_empty_input_has_no_clusters(spark):
    result = cluster_vectors(create_vectors_df(spark, []))
    assert result.members.collect() == result.clusters.collect() == []
    assert result.inertia() is None
