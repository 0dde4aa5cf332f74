"""K-means over embeddings, using exact integer arithmetic for the same result on any Spark cluster.

Each vector's distances to a few pivots are computed once and stored with it as apex coordinates
(see ``simplex``). The assignment step uses these to bound the distance to every centroid, and
computes exact distances only for the centroids that the bounds cannot prune.

Each iteration is a single scan with map-side aggregation, so skewed cluster sizes add no cost.
Only the centroids (``clusters`` times ``dimensions`` values) are collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgauge.functions.columns import is_finite
from roadgauge.llm.arrays import build_list_array, run_start_mask
from roadgauge.llm.frames import with_struct_fields, workspace
from roadgauge.llm.simplex import Simplex, squared_distances
from roadgauge.operators.joins import lookup_join
from roadgauge.session import create_small_df
from roadgauge.sources.scratch import materialize

# Scaled components are clamped to this magnitude so that they fit in a long.
MAX_COMPONENT_MAGNITUDE = 2.0**62
# Centroids are shipped with every task, so their total size is capped (128 MB).
MAX_CENTROID_VALUES = 1 << 24
# Maximum components compared at once. A batch always covers at least one vector and all centroids.
MAX_VALUES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class ClusterSettings:
    """Embedding and k-means parameters. ``pivots`` only affects pruning, never the clustering."""

    clusters: int = 16
    iterations: int = 3
    dimensions: int = 64
    # Each component x is quantised to the integer floor(scale * x).
    scale: int = 64
    seed: int = 1
    pivots: int = 16

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.pivots) < 1 or self.iterations < 0:
            raise ValueError("counts must be positive, and iterations not negative")
        if self.clusters * self.dimensions > MAX_CENTROID_VALUES:
            raise ValueError(
                f"the centroids may hold at most {MAX_CENTROID_VALUES} numbers"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """K-means output: the valid input rows in ``members`` and one row per centroid in ``clusters``.

    ``members`` adds the assigned ``cluster``, the squared ``distance`` to its centroid, and
    ``compared``, the number of exact distances computed for the row. ``clusters`` has the
    ``centroid``, ``size`` and ``cluster_inertia`` (the sum of the members' distances).
    """

    members: DataFrame
    clusters: DataFrame

    def inertia(self) -> int | None:
        """Return the sum of all distances, or None if there are no members or it overflows a long."""
        return self.clusters.agg(_exact_sum("cluster_inertia")).first()[0]

    def members_with(self, *columns: Column | str) -> DataFrame:
        """Return ``members`` joined with the given columns or expressions from ``clusters``."""
        cluster_details = self.clusters.select("cluster", *columns)
        return lookup_join(self.members, cluster_details, ["cluster"], ["vec_id"])


def cluster_vectors(
    df: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> ClusteringResult:
    """Cluster rows with ``vec_id`` and ``embedding`` columns by squared Euclidean distance.

    Rows are dropped if the embedding is null, has the wrong length, or has a null or non-finite
    component. The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``;
    duplicate ids are ordered by vector, and null ids sort last. With fewer vectors than clusters
    there are fewer centroids. Duplicate rows are counted each time. Distance ties go to the lowest
    cluster id. Each centroid is updated to the floor of its members' mean, or left unchanged if its
    cluster is empty.

    Distance comparisons are exact at any magnitude. A ``distance`` or inertia that overflows a long
    is null.
    """
    spark = df.sparkSession
    points = _quantise_embeddings(df, settings)
    centroids = _init_centroids(points, settings)
    # With no valid rows there are no centroids, so use the origin as a placeholder. It is never queried.
    origin = np.zeros((1, settings.dimensions), np.int64)
    simplex = Simplex.spanning(centroids if len(centroids) else origin, settings.pivots)
    with workspace(spark) as persist_result:
        projected = materialize(
            points.withColumn("apex", _make_apex_projector(simplex)("point"))
        )
        for _ in range(settings.iterations):
            centroids = _update_centroids(
                centroids, _assign_clusters(projected, simplex, centroids)
            )
        assigned = _assign_clusters(projected, simplex, centroids)
        row = F.col("row")
        for name in ("cluster", "distance", "compared"):
            row = row.withField(name, F.col(name))
        members = persist_result(assigned.select(F.inline(F.array(row))))

    totals = members.groupBy("cluster").agg(F.count("*"), _exact_sum("distance"))
    totals = {cluster: stats for cluster, *stats in totals.collect()}
    clusters = create_small_df(
        spark,
        [
            (i, centroid, *totals.get(i, (0, 0)))
            for i, centroid in enumerate(centroids.tolist())
        ],
        "cluster int, centroid array<long>, size long, cluster_inertia long",
    )
    return ClusteringResult(members, clusters)


def find_nearest_centroids(
    points: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    centroids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid, squared distance and number of exact comparisons.

    The distance to the centroid with the smallest upper bound is computed first. Centroids whose
    lower bound exceeds that distance cannot be closer or tied, so they are pruned.
    """
    all_rows = np.arange(len(points))
    initial_ids = upper_bounds.argmin(axis=1)
    initial_distances = squared_distances(points, centroids[initial_ids])
    is_candidate = lower_bounds <= np.sqrt(initial_distances.astype(float))[:, None]
    is_candidate[all_rows, initial_ids] = False
    rows, candidate_ids = np.nonzero(is_candidate)

    distances = np.concatenate(
        [initial_distances, squared_distances(points[rows], centroids[candidate_ids])]
    )
    rows = np.concatenate([all_rows, rows])
    clusters = np.concatenate([initial_ids, candidate_ids])
    order = np.lexsort((clusters, distances, rows))
    nearest = order[run_start_mask(rows[order])]
    return clusters[nearest], distances[nearest], np.bincount(rows)


def _quantise_embeddings(df: DataFrame, settings: ClusterSettings) -> DataFrame:
    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * settings.scale
        limit = F.lit(MAX_COMPONENT_MAGNITUDE)
        return F.floor(F.greatest(F.least(scaled, limit), -limit))

    is_valid = (F.size("embedding") == settings.dimensions) & F.forall(
        "embedding", is_finite
    )
    point = F.transform("embedding", quantise).alias("point")
    return df.filter(is_valid).select(F.struct("*").alias("row"), point)


def _init_centroids(points: DataFrame, settings: ClusterSettings) -> np.ndarray:
    id_hash = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("row.vec_id").cast("string")), 256
    )
    ordered = points.select(id_hash.alias("draw"), "point").orderBy(
        F.asc_nulls_last("draw"), "point"
    )
    seeds = ordered.limit(settings.clusters).toArrow()["point"]
    return _to_matrix(seeds.combine_chunks(), settings.dimensions)


def _make_apex_projector(simplex: Simplex) -> Callable[[str], Column]:
    n_pivots, dimensions = simplex.pivots.shape

    @F.arrow_udf("array<double>")
    def project(points: pa.Array) -> pa.Array:
        apexes = simplex.apexes(_to_matrix(points, dimensions))
        return build_list_array(apexes.ravel(), np.full(len(points), n_pivots))

    return project


def _assign_clusters(
    projected: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> DataFrame:
    centroid_apexes = simplex.apexes(centroids)

    @F.arrow_udf("cluster int, distance long, compared int")
    def assign(points: pa.Array, apexes: pa.Array) -> pa.Array:
        points, apexes = _to_matrix(points, centroids.shape[1]), _to_matrix(
            apexes, centroid_apexes.shape[1]
        )
        batch_size = max(MAX_VALUES_PER_BATCH // centroids.size, 1)
        results = [
            find_nearest_centroids(
                points[batch],
                *simplex.bounds(apexes[batch], centroid_apexes),
                centroids,
            )
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(points), batch_size)
            )
        ]
        clusters, distances, n_compared = map(
            np.concatenate, zip(*results, strict=True)
        )
        overflow = distances > np.iinfo(np.int64).max
        distances = pa.array(
            np.where(overflow, 0, distances).astype(np.int64), mask=overflow
        )
        columns = [clusters.astype(np.int32), distances, n_compared.astype(np.int32)]
        return pa.StructArray.from_arrays(columns, ["cluster", "distance", "compared"])

    return with_struct_fields(projected, assign("point", "apex"))


def _update_centroids(centroids: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """Return the floor of each cluster's mean, summing as decimals to avoid overflow."""
    components = assigned.select(
        "cluster", F.posexplode("point").alias("position", "value")
    )
    total = F.sum(F.col("value").cast("decimal(28, 0)"))
    count = F.count("*")
    sums = components.groupBy("cluster", "position").agg(
        total.alias("total"), count.alias("count")
    )
    means = sums.select(
        "cluster", "position", F.expr("(total - pmod(total, count)) div count")
    )
    clusters, positions, values = (
        column.to_numpy() for column in means.toArrow().columns
    )
    updated = centroids.copy()
    updated[clusters, positions] = values
    return updated


def _exact_sum(column: str) -> Column:
    total = F.sum(F.col(column).cast("decimal(28, 0)")).try_cast("long")
    return F.when(F.count(column) == F.count("*"), total)


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)
