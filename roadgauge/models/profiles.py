"""Hourly working-day traffic profiles per location, and k-means clustering of those profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.functions.clock import HOURS_PER_DAY
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.sampling import SEED
from roadgauge.session import run_concurrently
from roadgauge.sources.scratch import materialize

NUM_CLUSTERS = 4
NUM_RESTARTS = 4
MAX_ITERATIONS = 200


def build_working_day_profiles(readings_df: DataFrame) -> DataFrame:
    """Return each hour's share of working-day volume for locations with data in all 24 hours."""
    working_day_df = readings_df.filter(
        "traffic_volume > 0 AND is_holiday = 0 AND is_major_event = 0"
    )
    hourly_df = (
        working_day_df.filter(F.col("hour_of_day").between(0, HOURS_PER_DAY - 1))
        .groupBy("location_id", "hour_of_day")
        .agg(F.avg("traffic_volume").alias("mean"))
    )
    means_by_hour = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))[
        "mean"
    ]
    location_means_df = hourly_df.groupBy("location_id").agg(
        means_by_hour.alias("means")
    )
    daily_total = F.aggregate("means", F.lit(0.0), lambda acc, mean: acc + mean)
    return location_means_df.filter(F.size("means") == HOURS_PER_DAY).select(
        "location_id",
        F.transform("means", lambda mean: mean / daily_total).alias("profile"),
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add each profile's k-means ``cluster_id`` and its Euclidean ``distance`` to the centroid."""
    profiles_df = materialize(profiles_df)
    num_clusters = profiles_df.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles_df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})

    vectors_df = profiles_df.withColumn(
        "features", array_to_vector(profiles_df["profile"])
    )
    clustered_df = (
        _fit_best_kmeans(vectors_df, num_clusters, seed)
        .transform(vectors_df)
        .drop("features")
    )
    hourly_means = [F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    centroids_df = materialize(
        clustered_df.groupBy("cluster_id").agg(F.array(hourly_means).alias("centre"))
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return lookup_join(
        clustered_df, centroids_df, ["cluster_id"], ["location_id"]
    ).select(*profiles_df.columns, "cluster_id", distance.alias("distance"))


def _fit_best_kmeans(
    vectors_df: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Run random restarts and pick the model with the most non-empty clusters, then lowest cost."""

    def fit(restart: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            predictionCol="cluster_id",
            initSteps=5,
            maxIter=MAX_ITERATIONS,
            tol=1e-9,
            seed=seed + restart,
        ).fit(vectors_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    return max(
        run_concurrently(vectors_df.sparkSession, fit, range(NUM_RESTARTS)),
        key=score_model,
    )
