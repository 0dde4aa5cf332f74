"""K-nearest-neighbour imputation of missing volumes, and missing-value metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from roadgauge.functions.columns import ColumnOrName, as_column
from roadgauge.operators.blocks import (
    BLOCK_ROWS,
    BlockKnnSearch,
    build_coordinate_columns,
)
from roadgauge.operators.encoding import FEATURES, all_not_null
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.neighbours import NEIGHBOURS, DonorIndex, RowIndex
from roadgauge.sources.scratch import materialize


def inverse_distance_estimate(neighbours: ColumnOrName) -> Column:
    """Compute the inverse-distance-weighted mean of an array of ``(distance_sq, value)`` structs.

    The array must be sorted nearest first. If there are exact matches (distance 0), only those are
    used, with equal weights. The result is null if there are no neighbours.
    """
    neighbours = as_column(neighbours)
    has_exact_match = F.get(neighbours, 0)["distance_sq"] == 0

    def weight(neighbour: Column) -> Column:
        distance_sq = neighbour["distance_sq"]
        return (
            F.when(distance_sq == 0, 1.0)
            .when(has_exact_match, 0.0)
            .otherwise(1 / F.sqrt(distance_sq))
        )

    weighted_sum = F.aggregate(
        neighbours, F.lit(0.0), lambda acc, x: acc + weight(x) * x["value"]
    )
    total_weight = F.aggregate(neighbours, F.lit(0.0), lambda acc, x: acc + weight(x))
    return F.try_divide(weighted_sum, total_weight)


def impute_cells(index: DonorIndex, cells: DataFrame | None = None) -> DataFrame:
    """Compute ``filled_volume`` and ``donor_distance`` (to the nearest donor) per distinct cell."""
    return materialize(index.nearest(cells, _build_imputation_columns()))


def knn_impute(
    df: DataFrame,
    target: str,
    keys: Sequence[str],
    features: Sequence[str] = FEATURES,
    k: int = NEIGHBOURS,
    axis: str = "location_code",
) -> DataFrame:
    """Add ``filled_volume``: the observed target, or an estimate from the k nearest neighbours.

    Imputed rows also get ``donor_distance`` and are never used as donors. Rows with a null feature
    are neither donors nor imputed. ``df`` is read more than once, so it should be cheap to scan.

    Integer features are searched along ``axis``, the feature whose cardinality grows with the data.
    Falls back to :func:`numeric_knn_impute` if any feature is non-integer or ``axis`` is not one
    of the features.
    """
    all_integral = all(
        isinstance(df.schema[name].dataType, IntegralType) for name in features
    )
    if not (all_integral and axis in features):
        imputed = numeric_knn_impute(
            df.filter(all_not_null(features)), target, keys, features, k
        )
        skipped = df.filter(~all_not_null(features)).withColumn(
            "filled_volume", _nan_to_null(target)
        )
        return imputed.drop("donors").unionByName(skipped, allowMissingColumns=True)

    target_col = _nan_to_null(target)
    df = df.withColumn("filled_volume", target_col)
    if RowIndex.can_carry(df):
        index = RowIndex(df, features, "filled_volume", keys, k, axis)
        unchanged = df.filter(F.isnotnull("filled_volume") | ~all_not_null(features))
        return unchanged.unionByName(
            index.filled_rows(_build_imputation_columns()), allowMissingColumns=True
        )

    estimates = impute_cells(DonorIndex(df, features, "filled_volume", keys, k, axis))
    imputed = lookup_join(
        df.filter(target_col.isNull()).drop("filled_volume"), estimates, features, keys
    )
    return df.filter(target_col.isNotNull()).unionByName(
        imputed, allowMissingColumns=True
    )


def numeric_knn_impute(
    df: DataFrame,
    target: str,
    keys: Sequence[str],
    features: Sequence[str],
    k: int = NEIGHBOURS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Like :func:`knn_impute`, for any numeric features. Adds ``donors`` (keys, nearest first).

    Null and non-finite features are treated as missing. Only rows with all features are donors, and
    distances use a row's non-missing features. ``block_rows`` does not affect the result.
    """
    coords = build_coordinate_columns(features)
    target_col = _nan_to_null(target)
    df = df.withColumn("filled_volume", target_col)
    nearest = BlockKnnSearch(features, keys, k, block_rows).nearest(df, "filled_volume")
    estimates = nearest.select(
        *coords,
        inverse_distance_estimate("neighbours").alias("filled_volume"),
        F.sqrt(F.get("neighbours", 0)["distance_sq"]).alias("donor_distance"),
        F.col("neighbours.donor").alias("donors"),
    )
    imputed = lookup_join(
        df.filter(target_col.isNull()).withColumns(coords),
        estimates,
        list(coords),
        keys,
    )
    observed = df.filter(target_col.isNotNull()).drop("donor_distance", "donors")
    result = observed.unionByName(imputed.drop(*coords), allowMissingColumns=True)
    return result.withColumn("donors", F.coalesce("donors", F.array()))


def missingness_aggregates(before: str, after: str) -> list[Column]:
    """Build aggregates counting values observed before masking, and missing or remaining after."""
    total = F.count("*")
    missing = total - F.count(after)
    return [
        total.alias("total_rows"),
        F.count(before).alias("observed_before"),
        missing.alias("missing_after"),
        F.bround(F.try_divide(missing * 100.0, total), 1).alias("missing_percent"),
        F.count(after).alias("remaining"),
    ]


def recovery_aggregates(before: ColumnOrName, after: ColumnOrName) -> list[Column]:
    """Build aggregates counting nulls before and after imputation, and the values recovered."""
    return [
        (F.count("*") - F.count(before)).alias("missing_before"),
        (F.count("*") - F.count(after)).alias("missing_after"),
        (F.count(after) - F.count(before)).alias("recovered"),
    ]


def _build_imputation_columns() -> dict[str, Column]:
    return {
        "filled_volume": inverse_distance_estimate("neighbours"),
        "donor_distance": F.sqrt(F.get("neighbours", 0)["distance_sq"]),
    }


def _nan_to_null(target: str) -> Column:
    return F.nanvl(F.col(target).cast("double"), F.lit(None))
