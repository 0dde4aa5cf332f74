"""Regression metrics as aggregate expressions that support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadgauge.functions.columns import ColumnOrName, as_column

# Exclusive lower bound on R² for each grade.
EXCELLENT_R2_THRESHOLD = 0.85
GOOD_R2_THRESHOLD = 0.70


def error_measures(actual: ColumnOrName, predicted: ColumnOrName) -> list[Column]:
    """Compute ``row_count``, ``mae``, ``rmse`` and ``r2`` over rows where both values are non-null.

    If the actual values are constant, R² is 1 for a perfect fit and 0 otherwise.
    """
    error = as_column(predicted).cast("double") - as_column(actual)
    paired_actual = F.when(error.isNotNull(), as_column(actual))
    mse = F.avg(error * error)
    r2 = (
        F.when(
            F.min(paired_actual) < F.max(paired_actual),
            1 - mse / F.var_pop(paired_actual),
        )
        .when(mse == 0, 1.0)
        .when(mse > 0, 0.0)
    )
    return [
        F.count(error).alias("row_count"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    ]


def grade(r2: ColumnOrName) -> Column:
    """Classify an R² score as ``excellent``, ``good`` or ``needs tuning``."""
    r2 = as_column(r2)
    return (
        F.when(r2 > EXCELLENT_R2_THRESHOLD, "excellent")
        .when(r2 > GOOD_R2_THRESHOLD, "good")
        .otherwise("needs tuning")
    )
