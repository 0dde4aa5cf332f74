"""General helpers for building column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite numbers and false for null, NaN and positive or negative infinity."""
    return F.coalesce(
        F.abs(as_column(column).cast("double")) < float("inf"), F.lit(False)
    )


def as_flag(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(as_column(condition), 1).otherwise(0)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the denominator is not positive."""
    return F.when(
        as_column(denominator) > 0, as_column(numerator) / as_column(denominator)
    )


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` constant as a single expression, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
