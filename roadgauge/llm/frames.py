"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.operators.joins import can_broadcast
from roadgauge.sources.scratch import scratch_scope

# Join key between documents and narrow result tables. Rows share a key only if both id and text
# match, so null or duplicate ids never mix up the results for different texts.
ROW_KEY = ("doc", "text_hash")
ROW_KEY_SCHEMA = "doc long, text_hash long"
NULL_ID_SENTINEL = -(1 << 63)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions for a documents DataFrame. Both are non-null."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.xxhash64("text").alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array lambdas in the body use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names."""
    temp_name = unique_column_name(df, "record")
    # Using a generator stops the optimiser from inlining the expression into each field and filter.
    df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to a narrow result table with at most one row per ``ROW_KEY``.

    The results are broadcast if they pass the size check. Otherwise they are the build side of a
    shuffle hash join, which avoids sorting the document texts.
    """
    join_keys = [unique_column_name(docs, name) for name in ROW_KEY]
    results = (
        F.broadcast(results) if can_broadcast(results) else results.hint("shuffle_hash")
    )
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, row_key_columns(), strict=True))
    ).drop(*result_columns)
    keyed_results = results.withColumnsRenamed(
        dict(zip(ROW_KEY, join_keys, strict=True))
    )
    return keyed_docs.join(keyed_results, join_keys, how).drop(*join_keys)


def sum_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``count_fn`` to each record batch and sum the resulting integer arrays of ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count_fn, batches), np.zeros(shape, np.int64)).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "count": total[total != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, count long")
    cells, counts = partial_sums.groupBy("cell").sum("count").toArrow().columns
    total = np.zeros(shape, np.int64)
    total.ravel()[cells.to_numpy()] = counts.to_numpy()
    return total


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope for an operator and yield a function that persists its final result.

    Each intermediate step is materialized to the shared directory, so its shuffle files are cleaned
    up as soon as it finishes.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
