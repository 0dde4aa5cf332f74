"""Parquet tables that are bucketed by a key, so that joins and windows on it avoid a shuffle.

Spark only reads bucketing metadata from its catalog. These tables store their bucket count in
column metadata, and are registered as external tables only while being written or opened.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadgauge.session import get_shuffle_partitions
from roadgauge.sources import filesystem
from roadgauge.sources.tables import read_output, create_overwrite_writer


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    sort_cols: Sequence[str] = (),
    num_buckets: int | None = None,
) -> None:
    """Overwrite ``path`` with ``df`` bucketed by ``key``, writing one sorted file per bucket."""
    num_buckets = num_buckets or get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartition(num_buckets, key).withMetadata(
        key, {"buckets": num_buckets}
    )
    with _temp_catalog_table(df.sparkSession) as table_name:
        writer = (
            create_overwrite_writer(partitioned_df, path)
            .bucketBy(num_buckets, key)
            .sortBy(key, *sort_cols)
        )
        writer.saveAsTable(
            table_name, "parquet", path=filesystem.qualify_path(df.sparkSession, path)
        )


def read_bucketed(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in this or any other application."""
    if not any(name.startswith("part-") for name in filesystem.list_names(spark, path)):
        return read_output(spark, path, schema)
    num_buckets = spark.read.parquet(path).schema[key].metadata["buckets"]
    location = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {int(num_buckets)} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"roadgauge_{filesystem.generate_unique_name()}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
