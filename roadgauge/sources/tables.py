"""Parquet input tables and job outputs."""

import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from roadgauge.errors import InputNotFoundError, StorageError
from roadgauge.session import create_small_df
from roadgauge.sources import filesystem
from roadgauge.sources.schemas import SCHEMAS, check_schema, conform_to_schema

log = logging.getLogger(__name__)

LOGGED_REPORT_ROWS = 20

# Entries Spark creates in an output directory: markers, data files and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"_SUCCESS|_temporary|\.spark-staging-.+|part-\d+.*|\w+=.*"
)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` after validating it against the schema of ``table``."""
    try:
        raw_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise InputNotFoundError(f"there is no {table} table at {path}") from error
    check_schema(raw_df.schema, table)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` and validate its schema."""
    return read_table(spark, table_path(data_dir, table), table)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the job output at ``path``, or return an empty DataFrame if there is none yet."""
    if not filesystem.exists(spark, path):
        return create_small_df(spark, [], schema)
    return conform_to_schema(spark.read.schema(schema).parquet(path), schema)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files older than Spark's default 7-day ``maxFileAge``."""
    return spark.readStream.option("maxFileAge", "36500d")


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create an overwrite-mode writer, raising if ``path`` contains anything but Spark output."""
    for name in filesystem.list_names(df.sparkSession, path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise StorageError(
                f"{path} is not replaced, because {name} in it is no job's output"
            )
    return df.write.mode("overwrite")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back.

    With ``keep_other_partitions``, only the partitions present in ``df`` are overwritten.
    """
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = create_overwrite_writer(df, path).option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a job's metrics as JSON and log up to ``LOGGED_REPORT_ROWS`` rows."""
    create_overwrite_writer(report_df, path).json(path, ignoreNullFields=False)
    if log.isEnabledFor(logging.INFO):
        lines_df = report_df.sparkSession.read.text(path).orderBy("_metadata.file_name")
        for (line,) in lines_df.take(LOGGED_REPORT_ROWS):
            log.info("%s: %s", path, line)
