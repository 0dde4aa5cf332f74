"""Spark session set-up and small helpers that depend on the session."""

import math
import operator
import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. These settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A streaming micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Random forest training shuffles a histogram for every tree node.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
}
# Fallback for when spark.executor.cores is unset and executors use all cores of their worker.
ASSUMED_EXECUTOR_CORES = 8
# Sorting or grouping this many narrow rows takes about 100 MB.
ROWS_PER_PARTITION = 500_000


def build_session(app_name: str = "roadgauge") -> SparkSession:
    """Return the session for command-line jobs; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count sized for ``row_count``, at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_PARTITION))


def get_max_heap_mb(spark: SparkSession) -> int:
    """Return the driver JVM's maximum heap size in MB."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory() >> 20


def get_task_heap_mb(spark: SparkSession) -> int:
    """Return each task's share of the executor heap (the driver heap in local mode) in MB."""
    sc = spark.sparkContext
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return get_max_heap_mb(spark) // sc.defaultParallelism
    executor_memory = spark.conf.get("spark.executor.memory", "1g").lower()
    amount, unit = re.match(r"(\d+)([kmgt]?)", executor_memory).groups()
    heap_mb = int(amount) * 1024 ** "kmgt".index(unit or "m") // 1024
    return heap_mb // int(
        spark.conf.get("spark.executor.cores", str(ASSUMED_EXECUTOR_CORES))
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item as concurrent Spark jobs; return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, such as a job's output writes."""
    return run_concurrently(spark, operator.call, actions)
