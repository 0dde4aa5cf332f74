"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. This truncates their lineage, lets them survive
executor loss, and gives the optimiser accurate size statistics and column pruning on later reads.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadgauge.errors import StorageError
from roadgauge.sources import filesystem

_run_dirs: dict[str, str] = {}
_run_dirs_lock = threading.Lock()
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise StorageError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadgauge-"))
    return sc.getCheckpointDir()


def get_run_dir(spark: SparkSession) -> str:
    """Return this application's run directory. Its intermediate tables are deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _run_dirs_lock:
        if app_id not in _run_dirs:
            run_dir = f"{get_scratch_root(spark)}/roadgauge-{filesystem.generate_unique_name()}"
            fs, intermediate_path = filesystem.resolve_hadoop_path(
                spark, f"{run_dir}/intermediate"
            )
            fs.mkdirs(intermediate_path)
            fs.deleteOnExit(intermediate_path)
            _run_dirs[app_id] = run_dir
        return _run_dirs[app_id]


def resolve_output_dir(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return ``chosen`` if set, otherwise a unique output path under the run directory."""
    return chosen or f"{get_run_dir(spark)}/{label}-{filesystem.generate_unique_name()}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Checkpoint ``rows`` to Parquet and read them back in ``spark`` (default: their session)."""
    spark = spark or rows.sparkSession
    return _store(spark, _get_current_scratch_dir(spark), rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all data materialised inside the block on exit.

    Yields a function that materialises a DataFrame in the parent scope, so that it survives the
    cleanup of its intermediate results.
    """
    parent_dir = _get_current_scratch_dir(spark)
    scratch_dir = f"{parent_dir}/{filesystem.generate_unique_name()}"
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    token = _scope_dir.set(scratch_dir)
    try:
        yield partial(_store, spark, parent_dir)
    finally:
        _scope_dir.reset(token)
        fs.delete(hadoop_path, True)


def get_intermediate_dir(spark: SparkSession) -> str:
    """Return the shared directory for files that are deleted when the application exits."""
    return f"{get_run_dir(spark)}/intermediate"


def _get_current_scratch_dir(spark: SparkSession) -> str:
    return _scope_dir.get() or get_intermediate_dir(spark)


def _store(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{filesystem.generate_unique_name()}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
