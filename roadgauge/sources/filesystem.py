"""Metadata and small-file operations on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from roadgauge.errors import StorageError


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, as a catalog resolves relative paths against its warehouse."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def generate_unique_name() -> str:
    """Return a random file or directory name that will not collide with other writers."""
    return uuid.uuid4().hex


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or directory to a path that does not exist yet."""
    delete_source = False
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy_args = *resolve_hadoop_path(spark, source), *resolve_hadoop_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, delete_source, hadoop_conf
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, mtime and size of every file under ``paths``, skipping missing paths."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return "absent"
    files_df = spark.read.format("binaryFile").load(
        existing_paths, recursiveFileLookup=True
    )
    checksum = F.bit_xor(F.xxhash64("path", "modificationTime", "length"))
    return files_df.agg(F.hex(F.zeroifnull(checksum))).first()[0]


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, contents: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{path}.{generate_unique_name()}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(contents)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise StorageError(f"{path} was created by another writer")
