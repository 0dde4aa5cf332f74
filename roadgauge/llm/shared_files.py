"""Distribute executor-built indexes through shared storage as memory-mapped files.

No index data passes through the driver process. Each executor fetches a file once and all its
tasks share the mapped pages, so an index can be larger than the memory of any single task.
"""

import mmap
import pickle
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame

from roadgauge.errors import StorageError
from roadgauge.sources import filesystem
from roadgauge.sources.scratch import get_intermediate_dir

PACKED_SCHEMA = "packed binary"
# Maximum disk space that one set of shared objects may use on each executor.
MAX_SHARED_BYTES = 32 << 30

_ALIGNMENT = 8


@dataclass(frozen=True)
class SharedObjects:
    """A handle to files distributed to every executor, including executors that start later."""

    files: tuple[str, ...]

    def open(self) -> list:
        """Load the objects in no particular order. Their arrays are read-only views of the files."""
        return [obj for name in self.files for obj in _unpack(SparkFiles.get(name))]


@dataclass(frozen=True)
class CompressedObject:
    """A wrapper that compresses its value when pickled. Each task decompresses its own copy."""

    value: object

    def __reduce__(self) -> tuple:
        return _decompress, (zstandard.compress(cloudpickle.dumps(self.value)),)


def pack(value: object) -> pa.Table:
    """Serialize an object to one ``PACKED_SCHEMA`` row: a size header, then the aligned parts."""
    buffers = []
    parts = [
        cloudpickle.dumps(value, 5, buffers.append),
        *(buffer.raw() for buffer in buffers),
    ]
    chunks = [struct.pack(f"<{1 + len(parts)}q", len(parts), *map(len, parts))]
    for part in parts:
        chunks += [part, bytes(-len(part) % _ALIGNMENT)]
    # The newline that Spark writes after each row supplies the last byte of the trailing padding.
    return pa.table({"packed": [b"".join([*chunks, bytes(_ALIGNMENT - 1)])]})


def share(packed_df: DataFrame) -> SharedObjects:
    """Write rows from :func:`pack`, check the size limit, and distribute the files to executors."""
    spark = packed_df.sparkSession
    output_dir = f"{get_intermediate_dir(spark)}/{filesystem.generate_unique_name()}"
    writer = packed_df.selectExpr("string(packed)").write.option("maxRecordsPerFile", 0)
    writer.text(output_dir, compression="none", lineSep="\n")
    if (size := filesystem.size(spark, output_dir)) > MAX_SHARED_BYTES:
        raise StorageError(
            f"an index of {size} bytes is too large to copy to every executor"
        )
    part_files = [
        name
        for name in filesystem.list_names(spark, output_dir)
        if name.startswith("part-") and filesystem.size(spark, f"{output_dir}/{name}")
    ]
    for name in part_files:
        spark.sparkContext.addFile(
            filesystem.qualify_path(spark, f"{output_dir}/{name}")
        )
    return SharedObjects(tuple(part_files))


def _decompress(data: bytes) -> object:
    return pickle.loads(zstandard.decompress(data))


def _unpack(path: str) -> Iterator[object]:
    with open(path, "rb") as file:
        data = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    while data:
        (num_parts,), parts = struct.unpack_from("<q", data), []
        sizes = struct.unpack_from(f"<{num_parts}q", data, 8)
        data = data[8 * (1 + num_parts) :]
        for size in sizes:
            parts.append(data[:size])
            data = data[size + -size % _ALIGNMENT :]
        data = data[_ALIGNMENT:]
        yield pickle.loads(parts[0], buffers=parts[1:])
