"""Base classes for streaming jobs: file sources, state store config, sinks and table replay."""

import itertools
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadgauge.sources import filesystem
from roadgauge.sources.loads import cut_loads
from roadgauge.sources.revisions import Revisions
from roadgauge.sources.schemas import SCHEMAS, conform_to_schema
from roadgauge.sources.scratch import materialize, scratch_scope
from roadgauge.sources.tables import create_file_stream_reader, load, read_output

# The arrival timestamp column of each streamed table.
ARRIVAL_TIME_COLUMNS = {
    "sensor_feed": "received_at",
    "scenarios": "requested_at",
    "request_deliveries": "delivered_at",
}
# Process a backlog in micro-batches of this size, so a restart repeats at most one of them.
BYTES_PER_BATCH = 256 << 30
# Keep state off-heap and checkpoint only each batch's changes. Session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """Stream from a landing directory (one subdirectory per input) into tables under ``path``."""

    inputs: tuple[str, ...] = ("sensor_feed",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams. By default, return the single input unchanged."""
        return streams[0]

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the writer for the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def start(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or else ``availableNow``."""
        return self._start(self._open(landing_dir), trigger_interval)

    def run(self, landing_dir: str, trigger_interval: str | None = None) -> None:
        """Start the job and block until it terminates."""
        self.start(landing_dir, trigger_interval).awaitTermination()

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that arrived since the last run, blocking until done."""
        self.run(landing_dir)

    def replay(self, data_dir: str) -> DataFrame:
        """Replay the input tables as incremental loads, resuming from the checkpoint for each."""
        landing_dir = f"{self.path}/landing"
        stream_df = self._open(landing_dir)
        for _ in self.deliver(data_dir, landing_dir):
            self._start(stream_df).awaitTermination()
        return self.result()

    def deliver(self, data_dir: str, landing_dir: str) -> Iterator[None]:
        """Write the input tables to ``landing_dir`` in arrival order, yielding after each load."""
        tables = {name: load(self.spark, data_dir, name) for name in self.inputs}
        loads_per_table = [
            cut_loads(df, ARRIVAL_TIME_COLUMNS[name]) for name, df in tables.items()
        ]
        for current_loads in itertools.zip_longest(*loads_per_table):
            for (name, df), table_load in zip(tables.items(), current_loads):
                if table_load:
                    table_load.select(df, ARRIVAL_TIME_COLUMNS[name]).write.parquet(
                        f"{landing_dir}/{name}", "append"
                    )
            yield

    def read_stream(self, table: str, input_dir: str) -> DataFrame:
        """Stream new Parquet files from ``input_dir`` using the table's declared schema."""
        reader = create_file_stream_reader(self.spark).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        return reader.schema(SCHEMAS[table]).parquet(input_dir)

    def _open(self, landing_dir: str) -> DataFrame:
        for table in self.inputs:
            filesystem.make_dirs(self.spark, f"{landing_dir}/{table}")
        return self.plan(
            *[
                self.read_stream(table, f"{landing_dir}/{table}")
                for table in self.inputs
            ]
        )

    def _start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.sink(stream_df).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        with _use_state_store_conf(self.spark):
            return writer.trigger(**trigger).start()


class AppendOnlyJob(StreamJob):
    """Write immutable rows exactly once to the ``TABLE`` directory using Spark's file sink.

    Read the whole directory with Spark, so the sink's metadata log excludes files of failed batches.
    """

    TABLE: str
    SCHEMA: str
    PARTITION_BY: tuple[str, ...] = ()

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = conform_to_schema(stream_df, self.SCHEMA).writeStream.format("parquet")
        return writer.partitionBy(*self.PARTITION_BY).option(
            "path", f"{self.path}/{self.TABLE}"
        )

    def result(self) -> DataFrame:
        return read_output(self.spark, f"{self.path}/{self.TABLE}", self.SCHEMA)


class ForeachBatchJob(StreamJob):
    """Write each micro-batch with ``foreachBatch``.

    Spark reprocesses an interrupted batch on restart. :meth:`apply` is idempotent, so each row is
    counted exactly once.
    """

    output_mode = "append"

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    def capture(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch so :meth:`apply` can reuse it without recomputation."""
        return materialize(batch_df, self.spark)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )

    def revisions(
        self,
        name: str,
        schema: str,
        epoch_day: Column,
        key_cols: Sequence[str],
        version_cols: Sequence[str] = (),
    ) -> Revisions:
        """Return the revision table ``name`` under the job's output path."""
        return Revisions(
            self.spark, f"{self.path}/{name}", schema, epoch_day, key_cols, version_cols
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(self.capture(batch_df), batch_id)


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset ``STATE_STORE_CONF`` options. A query copies them at startup."""
    with _query_start_lock:
        missing_keys = [
            key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
