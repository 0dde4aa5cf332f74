"""Spark ML stages that wrap DataFrames or other models and can be saved in a ``PipelineModel``."""

from abc import abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from roadgauge.operators.encoding import (
    encode_labels,
    read_vocabulary,
    write_vocabulary,
)


class PersistableStage(Model, MLWritable, MLReadable):
    """A fitted stage whose artifacts are saved in directories alongside the Spark ML metadata."""

    @abstractmethod
    def save_parts(self, spark: SparkSession, path: str) -> dict:
        """Write the stage's artifacts under ``path`` and return a small dict of extra metadata."""

    @classmethod
    @abstractmethod
    def load_parts(cls, spark: SparkSession, path: str, details: dict) -> Self:
        """Load a stage written by :meth:`save_parts`."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class LabelEncoderModel(PersistableStage):
    """Adds ``location_code`` and ``weather_code``, which are null for unseen labels.

    Unlike ``StringIndexerModel``, it keeps its vocabulary as a DataFrame during transform, save and
    load. Skewed labels are salted by ``keys``, which default to all atomic non-code columns.
    """

    def __init__(self, vocabulary: DataFrame, keys: Sequence[str] = ()) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.keys = list(keys)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        atomic_cols = [
            f"`{f.name}`" for f in dataset.schema if isinstance(f.dataType, AtomicType)
        ]
        keys = self.keys or [
            name for name in atomic_cols if not name.endswith("_code`")
        ]
        return encode_labels(dataset, self.vocabulary, keys)

    def save_parts(self, spark: SparkSession, path: str) -> dict:
        write_vocabulary(self.vocabulary, f"{path}/vocabulary")
        return {"keys": self.keys}

    @classmethod
    def load_parts(cls, spark: SparkSession, path: str, details: dict) -> Self:
        return cls(read_vocabulary(spark, f"{path}/vocabulary"), details["keys"])


class _StageWriter(MLWriter):
    def __init__(self, stage: PersistableStage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        details = self._stage.save_parts(self.sparkSession, path)
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, {"details": details}
        )


class _StageReader(MLReader):
    def __init__(self, kind: type[PersistableStage]) -> None:
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> PersistableStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self._kind.load_parts(self.sparkSession, path, metadata["details"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
