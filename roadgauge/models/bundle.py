"""Model bundles (a forest with its encoders and feature order) and their versioned store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.errors import ModelNotFoundError
from roadgauge.models.forest import Forest, ForestSettings, fit_forest
from roadgauge.models.stages import LabelEncoderModel
from roadgauge.operators.encoding import encode_labels, fit_vocabulary
from roadgauge.session import create_small_df
from roadgauge.sources import filesystem
from roadgauge.sources.journal import Journal


@dataclass(frozen=True)
class ModelBundle:
    """The forest and label vocabulary needed to predict traffic volume from a reading."""

    forest: Forest
    vocabulary: DataFrame

    def pipeline(
        self, keys: Sequence[str] = (), output_col: str = "prediction"
    ) -> PipelineModel:
        """Return the bundle as a Spark ML pipeline for batch or streaming DataFrames."""
        forest = self.forest.copy({self.forest.predictionCol: output_col})
        return PipelineModel([LabelEncoderModel(self.vocabulary, keys), forest])

    def predict(
        self, df: DataFrame, keys: Sequence[str], output_col: str = "prediction"
    ) -> DataFrame:
        """Add the label codes and the prediction, which is null for unseen labels or null input."""
        return self.pipeline(keys, output_col).transform(df)

    def predict_in_bulk(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like :meth:`predict`, with a shuffle that makes scoring a large table much cheaper."""
        encoder, forest = self.pipeline(keys).stages
        return forest.predict_in_bulk(encoder.transform(df), keys)

    def describe(self) -> DataFrame:
        """Return each feature's position and ``labels`` count (if encoded), and the forest size."""
        forest_size = self.forest.facts.trees, self.forest.facts.nodes
        features_df = create_small_df(
            self.vocabulary.sparkSession,
            [
                (name, position, *forest_size)
                for position, name in enumerate(self.forest.features)
            ],
            "feature string, position int, trees int, nodes bigint",
        )
        labels_by_feature = self.vocabulary.groupBy(
            F.concat("encoder", F.lit("_code")).alias("feature")
        )
        return features_df.join(
            labels_by_feature.agg(F.count("*").alias("labels")), "feature", "left"
        )


def filter_trainable_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null weather condition and traffic volume."""
    return readings.filter(
        F.isnotnull("weather_condition") & F.isnotnull("traffic_volume")
    )


def fit_bundle(
    readings: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> ModelBundle:
    """Fit a forest to the readings selected by :func:`filter_trainable_readings`.

    The vocabulary also covers readings without a volume.
    """
    vocabulary = fit_vocabulary(readings)
    encoded_df = encode_labels(filter_trainable_readings(readings), vocabulary, keys)
    return ModelBundle(fit_forest(encoded_df, "traffic_volume", settings), vocabulary)


class ModelStore:
    """A directory of versioned model bundles, one of which is active.

    A bundle is fully written under a new version before a journal record promotes it, so a crash
    at any point leaves a complete bundle to load, and earlier versions are available for rollback.
    Each version is a saved pipeline, which ``PipelineModel.load`` reads from :meth:`version_path`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._journal = Journal(spark, f"{path}/in_service")

    def save(self, bundle: ModelBundle) -> str:
        """Store and promote a bundle, and return its version."""
        version = self.add(bundle)
        self.promote(version)
        return version

    def add(self, bundle: ModelBundle) -> str:
        """Store a bundle without promoting it, and return its version."""
        version = filesystem.generate_unique_name()
        bundle.pipeline().write().session(self._spark).save(self.version_path(version))
        filesystem.write_text_atomic(
            self._spark, f"{self.version_path(version)}/_SUCCESS", ""
        )
        return version

    def promote(self, version: str) -> None:
        """Make a stored version the active one."""
        self._check_complete(version)
        self._journal.append({"version": version})

    def version_in_service(self) -> str | None:
        """Return the active version, which :meth:`load` uses by default, or ``None``."""
        return self._journal.latest().get("version")

    def version_path(self, version: str) -> str:
        """Return the directory of a version's saved pipeline."""
        return f"{self.path}/versions/{version}"

    def load(self, version: str | None = None) -> ModelBundle:
        """Load a bundle from storage, raising :class:`ModelNotFoundError` if it is missing."""
        version = version or self.version_in_service()
        self._check_complete(version)
        stages_dir = f"{self.version_path(version)}/stages"
        encoder, forest = (
            stage_cls.read().session(self._spark).load(f"{stages_dir}/{name}")
            for stage_cls, name in zip(
                [LabelEncoderModel, Forest],
                filesystem.list_names(self._spark, stages_dir),
            )
        )
        return ModelBundle(forest, encoder.vocabulary)

    def importances(self) -> dict[str, float]:
        """Return the active bundle's feature importances without loading its trees."""
        return self.load().forest.facts.importances

    def _check_complete(self, version: str | None) -> None:
        success_marker = f"{self.version_path(version)}/_SUCCESS"
        if not version or not filesystem.exists(self._spark, success_marker):
            raise ModelNotFoundError(f"no saved model at {self.path}; train one first")
