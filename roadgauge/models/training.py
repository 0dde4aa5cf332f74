"""Training with simulated sensor loss: mask volumes, impute them with KNN, fit and evaluate."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.errors import NoObservationsError
from roadgauge.functions.accuracy import error_measures, grade
from roadgauge.models.bundle import ModelBundle
from roadgauge.models.forest import Forest, ForestSettings, fit_forest
from roadgauge.operators import sampling
from roadgauge.operators.encoding import encode_readings
from roadgauge.operators.imputation import (
    knn_impute,
    missingness_aggregates,
    recovery_aggregates,
)
from roadgauge.operators.neighbours import NEIGHBOURS
from roadgauge.operators.observing import ObservedMetrics
from roadgauge.operators.sampling import is_train
from roadgauge.operators.slots import observed
from roadgauge.session import create_small_df
from roadgauge.sources.schemas import READING_KEY
from roadgauge.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for preparing the training set and fitting the forest.

    By default all rows go through masking and imputation before the split, so some test labels are
    imputed and test rows act as donors for training rows. With ``split_first`` only training rows
    are masked, imputed and used as donors, so the test set measures true held-out error.
    """

    missing_rate: sampling.Proportion = sampling.MISSING_RATE
    test_share: sampling.Proportion = sampling.TEST_SHARE
    neighbours: int = NEIGHBOURS
    seed: int = sampling.SEED
    split_first: bool = False
    forest: ForestSettings = ForestSettings()


@dataclass(frozen=True)
class TrainingSet:
    """The prepared rows, with single-row ``reports`` of ``masking`` and ``imputation`` metrics."""

    rows: DataFrame
    reports: Mapping[str, DataFrame]


@dataclass(frozen=True)
class TrainingRun(TrainingSet):
    """A training set with a ``prediction`` for each test row, plus the fitted model bundle."""

    bundle: ModelBundle

    def summary(self) -> DataFrame:
        """Return one row with the counts, held-out error, grade and most important feature."""
        actual = F.coalesce("label", "traffic_volume")
        metrics_df = self.rows.agg(
            F.count("*").alias("total_rows"),
            F.count_if("masked").alias("masked_rows"),
            F.count_if(F.isnull("masked_volume") & F.isnotnull("label")).alias(
                "imputed_rows"
            ),
            F.count_if(is_train()).alias("train_rows"),
            F.count_if(~is_train()).alias("test_rows"),
            *error_measures(actual, "prediction"),
        )
        top_feature, _ = _sort_by_importance(self.bundle.forest.facts.importances)[0]
        summary_cols = {"grade": grade("r2"), "top_feature": F.lit(top_feature)}
        return metrics_df.drop("row_count").withColumns(summary_cols)


def prepare_training_set(
    encoded_df: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    is_drawn: bool = False,
) -> TrainingSet:
    """Add ``split``, ``masked``, ``masked_volume`` and the imputed ``label`` to encoded readings.

    With ``split_first``, test rows are left unmasked and get no label. Report metrics are collected
    in the same pass that writes the rows.

    Set ``is_drawn`` if the readings are already materialized with the first three columns. They are
    then not rewritten: the result reads from that table and from the materialized imputed values.
    """
    aggregates = {
        "masking": missingness_aggregates("traffic_volume", "masked_volume"),
        "imputation": recovery_aggregates(
            "masked_volume", F.coalesce("label", "masked_volume")
        ),
    }
    if is_drawn:
        labelled_df = _impute_labels(encoded_df, settings)
        metrics_df = materialize(
            labelled_df.agg(
                *[F.struct(exprs).alias(n) for n, exprs in aggregates.items()]
            )
        )
        return TrainingSet(
            labelled_df, {name: metrics_df.select(f"{name}.*") for name in aggregates}
        )

    with scratch_scope(encoded_df.sparkSession) as persist:
        # Imputation scans the rows several times, so materialize to avoid recomputing the sampling.
        labelled_df = _impute_labels(
            materialize(_assign_split_and_mask(encoded_df, settings)), settings
        )
        observers = {name: ObservedMetrics(exprs) for name, exprs in aggregates.items()}
        for observer in observers.values():
            labelled_df = observer.watch(labelled_df)
        persisted_df = persist(labelled_df)
    return TrainingSet(
        persisted_df, {name: observer.report() for name, observer in observers.items()}
    )


def train(
    readings: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> TrainingRun:
    """Run the full training pipeline on the readings with known weather."""
    encoded_df, vocabulary = encode_readings(
        readings, draw=lambda df: _assign_split_and_mask(df, settings)
    )
    return train_encoded(encoded_df, vocabulary, settings, is_drawn=True)


def train_encoded(
    encoded_df: DataFrame,
    vocabulary: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    is_drawn: bool = False,
) -> TrainingRun:
    """Run the training pipeline on readings already encoded with ``vocabulary``."""
    if observed(encoded_df).isEmpty():
        raise NoObservationsError(
            "no reading has both a weather condition and a volume"
        )
    training_set = prepare_training_set(encoded_df, settings, is_drawn)
    forest = fit_forest(training_set.rows.filter(is_train()), "label", settings.forest)
    scored_df = _predict_test_rows(forest, training_set.rows)
    return TrainingRun(scored_df, training_set.reports, ModelBundle(forest, vocabulary))


def predict_holdout(
    readings: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Encode and split the observed readings, fit on the training rows and score the test rows."""
    rows, _ = encode_readings(
        readings, draw=lambda df: sampling.split_train_test(observed(df), READING_KEY)
    )
    forest = fit_forest(rows.filter(is_train()), "traffic_volume", settings)
    return _predict_test_rows(forest, rows)


def rank_importances(
    spark: SparkSession, importances: Mapping[str, float], top: int | None = None
) -> DataFrame:
    """Rank features by descending importance, starting at 1 and breaking ties by name."""
    ranked = [
        (*pair, rank)
        for rank, pair in enumerate(_sort_by_importance(importances)[:top], start=1)
    ]
    return create_small_df(
        spark, ranked, "feature string, importance double, importance_rank int"
    )


def _assign_split_and_mask(rows: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Add ``split``, ``masked`` and ``masked_volume``."""
    rows = sampling.split_train_test(
        rows, READING_KEY, settings.test_share, settings.seed
    )
    is_maskable = _is_maskable(settings)
    masked_df = sampling.mask_exact(
        rows.filter(is_maskable),
        "traffic_volume",
        READING_KEY,
        settings.missing_rate,
        settings.seed,
    )
    unmasked_df = sampling.apply_mask(
        rows.filter(~is_maskable), "traffic_volume", F.lit(False)
    )
    return masked_df.unionByName(unmasked_df)


def _impute_labels(masked_df: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Add the imputed ``label`` to the rows that were eligible for masking."""
    is_maskable = _is_maskable(settings)
    imputed_df = knn_impute(
        masked_df.filter(is_maskable),
        "masked_volume",
        READING_KEY,
        k=settings.neighbours,
    )
    labelled_df = imputed_df.withColumnRenamed("filled_volume", "label").drop(
        "donor_distance"
    )
    return labelled_df.unionByName(
        masked_df.filter(~is_maskable), allowMissingColumns=True
    )


def _is_maskable(settings: TrainingSettings) -> Column:
    return is_train() if settings.split_first else F.lit(True)


def _predict_test_rows(forest: Forest, rows: DataFrame) -> DataFrame:
    predictions_df = forest.predict_in_bulk(rows.filter(~is_train()), READING_KEY)
    return predictions_df.unionByName(rows.filter(is_train()), allowMissingColumns=True)


def _sort_by_importance(importances: Mapping[str, float]) -> list[tuple[str, float]]:
    return sorted(importances.items(), key=lambda item: (-item[1], item[0]))
