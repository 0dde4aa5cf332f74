"""Random forest for traffic volume, fitted with MLlib or, for large networks, with ``slabs``.

The trees of a random forest are independent. A training set that needs only a few tasks is
therefore fitted as several smaller MLlib *subforests* (``groves`` in the metadata), whose jobs run
concurrently to keep the cluster busy. A large one saturates the cluster and is fitted as a single
forest. This layout depends only on the data and settings, so every cluster fits the same forest.

MLlib's per-node cost grows with the number of location codes, so it is only used for networks of
up to ``MAX_MLLIB_CODES``. Both backends use the same split criterion and support ``regions``.

The model size is bounded by ``trees * 2 ** (max_depth + 1)`` nodes, regardless of the data.
"""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.errors import ModelTooLargeError, NoObservationsError
from roadgauge.models.cells import (
    UNITS_PER_LOCATION,
    split_into_bootstrap_units,
    ensure_threshold_coverage,
    aggregate_feature_cells,
)
from roadgauge.models.regions import Region, partition_into_regions, merge_region_trees
from roadgauge.models.slabs import grow_trees
from roadgauge.models.stages import PersistableStage
from roadgauge.models.trees import (
    MAX_NODES,
    Trees,
    compute_feature_importances,
    read_nodes,
)
from roadgauge.operators.encoding import FEATURES, all_not_null
from roadgauge.session import (
    Result,
    get_max_heap_mb,
    run_concurrently,
    get_task_heap_mb,
)
from roadgauge.sources import filesystem
from roadgauge.sources.scratch import get_intermediate_dir, materialize, scratch_scope

NUM_SUBFORESTS = 8
MAX_MLLIB_CODES = 128
# Heap needed to fit, save or load one subforest.
HEAP_MB_PER_SUBFOREST = 512
# Every task builds a histogram for every open node, so prefer a few large tasks.
ROWS_PER_TASK = 1_000_000
# Fraction of task memory available for the histograms of one pass. Each pass scans all cells.
HISTOGRAM_MEMORY_FRACTION = 1 / 8
# Rows a task scores at once. In larger batches, more rows share a decision path.
ROWS_PER_PREDICTION_BATCH = 250_000
# Forests a job fits concurrently, since a single fit leaves cores idle between stages.
MAX_CONCURRENT_FORESTS = 3
# MLlib seeds a partition's bootstrap with seed + partition index, so space subforest seeds widely.
_SEED_STRIDE = 1 << 32
# Serializes the steps that use a lot of driver heap when forests are fitted concurrently.
_heap_lock = threading.Lock()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    By default, trees can split between any two values of a feature. Two settings save time and
    memory on large networks. With ``region_codes``, the top levels of every tree bisect the network
    into regions of that many location codes, using at most half of the depth. With ``max_bins``,
    adjacent codes share a bin and cannot be distinguished.
    """

    trees: int = 100
    max_depth: int = 15
    min_leaf_rows: int = 2
    seed: int = 42
    max_bins: int | None = None
    region_codes: int | None = None

    def __post_init__(self) -> None:
        if self.region_codes is not None and self.region_codes < 1:
            raise ValueError("a region needs at least one location code")


@dataclass(frozen=True)
class ForestMetadata:
    """Properties of a fitted forest that are available without loading its trees."""

    features: list[str]
    # Minimum and maximum training label.
    label_range: list[float]
    # Each feature's share of the reduction in squared error, averaged over the trees.
    importances: dict[str, float]
    groves: int
    trees: int
    nodes: int
    # Number of feature values the trees can distinguish within a region.
    bins: int
    regions: int = 1
    on_slabs: bool = False

    @property
    def is_node_table(self) -> bool:
        """Whether the forest is stored as a single node table rather than as MLlib models."""
        return self.on_slabs or self.regions > 1


class Forest(PersistableStage, HasPredictionCol):
    """A fitted forest whose subforests are saved as MLlib models in the shared directory ``path``.

    ``transform`` adds the mean tree prediction to a batch or streaming DataFrame, without a shuffle
    or sort. The prediction is null if any feature is null. The trees are broadcast only once.
    A slab-based or multi-region forest has a single subforest, stored as a node table.
    """

    def __init__(
        self, spark: SparkSession, path: str, metadata: ForestMetadata
    ) -> None:
        super().__init__()
        self.facts, self._spark = metadata, spark
        self._paths = [_subforest_path(path, index) for index in range(metadata.groves)]
        # Spark ML copies a stage to change a parameter; caching lets all copies share a broadcast.
        self._sent_trees = cache(self._send_trees)
        self._sent_estimates = cache(self._send_estimates)

    @property
    def features(self) -> list[str]:
        """The feature names, in input order."""
        return self.facts.features

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction as the column ``output_col``."""
        return self.transform(df, {self.predictionCol: output_col})

    def predict_in_bulk(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like :meth:`predict`, for a large table whose rows are uniquely identified by ``keys``.

        Rows that differ only in location share most of their decision paths, so they are first
        shuffled to the same partition. This is far cheaper than traversing each path in every task.
        """
        context_cols = [name for name in self.features if name != "location_code"]
        return self.predict(df.repartitionByRange(*context_cols, *keys))

    def nodes(self) -> DataFrame:
        """Return the nodes of all trees as a DataFrame."""
        if self.facts.is_node_table:
            return self._spark.read.parquet(*self._paths)
        return read_nodes(self._spark, self._paths)

    def leaves_reached(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per ``grove`` and ``tree``, with the leaf ``node`` it reaches.

        Rows with a null feature are dropped.
        """

        def compute_leaf_ids(trees: Trees, inputs: np.ndarray) -> pa.Array:
            ids = np.column_stack(list(trees.leaves(inputs))) - trees.roots
            offsets = np.arange(0, ids.size + 1, len(trees.roots), np.int32)
            return pa.ListArray.from_arrays(offsets, ids.ravel().astype(np.int32))

        num_subforests = self.facts.groves
        tree_keys = sorted(
            (index % num_subforests, index // num_subforests)
            for index in range(self.facts.trees)
        )
        subforest_ids, tree_ids = (F.lit(list(ids)) for ids in zip(*tree_keys))
        leaves = F.posexplode(self._ask(compute_leaf_ids, "array<int>")).alias(
            "tree", "node"
        )
        id_cols = {
            "grove": subforest_ids[F.col("tree")],
            "tree": tree_ids[F.col("tree")],
        }
        return df.select("*", leaves).withColumns(id_cols)

    def effects(self) -> Column:
        """Return an array column of the mean root value followed by each feature's contribution."""
        broadcast_estimates = self._sent_estimates()

        def compute_effects(trees: Trees, inputs: np.ndarray) -> pa.Array:
            effects = trees.mean_effects(inputs, broadcast_estimates.value)
            offsets = np.arange(0, effects.size + 1, effects.shape[1], np.int32)
            return pa.ListArray.from_arrays(offsets, effects.ravel())

        return self._ask(compute_effects, "array<double>")

    def load_groves(self) -> list[RandomForestRegressionModel]:
        """Load the subforests as native MLlib models."""
        if self.facts.is_node_table:
            raise ValueError(
                "a forest of slabs or of several regions exists only as a node table"
            )
        load = RandomForestRegressionModel.load
        paths = self._paths
        return map_subforests(self._spark, lambda index: load(paths[index]), len(paths))

    def save_parts(self, spark: SparkSession, path: str) -> dict:
        for index, source in enumerate(self._paths):
            filesystem.copy(spark, source, _subforest_path(path, index))
        return asdict(self.facts)

    @classmethod
    def load_parts(cls, spark: SparkSession, path: str, metadata: dict) -> Self:
        return cls(spark, path, ForestMetadata(**metadata))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label_range = self.facts.label_range

        def predict_batch(trees: Trees, inputs: np.ndarray) -> pa.Array:
            return pa.array(trees.mean_estimates(inputs).clip(*label_range))

        predictions = self._ask(predict_batch, "double", ROWS_PER_PREDICTION_BATCH)
        return dataset.withColumn(self.getPredictionCol(), predictions)

    def _ask(
        self,
        func: Callable[[Trees, np.ndarray], pa.Array],
        return_type: str,
        min_batch_rows: int = 1,
    ) -> Column:
        """Apply ``func`` to the trees and each row's features; null if any feature is null.

        Arrow batches are buffered until they hold at least ``min_batch_rows`` rows.
        """
        broadcast_trees = self._sent_trees()

        @F.arrow_udf(return_type)
        def evaluate_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            buffer = []
            for batch in batches:
                # Spark passes a single input column as a bare array rather than a tuple.
                features = batch if isinstance(batch, tuple) else [batch]
                buffer.append(
                    np.column_stack(
                        [feature.fill_null(0).to_numpy() for feature in features]
                    )
                )
                if sum(map(len, buffer)) >= min_batch_rows:
                    inputs, buffer = np.concatenate(buffer), []
                    yield func(Trees(*broadcast_trees.value), inputs)
            if buffer:
                yield func(Trees(*broadcast_trees.value), np.concatenate(buffer))

        input_cols = [F.col(name).cast("double") for name in self.features]
        return F.when(all_not_null(self.features), evaluate_batches(*input_cols))

    def _send_trees(self) -> Broadcast:
        # Broadcast a plain tuple of arrays so executors without this package can deserialize it.
        return self._spark.sparkContext.broadcast(tuple(self._gather(self.nodes())))

    def _send_estimates(self) -> Broadcast:
        estimate_trees = self._gather(
            self.nodes().withColumn("threshold", F.col("estimate"))
        )
        return self._spark.sparkContext.broadcast(estimate_trees.values)

    def _gather(self, nodes: DataFrame) -> Trees:
        if self.facts.nodes > MAX_NODES:
            raise ModelTooLargeError(
                f"the forest has {self.facts.nodes} nodes; grow a smaller one"
            )
        with _heap_lock:
            return Trees.collect(nodes)


def fit_forest(
    df: DataFrame,
    label_col: str,
    settings: ForestSettings = ForestSettings(),
    features: Sequence[str] = FEATURES,
) -> Forest:
    """Fit a regression forest on integer features, skipping rows that lack a label or a feature.

    Trees are trained on bootstrap samples of weighted cells (see ``cells``) and may split on any
    feature; label codes are treated as ordinal. The result does not depend on row order.
    """
    spark = df.sparkSession
    path = f"{get_intermediate_dir(spark)}/forest-{filesystem.generate_unique_name()}"
    with scratch_scope(spark):
        cells = materialize(aggregate_feature_cells(df, label_col, features))
        range_sizes = F.array(
            [F.max(name).cast("long") - F.min(name) + 1 for name in features]
        )
        total_weight, range_sizes, *label_range = cells.agg(
            F.sum("weight"), range_sizes, F.min("lowest"), F.max("highest")
        ).first()
        if not total_weight:
            raise NoObservationsError("there is no observed volume to fit a forest to")

        max_cardinality, widest_feature = max(zip(range_sizes, features))
        axis = "location_code" if "location_code" in features else widest_feature
        units = split_into_bootstrap_units(cells.drop("lowest", "highest"), axis)
        regions = []
        if settings.region_codes:
            region_limits = settings.region_codes, settings.max_depth
            units, regions = partition_into_regions(
                units, axis, features, *region_limits
            )
        max_cardinality = max(
            (region.values for region in regions), default=max_cardinality
        )
        use_slabs = _needs_slabs(units, axis, max_cardinality, settings)
        if use_slabs:
            node_counts, raw_importances = _fit_slabs(
                units, regions, axis, features, settings, path
            )
            num_bins = max_cardinality
        elif len(regions) > 1:
            node_counts, raw_importances, num_bins = _fit_regions(
                units, regions, axis, features, settings, path
            )
        else:
            num_units = units.count()
            units, num_bins = _prepare_binned_input(
                units, axis, num_units, max_cardinality, settings
            )
            regressor = _build_regressor(spark, settings, num_bins, total_weight)
            node_counts, raw_importances = zip(
                *_fit_subforests(regressor, units, num_units, features, settings, path)
            )
    importances = dict(
        zip(features, (sum(raw_importances) / (np.sum(raw_importances) or 1)).tolist())
    )
    forest_stats = (
        len(node_counts),
        settings.trees,
        sum(node_counts),
        num_bins,
        len(regions) or 1,
        use_slabs,
    )
    return Forest(
        spark,
        path,
        ForestMetadata(list(features), label_range, importances, *forest_stats),
    )


def plan_fit_parallelism(num_rows: int, settings: ForestSettings) -> tuple[int, int]:
    """Return the tasks per fit and the number of subforests for ``num_rows`` of MLlib input."""
    num_tasks = math.ceil(num_rows / ROWS_PER_TASK)
    return num_tasks, min(math.ceil(NUM_SUBFORESTS / num_tasks), settings.trees)


def map_subforests(
    spark: SparkSession, func: Callable[[int], Result], num_subforests: int
) -> list[Result]:
    """Call ``func`` with each subforest index, with concurrency limited by the available heap."""
    max_workers = max(1, get_max_heap_mb(spark) // HEAP_MB_PER_SUBFOREST)
    with _heap_lock:
        return run_concurrently(
            spark, func, range(num_subforests), min(NUM_SUBFORESTS, max_workers)
        )


def assemble_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    assembler = VectorAssembler(
        inputCols=[*features], outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(df)


def _subforest_path(path: str, index: int) -> str:
    return f"{path}/grove-{index:02d}"


def _needs_slabs(
    units: DataFrame, axis: str, max_cardinality: int, settings: ForestSettings
) -> bool:
    """Return whether the trees must distinguish more codes than MLlib can handle efficiently."""
    if settings.max_bins and settings.max_bins < max_cardinality:
        return False
    return units.select(axis).distinct().count() > MAX_MLLIB_CODES


def _prepare_binned_input(
    units: DataFrame,
    axis: str,
    num_units: int,
    max_cardinality: int,
    settings: ForestSettings,
) -> tuple[DataFrame, int]:
    """Return the MLlib input and bin count, with a bin per value unless capped by ``max_bins``."""
    if settings.max_bins and settings.max_bins < max_cardinality:
        return units, settings.max_bins
    return ensure_threshold_coverage(units, axis, num_units, max_cardinality)


def _build_training_rows(
    units: DataFrame, num_tasks: int, features: Sequence[str]
) -> DataFrame:
    # Sort by location first so that consecutive units update the same few histograms.
    sort_cols = sorted(features, key=lambda name: name != "location_code")
    sorted_df = units.repartition(num_tasks, *features).sortWithinPartitions(
        *sort_cols, "weight"
    )
    return assemble_feature_vector(sorted_df, features).select(
        "features", "label", "weight"
    )


def _build_regressor(
    spark: SparkSession, settings: ForestSettings, num_bins: int, total_weight: int
) -> RandomForestRegressor:
    """Build the regressor shared by all subforests. Leaf size is measured by weight (row count)."""
    can_split = total_weight >= 2 * settings.min_leaf_rows
    return RandomForestRegressor(
        weightCol="weight",
        maxDepth=settings.max_depth if can_split else 0,
        minWeightFractionPerNode=(
            (settings.min_leaf_rows - 0.5) / total_weight if can_split else 0.0
        ),
        maxBins=num_bins,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        maxMemoryInMB=max(int(HISTOGRAM_MEMORY_FRACTION * get_task_heap_mb(spark)), 1),
    )


def _fit_subforests(
    regressor: RandomForestRegressor,
    units: DataFrame,
    num_units: int,
    features: Sequence[str],
    settings: ForestSettings,
    path: str,
) -> list[tuple[int, np.ndarray]]:
    """Fit and save the subforests; return each one's node count and tree-weighted importances."""
    num_tasks, num_subforests = plan_fit_parallelism(num_units, settings)
    training_df = _build_training_rows(units, num_tasks, features).persist()

    def fit_subforest(index: int) -> tuple[int, np.ndarray]:
        num_trees = len(range(index, settings.trees, num_subforests))
        params = {
            regressor.numTrees: num_trees,
            regressor.seed: settings.seed + index * _SEED_STRIDE,
        }
        model = regressor.fit(training_df, params)
        model.save(_subforest_path(path, index))
        return model.totalNumNodes, num_trees * model.featureImportances.toArray()

    try:
        return map_subforests(units.sparkSession, fit_subforest, num_subforests)
    finally:
        training_df.unpersist()


def _fit_regions(
    units: DataFrame,
    regions: Sequence[Region],
    axis: str,
    features: Sequence[str],
    settings: ForestSettings,
    path: str,
) -> tuple[list[int], list[np.ndarray], int]:
    """Fit a model per region and save them merged into one subforest.

    Returns its node count, its feature importances and the largest bin count of any region.
    """
    spark = units.sparkSession
    region_settings = replace(
        settings, max_depth=settings.max_depth - int(math.log2(len(regions)))
    )
    region_paths = [f"{path}/region-{index}" for index in range(len(regions))]

    def fit_region(index: int) -> int:
        _, num_units, total_weight, max_cardinality = regions[index]
        region_df, num_bins = _prepare_binned_input(
            units.filter(F.col("region") == index),
            axis,
            num_units,
            max_cardinality,
            settings,
        )
        regressor = _build_regressor(
            spark, region_settings, num_bins, total_weight
        ).setParams(
            numTrees=settings.trees,
            seed=settings.seed + index * _SEED_STRIDE,
            # A bootstrap sample of fewer units could be empty, leaving the region no prediction.
            bootstrap=num_units >= UNITS_PER_LOCATION,
        )
        num_tasks, _ = plan_fit_parallelism(num_units, settings)
        regressor.fit(_build_training_rows(region_df, num_tasks, features)).save(
            region_paths[index]
        )
        return num_bins

    max_bins = max(map_subforests(spark, fit_region, len(regions)))
    merged_nodes = merge_region_trees(
        read_nodes(spark, region_paths), regions, list(features).index(axis)
    )
    return *_save_nodes(merged_nodes, features, path), max_bins


def _fit_slabs(
    units: DataFrame,
    regions: Sequence[Region],
    axis: str,
    features: Sequence[str],
    settings: ForestSettings,
    path: str,
) -> tuple[list[int], list[np.ndarray]]:
    """Fit all regions at once as a single subforest; return its node count and importances."""
    depth = settings.max_depth - int(math.log2(len(regions) or 1))
    tree_params = settings.trees, depth, settings.min_leaf_rows, settings.seed
    region_sizes = [region.units for region in regions] or [units.count()]
    units_with_region = units if regions else units.withColumn("region", F.lit(0))
    nodes = grow_trees(units_with_region, region_sizes, axis, features, *tree_params)
    if len(regions) > 1:
        nodes = merge_region_trees(
            materialize(nodes), regions, list(features).index(axis)
        )
    return _save_nodes(nodes, features, path)


def _save_nodes(
    nodes: DataFrame, features: Sequence[str], path: str
) -> tuple[list[int], list[np.ndarray]]:
    nodes.write.parquet(_subforest_path(path, 0))
    saved_nodes = nodes.sparkSession.read.parquet(_subforest_path(path, 0))
    return [saved_nodes.count()], [
        compute_feature_importances(saved_nodes, len(features))
    ]
