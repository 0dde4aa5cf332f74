"""Check that trees find the optimal split regardless of how the data is partitioned into slabs."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor

from roadgauge.models import slabs, splits
from roadgauge.models.forest import ForestSettings, fit_forest
from roadgauge.session import create_small_df
from tests.work import capture_materialized_tables

FEATURES = ["hour", "location_code", "flag"]


def test_every_split_matches_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(slabs, "UNITS_PER_SLAB", 100)
    monkeypatch.setattr(slabs, "UNITS_PER_LOCATION", 10**6)
    rng = np.random.default_rng(5)
    features = np.unique(rng.integers(0, [6, 70, 2], (700, 3)), axis=0) * [1, 3, 1]
    weight = rng.integers(1, 4, len(features))
    label = (
        rng.random(210)[features[:, 1]] * 9
        + features[:, 0] % 4
        + rng.random(len(features))
    )
    rows = [
        (0, *x, w, y)
        for x, w, y in zip(features.tolist(), weight.tolist(), label.tolist())
    ]
    schema = (
        "region int, hour int, location_code int, flag int, weight long, label double"
    )
    train_df = create_small_df(spark, rows, schema)
    tree_params = {"depth": 5, "min_leaf_rows": 9, "seed": 0}
    nodes_df = slabs.grow_trees(
        train_df, [len(rows)], "location_code", FEATURES, trees=1, **tree_params
    )
    nodes = {row.node: row for row in nodes_df.collect()}

    def weighted_sse(mask: np.ndarray) -> float:
        return (
            weight[mask]
            @ (label[mask] - np.average(label[mask], weights=weight[mask])) ** 2
        )

    def check_subtree(node_id: int, mask: np.ndarray, depth: int) -> list[int]:
        node = nodes[node_id]
        assert node.weight == weight[mask].sum()
        assert node.estimate == pytest.approx(
            np.average(label[mask], weights=weight[mask])
        )
        candidates = [
            (mask & (x <= v), mask & (x > v)) for x in features.T for v in set(x[mask])
        ]
        errors = [
            sum(map(weighted_sse, split))
            for split in candidates
            if min(weight[s].sum() for s in split) >= 9
        ]
        if depth == 5 or not errors:
            assert node.left == node.right == -1
            return [node_id]
        is_left = features[:, node.feature] <= node.threshold
        assert weighted_sse(mask & is_left) + weighted_sse(
            mask & ~is_left
        ) == pytest.approx(min(errors))
        assert node.gain * node.weight == pytest.approx(
            weighted_sse(mask) - min(errors)
        )
        left_ids = check_subtree(node.left, mask & is_left, depth + 1)
        return [
            node_id,
            *left_ids,
            *check_subtree(node.right, mask & ~is_left, depth + 1),
        ]

    assert check_subtree(0, np.full(len(rows), True), 0) == sorted(nodes)


def test_high_cardinality_locations_are_fitted_without_mllib_histograms(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    monkeypatch.setattr(slabs, "UNITS_PER_SLAB", 2_000)
    train_df = spark.range(9_000).selectExpr(
        "id % 300 as location_code", "int(id % 300 = 66) as y"
    )
    forest = fit_forest(
        train_df, "y", ForestSettings(trees=3, max_depth=3), ["location_code"]
    )
    PipelineModel([forest]).save(str(tmp_path / "model"))
    predictions = (
        PipelineModel.load(str(tmp_path / "model")).transform(train_df).collect()
    )
    assert [row.prediction for row in predictions] == [row.y for row in predictions]
    root_weights = {row.weight for row in forest.nodes().filter("node = 0").collect()}
    assert len(root_weights) == 3 and all(
        8_500 < weight < 9_500 for weight in root_weights
    )


def test_tree_levels_are_chained_without_materializing_each_level(spark, monkeypatch):
    monkeypatch.setattr(slabs, "UNITS_PER_SLAB", 500)
    monkeypatch.setattr(slabs, "BATCHES_PER_CORE", 1)
    feature_exprs = ["id % 5 as hour", "id div 10 as location_code", "id % 2 as flag"]
    train_df = spark.range(1_000).selectExpr(
        "0 as region", *feature_exprs, "1L weight", "sin(id) label"
    )
    materialized = capture_materialized_tables(monkeypatch)

    def fit_trees() -> tuple[list, int]:
        materialized.clear()
        nodes = slabs.grow_trees(
            train_df, [1_000], "location_code", FEATURES, 2, 3, 2, seed=0
        ).collect()
        return sorted(nodes), sum("arrays" in columns for columns, *_ in materialized)

    nodes, num_materialized = fit_trees()
    assert num_materialized == 0
    monkeypatch.setattr(slabs, "LEVELS_PER_PLAN", 1)
    assert fit_trees() == (nodes, 3)


def test_array_serialization_is_compact_and_lossless():
    edge_cases = [
        [-128, 127],
        [128],
        [2**31 - 1],
        [2**31, -1],
        [0.5],
        [3.0],
        [np.inf],
        [np.nan],
        [],
    ]
    arrays = [*map(np.array, edge_cases), np.arange(10_000.0).reshape(2, -1)]
    serialized = slabs._to_bytes(arrays)
    assert len(serialized) < 25_000
    for actual, expected in zip(slabs._from_bytes(serialized), arrays, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("spacing", [50, 100_000], ids=["dense", "sparse"])
def test_blockwise_aggregation_matches_single_pass(monkeypatch, spacing):
    monkeypatch.setattr(splits, "UNITS_PER_BLOCK", 64)
    rng = np.random.default_rng(2)
    slab = splits.build_slab(
        rng.integers(0, 40, (2, 900)), np.ones(900), rng.random(900), axis=0
    )
    starts = splits.build_root_instruction(slab, 1).starts
    samples = splits.draw_bootstrap_samples(900, 1, 0)
    offsets = spacing * rng.integers(0, 4, len(starts))
    weight = splits._DRAWS[samples].astype(float)
    stats = np.array([weight, weight * slab.label])
    keys, *sums = splits._sum_by_key(
        offsets.repeat(np.diff(starts, append=900)) + slab.rank, *stats
    )
    expected_arrays = np.add.reduceat(stats, starts, axis=1), keys, sums
    for actual, expected in zip(
        splits._aggregate_units(slab, samples, starts, offsets),
        expected_arrays,
        strict=True,
    ):
        np.testing.assert_array_equal(actual, expected)


def test_root_totals_give_same_instructions_as_full_report():
    rng = np.random.default_rng(4)
    params = splits.SplitParams(features=3, axis=1, min_leaf_rows=2)
    slab = splits.build_slab(
        rng.integers(0, 20, (3, 900)), np.ones(900), rng.random(900), params.axis
    )
    args = (
        slab,
        splits.draw_bootstrap_samples(900, 1, 0),
        splits.build_root_instruction(slab, 1),
        params,
    )
    *_, (from_totals,) = splits.choose_splits(
        [splits.weigh(*args)], params, only_weigh=True
    )
    *_, (from_report,) = splits.choose_splits(
        [splits.report(*args)], params, only_weigh=True
    )
    for actual, expected in zip(from_totals, from_report, strict=True):
        np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_small_batches_use_at_most_one_task_per_core(spark, monkeypatch):
    feature_exprs = ["id % 5 as hour", "id div 10 as location_code", "id % 2 as flag"]
    train_df = spark.range(1_000).selectExpr(
        "0 as region", *feature_exprs, "1L weight", "sin(id) label"
    )
    partition_counts = []
    original_repartition = type(train_df).repartitionById

    def spy_repartition(df, num_partitions: int, column: str):
        partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, column)

    def fit_trees() -> list:
        partition_counts.clear()
        nodes_df = slabs.grow_trees(
            train_df, [1_000], "location_code", FEATURES, 100, 1, 2, seed=0
        )
        return sorted(nodes_df.collect())

    monkeypatch.setattr(type(train_df), "repartitionById", spy_repartition)
    nodes = fit_trees()
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism
    monkeypatch.setattr(slabs, "BATCHES_PER_TASK", 1)
    assert fit_trees() == nodes


def test_messages_are_forwarded_without_deserializing_payloads(monkeypatch):
    messages = [(7, slabs._FINISHED, slabs._to_bytes([np.arange(900)]))]
    monkeypatch.setattr(slabs, "_to_bytes", None)
    monkeypatch.setattr(slabs, "_from_bytes", None)
    assert (
        list(slabs._decode_messages(slabs._encode_messages(messages, [0]))) == messages
    )


def test_long_arrays_round_trip_at_dtype_boundaries():
    edge_cases = [
        [-128, 127],
        [128],
        [2**31 - 1],
        [2**31, -1],
        [0.5],
        [3.0],
        [np.inf],
        [np.nan],
    ]
    arrays = [np.tile(values, slabs._SHORT_ARRAY + 1) for values in edge_cases]
    for actual, expected in zip(
        slabs._from_bytes(slabs._to_bytes(arrays)), arrays, strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize(
    ("rows", "size"), [(1, 1), (31, 1), (32, 2), (8_192, 4), (2**40, 8)]
)
def test_downcast_weights_do_not_overflow_at_max_bootstrap_count(rows, size):
    slab = splits.build_slab(np.arange(4)[None], np.full(4, rows), np.ones(4), axis=0)
    samples = np.full(4, 2**16 - 1, np.uint16)
    zero = np.array([0])
    run_totals, *_ = splits._aggregate_units(slab, samples, zero, zero)
    assert (slab.weight.itemsize, run_totals[0, 0]) == (size, 4 * 8 * rows)
