"""Exact level-wise tree training for large networks, on *slabs* (contiguous ranges of codes).

MLlib builds a histogram of all location codes for every node in every task, then shuffles them.
Here the units are partitioned by code and stay in place. Each level of the forest takes two stages:

1. Each slab computes a *report* with its histograms for a tree's open nodes. It receives each node's
   totals and prefix sums over the preceding slabs, so it can find its best split on the code locally
   and report only two bins for that feature, one on each side of the split.
2. Reports are grouped by tree and aggregated to find each node's best split across all features and
   codes, and to produce each slab's split *instructions* for the next level.

A task holds either one slab, or one tree and the reports for its next level. Finished nodes are
forwarded with the instructions and stay serialized until the last level. No units or nodes are
collected to the driver.
"""

import math
import pickle
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.functions.columns import long_array
from roadgauge.models import splits
from roadgauge.models.cells import UNITS_PER_LOCATION
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.ordering import add_exclusive_prefix_sum
from roadgauge.session import create_small_df
from roadgauge.sources.scratch import materialize

# Target slab size. Codes are never split across slabs, so a slab's last code may exceed it.
UNITS_PER_SLAB = 250_000
# With few slabs, trees are divided into batches so that each core gets about this many batches.
BATCHES_PER_CORE = 3
# Task startup costs about as much as a small batch, so each task runs up to this many in sequence.
BATCHES_PER_TASK = 6
# Materialize the instructions at this interval to bound plan size and the cost of executor loss.
LEVELS_PER_PLAN = 8
# Arrays up to this size are not downcast, as finding a smaller dtype costs more than it saves.
_SHORT_ARRAY = 256

# A message is (tree id, slab id, serialized arrays) and is routed to a task in the next stage.
_Message = tuple[int, int, bytes]
_NOTES = "task int, tree int, slab long, arrays binary"
_NODES = (
    "grove int, tree int, node int, estimate double, feature int, threshold double, left int, "
    "right int, weight double, gain double"
)
# The high bits of a slab id hold its region. Finished nodes are sent under a sentinel slab id.
_REGION_SHIFT = 32
_FINISHED = -1


def grow_trees(
    units: DataFrame,
    region_sizes: Sequence[int],
    axis: str,
    features: Sequence[str],
    trees: int,
    depth: int,
    min_leaf_rows: int,
    seed: int,
) -> DataFrame:
    """Train one ``grove`` (sub-forest) per ``region`` of ``units`` and return the node table."""
    params = splits.SplitParams(
        len(features), list(features).index(axis), max(min_leaf_rows, 1)
    )
    first_root_id = 1 << (len(region_sizes) - 1).bit_length()
    num_cores = units.sparkSession.sparkContext.defaultParallelism
    slabs_df = _pack_slabs(units, region_sizes, features, params.axis)
    slab_ids = sorted(slab_id for (slab_id,) in slabs_df.select("slab").collect())
    num_batches = min(math.ceil(BATCHES_PER_CORE * num_cores / len(slab_ids)), trees)
    num_slab_tasks = num_cores * math.ceil(
        len(slab_ids) * num_batches / (num_cores * BATCHES_PER_TASK)
    )
    num_slab_tasks, num_tree_tasks = min(
        num_slab_tasks, len(slab_ids) * num_batches
    ), min(num_cores, trees)
    first_task_by_slab = {
        slab_id: index * num_batches for index, slab_id in enumerate(slab_ids)
    }

    def route_to_slabs(messages: Sequence[_Message]) -> pa.Table:
        def get_task_id(tree: int, slab_id: int) -> int:
            return (
                tree % num_slab_tasks
                if slab_id == _FINISHED
                else first_task_by_slab[slab_id] + tree % num_batches
            )

        return _encode_messages(
            messages, [get_task_id(tree, slab_id) for tree, slab_id, _ in messages]
        )

    def compute_reports(
        slab_table: pa.Table, instructions: pa.Table, level: int
    ) -> pa.Table:
        slab_id = slab_table["slab"][0].as_py()
        messages = []
        slab = splits.Slab(*_from_bytes(slab_table["units"][0].as_buffer()))
        region = slab_id >> _REGION_SHIFT
        num_units = len(slab.rank)
        # Skip bootstrapping in small regions, where an empty sample could leave no estimate.
        identity_samples = (
            splits.get_identity_samples(num_units)
            if region_sizes[region] < UNITS_PER_LOCATION
            else None
        )
        incoming = _decode_messages(instructions)
        report_fn = splits.report if level else splits.weigh
        if level == 0:
            batch = slab_table["batch"][0].as_py()
            root_instruction = splits.build_root_instruction(
                slab, first_root_id + region
            )
            incoming = [
                (tree, slab_id, _to_bytes(root_instruction))
                for tree in range(batch, trees, num_batches)
            ]
        for tree, message_slab_id, payload in incoming:
            if message_slab_id != _FINISHED:
                samples = (
                    splits.draw_bootstrap_samples(num_units, seed, tree, slab_id)
                    if identity_samples is None
                    else identity_samples
                )
                payload = _to_bytes(
                    report_fn(
                        slab,
                        samples,
                        splits.SplitInstruction(*_from_bytes(payload)),
                        params,
                    )
                )
            messages.append((tree, message_slab_id, payload))
        return _encode_messages(
            messages, [tree % num_tree_tasks for tree, _, _ in messages]
        )

    def aggregate_reports(messages: pa.Table, level: int) -> pa.Table:
        (tree, *_), message_slab_ids, payloads = zip(
            *_decode_messages(messages.sort_by("slab"))
        )
        num_finished = message_slab_ids.count(_FINISHED)
        finished_payloads, new_nodes, instructions = payloads[:num_finished], [], []
        if reports := [_from_bytes(payload) for payload in payloads[num_finished:]]:
            nodes, children, instructions = splits.choose_splits(
                reports, params, only_weigh=level == 0
            )
            new_nodes = [nodes] * (level > 0) + [children] * (level == depth)
        if level == depth:
            all_nodes = splits.NodeBatch(
                *map(
                    np.concatenate,
                    zip(*map(_from_bytes, finished_payloads), *new_nodes),
                )
            )
            return _number_nodes_preorder(all_nodes, tree, first_root_id)
        outgoing = [
            (slab_id, instruction)
            for slab_id, instruction in zip(
                message_slab_ids[num_finished:], instructions
            )
            if len(instruction.nodes)
        ]
        outgoing += [(_FINISHED, nodes) for nodes in new_nodes]
        messages = [(tree, slab_id, _to_bytes(arrays)) for slab_id, arrays in outgoing]
        return route_to_slabs(
            messages + [(tree, _FINISHED, payload) for payload in finished_payloads]
        )

    def grow_level(instructions_df: DataFrame, level: int) -> DataFrame:
        # Partition by id, since hash partitioning so few groups would cause skew and empty tasks.
        cogrouped = grouped_slabs.cogroup(
            instructions_df.repartitionById(num_slab_tasks, "task").groupBy("task")
        )
        reports_df = cogrouped.applyInArrow(
            lambda slab_table, instructions: compute_reports(
                slab_table, instructions, level
            ),
            _NOTES,
        )
        reports_by_tree = reports_df.repartitionById(num_tree_tasks, "task").groupBy(
            "task", "tree"
        )
        schema = _NODES if level == depth else _NOTES
        return reports_by_tree.applyInArrow(
            lambda messages: aggregate_reports(messages, level), schema
        )

    assignments = [
        (slab_id, batch, first_task_by_slab[slab_id] + batch)
        for slab_id in slab_ids
        for batch in range(num_batches)
    ]
    assignments = create_small_df(
        units.sparkSession, assignments, "slab long, batch int, task int"
    )
    grouped_slabs = (
        slabs_df.join(F.broadcast(assignments), "slab")
        .repartitionById(num_slab_tasks, "task")
        .groupBy("task")
    )
    instructions_df = create_small_df(units.sparkSession, [], _NOTES)
    for level in range(depth):
        instructions_df = grow_level(instructions_df, level)
        if (level + 1) % LEVELS_PER_PLAN == 0:
            instructions_df = materialize(instructions_df)
    return grow_level(instructions_df, depth)


def _pack_slabs(
    units: DataFrame, region_sizes: Sequence[int], features: Sequence[str], axis: int
) -> DataFrame:
    """Serialize the units into one row per slab. Boundaries depend on the data, not the cluster."""
    code_col = features[axis]
    region = F.col("region").cast("long")
    code_counts_df = materialize(units.groupBy("region", code_col).count())
    offsets_df = add_exclusive_prefix_sum(
        code_counts_df, [code_col], F.col("count"), "before"
    )
    region_offset = long_array(np.cumsum([0, *region_sizes]).tolist())[
        region.cast("int")
    ]
    index_in_region = F.floor((F.col("before") - region_offset) / UNITS_PER_SLAB)
    slab_id = F.shiftleft(region, _REGION_SHIFT) + index_in_region
    assigned_df = lookup_join(
        units,
        offsets_df.select(code_col, slab_id.alias("slab")),
        [code_col],
        features,
        "inner",
    )

    def serialize_slab(table: pa.Table) -> pa.Table:
        feature_matrix = np.array([table[name].to_numpy() for name in features])
        slab = splits.build_slab(
            feature_matrix, table["weight"].to_numpy(), table["label"].to_numpy(), axis
        )
        return pa.table({"slab": table["slab"][:1], "units": [_to_bytes(slab)]})

    units_by_slab = assigned_df.select("slab", *features, "weight", "label").groupBy(
        "slab"
    )
    return materialize(
        units_by_slab.applyInArrow(serialize_slab, "slab long, units binary")
    )


def _decode_messages(table: pa.Table) -> Iterable[_Message]:
    return zip(*(table[name].to_pylist() for name in ("tree", "slab", "arrays")))


def _encode_messages(messages: Sequence[_Message], task_ids: Sequence[int]) -> pa.Table:
    return pa.table(
        {
            "task": pa.array(task_ids, pa.int32()),
            "tree": pa.array([tree for tree, _, _ in messages], pa.int32()),
            "slab": pa.array([slab_id for _, slab_id, _ in messages], pa.int64()),
            "arrays": pa.array([payload for *_, payload in messages], pa.binary()),
        }
    )


def _to_bytes(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays, losslessly downcasting the large ones since most hold small integers."""

    def downcast(array: np.ndarray) -> np.ndarray:
        max_abs = max(-float(array.min(initial=0)), float(array.max(initial=0)))
        if not max_abs < 2**31:
            return array
        narrowed = array.astype(np.min_scalar_type(-1 - int(max_abs)))
        return (
            narrowed if array.dtype.kind == "i" or (narrowed == array).all() else array
        )

    pairs = (
        (downcast(array) if array.size > _SHORT_ARRAY else array, array)
        for array in arrays
    )
    return pickle.dumps(
        [
            (stored.tobytes(), stored.dtype.char, original.dtype.char, original.shape)
            for stored, original in pairs
        ]
    )


def _from_bytes(packed: bytes | pa.Buffer) -> list[np.ndarray]:
    return [
        np.frombuffer(buffer, stored_dtype).astype(original_dtype).reshape(shape)
        for buffer, stored_dtype, original_dtype, shape in pickle.loads(packed)
    ]


def _number_nodes_preorder(
    nodes: splits.NodeBatch, tree: int, first_root_id: int
) -> pa.Table:
    """Renumber nodes in pre-order from each region's root. Input ids encode node paths in binary."""
    ids, feature, threshold, gain, weight, label_sum = (
        field[np.argsort(nodes.ids)] for field in nodes
    )
    depth = np.frexp(ids)[1] - first_root_id.bit_length()
    preorder_rank = np.argsort(np.argsort(ids << (depth.max() - depth), kind="stable"))
    root_ids = ids >> depth
    preorder_ids = (
        preorder_rank - preorder_rank[np.searchsorted(ids, root_ids)]
    ).astype(np.int32)
    left, right = (
        np.where(
            feature < 0,
            -1,
            preorder_ids.take(np.searchsorted(ids, 2 * ids + side), mode="clip"),
        )
        for side in (0, 1)
    )
    columns = {
        "grove": (root_ids - first_root_id).astype(np.int32),
        "tree": np.full_like(preorder_ids, tree),
        "node": preorder_ids,
        "estimate": label_sum / weight,
        "feature": feature.astype(np.int32),
        "threshold": pa.array(threshold, mask=feature < 0),
    }
    return pa.table(
        {**columns, "left": left, "right": right, "weight": weight, "gain": gain}
    )
