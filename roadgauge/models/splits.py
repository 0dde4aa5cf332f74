"""Per-task kernels for ``slabs``: build per-slab histograms and merge them to find the best splits.

A slab is a partition of training samples (``units``). A sample's *context* is all of its features
except the code. Slabs are sorted by context and then by code, so each node holds a few contiguous
*runs* of samples, and the tree is traversed per run rather than per sample.
The children of node n have ids 2n and 2n + 1.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Minimum split gain, relative to the squared node prediction. Anything less is rounding error.
_LEAST_GAIN = 1e-15
# Number of 16-bit values that map to 0, 1, 2... draws under a Poisson(1) distribution.
_POISSON_SHARES = np.diff(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]).round(),
    prepend=0,
).astype(int)
_DRAWS = np.repeat(np.arange(len(_POISSON_SHARES), dtype=np.uint8), _POISSON_SHARES)
# Samples are weighted and aggregated in blocks of about this size so they stay in the CPU cache.
UNITS_PER_BLOCK = 16_384


class SplitParams(NamedTuple):
    """Number of features, index of the code feature, and minimum leaf weight."""

    features: int
    axis: int
    min_leaf_rows: int


class Slab(NamedTuple):
    """Sorted samples. ``place`` is the sort key: context index * number of codes + code rank."""

    place: np.ndarray
    rank: np.ndarray
    weight: np.ndarray
    label: np.ndarray
    codes: np.ndarray
    # Bin indices for each context, and the feature and value of each bin.
    bins: np.ndarray
    bin_feature: np.ndarray
    bin_value: np.ndarray


class SplitInstruction(NamedTuple):
    """A slab's runs, the splits and children of their nodes, and those children's ids and sums."""

    starts: np.ndarray
    # Index into the previous level's nodes, or -1 for a run that has reached a leaf.
    owners: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    nodes: np.ndarray
    # Weight and label sums over the preceding slabs (before) and over all slabs (whole).
    before: np.ndarray
    whole: np.ndarray


class HistogramReport(NamedTuple):
    """A slab's runs, active nodes and non-empty histogram bins, each bin with its node index."""

    starts: np.ndarray
    owners: np.ndarray
    nodes: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    total: np.ndarray


class NodeBatch(NamedTuple):
    """Finalized tree nodes. ``feature`` is -1 for leaves."""

    ids: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    weight: np.ndarray
    total: np.ndarray


def build_slab(
    inputs: np.ndarray, weight: np.ndarray, label: np.ndarray, axis: int
) -> Slab:
    """Sort and bin samples. ``inputs`` has one row per feature, and ``weight`` holds row counts."""
    context_features = [
        feature_idx for feature_idx in range(len(inputs)) if feature_idx != axis
    ]
    order = np.lexsort((weight, inputs[axis], *inputs[context_features]))
    inputs = inputs[:, order]
    codes, rank = np.unique(inputs[axis], return_inverse=True)
    is_new_context = np.r_[
        True,
        (inputs[context_features, 1:] != inputs[context_features, :-1]).any(axis=0),
    ]
    bins = np.zeros((is_new_context.sum(), len(inputs)), np.int32)
    features = []
    values = []
    for feature_idx, column in enumerate(inputs[:, is_new_context]):
        # Codes are aggregated separately, so all contexts share one bin for the code feature.
        distinct, inverse = np.unique(
            column * (feature_idx != axis), return_inverse=True
        )
        bins[:, feature_idx] = len(features) + inverse
        features += [feature_idx] * len(distinct)
        values.append(distinct)
    sort_keys = (np.cumsum(is_new_context) - 1) * len(codes) + rank
    # Every level of every tree scans all samples, so use the smallest dtypes that fit.
    max_weight = int(weight.max()) * int(_DRAWS[-1])
    weight = weight[order].astype(np.min_scalar_type(max_weight))
    sample_arrays = sort_keys, rank.astype(np.int32), weight, label[order]
    return Slab(
        *sample_arrays,
        codes,
        bins,
        np.array(features, np.int16),
        np.concatenate(values),
    )


def draw_bootstrap_samples(units: int, seed: int, *stream_ids: int) -> np.ndarray:
    """Return ``lots``: one random 16-bit value per sample, which encodes its bootstrap count."""
    bits = np.random.PCG64([seed % 2**64, *stream_ids]).random_raw(units // 4 + 1)
    return bits.view(np.uint16)[:units]


def get_identity_samples(units: int) -> np.ndarray:
    """Return ``lots`` that give every sample a bootstrap count of exactly one."""
    return np.full(units, np.searchsorted(_DRAWS, 1), np.uint16)


def build_root_instruction(slab: Slab, root: int) -> SplitInstruction:
    """Assign each context as a single run to the root node, whose sums are not yet known."""
    starts = _firsts(slab.place // len(slab.codes))
    zero_sums = np.zeros((2, 1))
    noop_split = np.array([0]), np.array([np.inf]), np.array([[0, -1]])
    return SplitInstruction(
        starts,
        np.zeros_like(starts),
        *noop_split,
        np.array([root]),
        zero_sums,
        zero_sums,
    )


def weigh(
    slab: Slab, lots: np.ndarray, order: SplitInstruction, rule: SplitParams
) -> HistogramReport:
    """Build the root histogram: one bin per feature with all samples, weighted by ``lots``."""
    weight = _compute_bootstrap_weights(lots, slab.weight)
    features = np.arange(rule.features)
    sums = (np.full(rule.features, arr.sum()) for arr in (weight, weight * slab.label))
    zeros = np.zeros_like(features)
    return HistogramReport(
        order.starts, order.owners, order.nodes, zeros, features, zeros, *sums
    )


def report(
    slab: Slab, lots: np.ndarray, order: SplitInstruction, rule: SplitParams
) -> HistogramReport:
    """Apply the splits, then aggregate the samples, weighted by ``lots``, by node and bin."""
    starts, run_nodes = _descend(slab, order, rule.axis)
    key_bounds, key_offsets = _compute_code_key_ranges(
        slab, starts, run_nodes, len(order.nodes)
    )
    run_sums, *code_histogram = _aggregate_units(
        slab, lots, starts, key_offsets[run_nodes]
    )

    is_active = (run_nodes >= 0) & (run_sums[0] > 0)
    num_bins = len(slab.bin_value)
    contexts = slab.place[starts[is_active]] // len(slab.codes)
    bins = np.delete(slab.bins, rule.axis, 1).take(contexts, 0)
    bin_stats = (arr[is_active].repeat(bins.shape[1]) for arr in run_sums)
    keys, *sums = _sum_by_key(
        (run_nodes[is_active][:, None] * num_bins + bins).ravel(), *bin_stats
    )
    node, bin_idx = np.divmod(keys, num_bins)
    context_bins = node, slab.bin_feature[bin_idx], slab.bin_value[bin_idx], *sums
    code_bins = _merge_bins_at_best_split(
        slab, *code_histogram, key_bounds, key_offsets, order, rule
    )
    node, *bin_columns = map(np.concatenate, zip(context_bins, code_bins))
    runs = starts.astype(np.int32), run_nodes.astype(np.int32)
    return HistogramReport(*runs, order.nodes, node.astype(np.int32), *bin_columns)


def choose_splits(
    reports: Sequence[tuple], rule: SplitParams, only_weigh: bool
) -> tuple[NodeBatch, NodeBatch, list[SplitInstruction]]:
    """Return the nodes, their children as leaves, and the next instruction for each slab.

    ``reports`` must belong to one tree and be in code order. With ``only_weigh`` no node is split,
    and the instructions only pass the node sums back to the slabs.
    """
    columns = HistogramReport(*zip(*reports))
    bounds = np.cumsum([0, *map(len, columns.nodes)])
    ids, node_lookup = np.unique(np.concatenate(columns.nodes), return_inverse=True)
    slab_node = np.concatenate(
        [node + start for node, start in zip(columns.node, bounds)]
    )
    node, (feature, value, *sums) = node_lookup[slab_node], map(
        np.concatenate, columns[-4:]
    )
    is_code_bin = feature == rule.axis
    node_sums = np.array(
        [np.bincount(node[is_code_bin], arr[is_code_bin]) for arr in sums]
    )
    best_feature = np.full(len(ids), 0)
    threshold = np.full(len(ids), np.inf)
    gain = np.zeros(len(ids))
    if not only_weigh:
        best_feature, threshold, gain = _find_best_splits(
            node, feature, value, sums, node_sums, rule
        )

    split_bins = np.flatnonzero(feature == best_feature[node])
    child_idx = 2 * slab_node[split_bins] + (
        value[split_bins] > threshold[node[split_bins]]
    )
    child_sums = np.array(
        [np.bincount(child_idx, arr[split_bins], 2 * len(node_lookup)) for arr in sums]
    )
    child_ids = ids.repeat(2) if only_weigh else (2 * ids[:, None] + [0, 1]).ravel()
    running_sums = np.zeros((2, 2 * len(ids)))
    pending = []
    for *runs, low, high in zip(columns.starts, columns.owners, bounds, bounds[1:]):
        parents = node_lookup[low:high]
        slab_sums = child_sums[:, 2 * low : 2 * high]
        is_active = slab_sums[0] > 0
        active = (2 * parents[:, None] + [0, 1]).ravel()[is_active]
        children = np.where(
            is_active, np.cumsum(is_active, dtype=np.int32) - 1, -1
        ).reshape(-1, 2)
        split = best_feature[parents].astype(np.int16), threshold[parents], children
        pending.append(
            ((*runs, *split, child_ids[active], running_sums[:, active]), active)
        )
        running_sums[:, active] += slab_sums[:, is_active]

    nonempty = np.flatnonzero(running_sums[0])
    leaf_fields = (
        np.full(len(nonempty), -1),
        np.zeros(len(nonempty)),
        np.full(len(nonempty), -1.0),
    )
    return (
        NodeBatch(ids, best_feature, threshold, gain, *node_sums),
        NodeBatch(child_ids[nonempty], *leaf_fields, *running_sums[:, nonempty]),
        [
            SplitInstruction(*fields, running_sums[:, active])
            for fields, active in pending
        ],
    )


def _descend(
    slab: Slab, order: SplitInstruction, axis: int
) -> tuple[np.ndarray, np.ndarray]:
    """Route the runs to their child nodes. Only a split on the code feature can divide a run."""
    starts, run_nodes = (
        arr.astype(int, copy=False) for arr in (order.starts, order.owners)
    )
    context = slab.place.take(starts) // len(slab.codes)
    feature = order.feature.take(run_nodes)
    threshold = order.threshold.take(run_nodes)
    bin_idx = slab.bins.take(context * slab.bins.shape[1] + feature)
    goes_right = slab.bin_value.take(bin_idx) > threshold
    # Node index -1 wraps around to these two sentinel children, so finished runs stay at -1.
    children = np.append(order.children, [-1, -1])

    code_runs = np.flatnonzero((feature == axis) & (run_nodes >= 0))
    split_rank = slab.codes.searchsorted(order.threshold).take(run_nodes[code_runs])
    ends = np.append(starts, len(slab.place))[code_runs + 1]
    goes_right[code_runs] = slab.rank.take(starts[code_runs]) >= split_rank
    is_split = ~goes_right[code_runs] & (slab.rank.take(ends - 1) >= split_rank)
    child_nodes = children.take(2 * run_nodes + goes_right)
    split_runs = code_runs[is_split]
    if not len(split_runs):
        return starts, child_nodes
    right_starts = slab.place.searchsorted(
        context[split_runs] * len(slab.codes) + split_rank[is_split]
    )
    right_nodes = children.take(2 * run_nodes[split_runs] + 1)
    return np.insert(starts, split_runs + 1, right_starts), np.insert(
        child_nodes, split_runs + 1, right_nodes
    )


def _compute_code_key_ranges(
    slab: Slab, starts: np.ndarray, run_nodes: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each node's key range and the offset that maps a code rank to its key.

    Each range covers the codes that the node spans. Finished runs use the last range.
    """
    ends = np.append(starts[1:], len(slab.rank))
    min_rank, max_rank = (
        np.full(num_nodes + 1, rank, slab.rank.dtype) for rank in (len(slab.codes), 0)
    )
    np.minimum.at(min_rank, run_nodes, slab.rank[starts])
    np.maximum.at(max_rank, run_nodes, slab.rank[ends - 1])
    key_bounds = np.append(0, np.cumsum((max_rank - min_rank + 1)[:num_nodes]))
    return key_bounds, key_bounds - min_rank


def _compute_bootstrap_weights(lots: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return (_DRAWS.take(lots, mode="wrap") * weight).astype(float)


def _aggregate_units(
    slab: Slab, lots: np.ndarray, starts: np.ndarray, key_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-run weight and label sums, the code keys with nonzero weight, and their sums."""
    edges = np.append(starts, len(lots))
    lengths = np.diff(edges)
    num_keys = key_offsets.max() + len(slab.codes)
    distinct = None
    if num_keys > 8 * len(lots):
        distinct = np.unique(key_offsets.repeat(lengths) + slab.rank)
        num_keys = len(distinct)
    # Pack the weight and label sum into one complex number to accumulate both in a single step.
    run_sums = np.empty((2, len(starts)))
    key_sums = np.zeros(num_keys, complex)
    block_starts = _firsts(starts // UNITS_PER_BLOCK).tolist()
    for first, last in zip(block_starts, [*block_starts[1:], len(starts)]):
        block = slice(edges[first], edges[last])
        packed = np.empty(block.stop - block.start, complex)
        local_starts = starts[first:last] - block.start
        packed.real = weighted = _compute_bootstrap_weights(
            lots[block], slab.weight[block]
        )
        np.add.reduceat(weighted, local_starts, out=run_sums[0, first:last])
        weighted *= slab.label[block]
        np.add.reduceat(weighted, local_starts, out=run_sums[1, first:last])
        packed.imag = weighted
        keys = key_offsets[first:last].repeat(lengths[first:last])
        keys += slab.rank[block]
        np.add.at(
            key_sums,
            keys if distinct is None else np.searchsorted(distinct, keys),
            packed,
        )
    nonempty = np.flatnonzero(key_sums.real > 0)
    sums = key_sums.take(nonempty)
    return (
        run_sums,
        nonempty if distinct is None else distinct[nonempty],
        np.array([sums.real, sums.imag]),
    )


def _merge_bins_at_best_split(
    slab: Slab,
    keys: np.ndarray,
    sums: np.ndarray,
    key_bounds: np.ndarray,
    key_offsets: np.ndarray,
    order: SplitInstruction,
    rule: SplitParams,
) -> tuple[np.ndarray, ...]:
    """Merge each node's codes into two bins at the slab's best split, keyed by their last code."""
    bounds = np.searchsorted(keys, key_bounds)
    keys = keys[: bounds[-1]]
    sums = sums[:, : bounds[-1]]
    sizes = np.diff(bounds)
    segment_starts = bounds[:-1][sizes > 0]
    left = _segment_cumsum(sums, segment_starts)
    left += order.before.repeat(sizes, 1)
    best = _segment_argmax(
        _compute_split_gains(left, order.whole.repeat(sizes, 1), rule), segment_starts
    )
    edges = np.union1d(bounds, best + 1)
    node = np.searchsorted(bounds, edges[:-1], "right") - 1
    last_code = slab.codes[keys[edges[1:] - 1] - key_offsets[node]]
    feature = np.full(len(node), rule.axis, np.int16)
    return node, feature, last_code, *np.add.reduceat(sums, edges[:-1], axis=1)


def _find_best_splits(
    node: np.ndarray,
    feature: np.ndarray,
    value: np.ndarray,
    sums: Sequence[np.ndarray],
    node_sums: np.ndarray,
    rule: SplitParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature, threshold and gain. Ties go to the lowest feature, then value."""
    values, rank = _dense_rank(value)
    keys = (node * rule.features + feature) * len(values) + rank
    keys, *sums = _sum_by_key(keys, *sums)
    histogram, rank = np.divmod(keys, len(values))
    node, feature = np.divmod(histogram, rule.features)
    gains = _compute_split_gains(
        _segment_cumsum(np.array(sums), _firsts(histogram)),
        node_sums.take(node, 1),
        rule,
    )
    best = _segment_argmax(gains, _firsts(node))
    gain = gains[best] / node_sums[0] ** 2
    has_gain = gain > _LEAST_GAIN * (node_sums[1] / node_sums[0]) ** 2
    return (
        np.where(has_gain, feature[best], -1),
        values[rank[best]] + 0.5,
        np.where(has_gain, gain, -1),
    )


def _compute_split_gains(
    left: np.ndarray, node_sums: np.ndarray, rule: SplitParams
) -> np.ndarray:
    """Return each split's squared-error reduction times node weight, or 0 if a child is too small."""
    right = node_sums[0] - left[0]
    invalid = np.flatnonzero(
        (left[0] < rule.min_leaf_rows) | (right < rule.min_leaf_rows)
    )
    gains = left[1] * node_sums[0]
    gains -= node_sums[1] * left[0]
    gains *= gains
    right *= left[0]
    gains[invalid], right[invalid] = 0, 1
    gains /= right
    return gains


def _sum_by_key(
    keys: np.ndarray, weight: np.ndarray, label_sum: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the keys with nonzero weight in ascending order, with their weight and label sums."""
    distinct = None
    if keys.max(initial=0) > 8 * len(keys):
        distinct, keys = _dense_rank(keys)
    weights = np.bincount(keys, weight)
    nonempty = np.flatnonzero(weights > 0)
    result_keys = nonempty if distinct is None else distinct[nonempty]
    return result_keys, weights[nonempty], np.bincount(keys, label_sum)[nonempty]


def _dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the zero-based dense rank of each input value."""
    min_value = values.min()
    if values.dtype.kind == "i" and int(values.max()) - int(min_value) < len(values):
        offsets = values.astype(int) - min_value
        is_present = np.bincount(offsets) > 0
        return np.flatnonzero(is_present) + min_value, (np.cumsum(is_present) - 1).take(
            offsets
        )
    # Keys arrive as a few presorted sequences, which a stable sort only has to merge.
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), int)
    sorted_values = values.take(order)
    is_new = np.append(True, sorted_values[1:] != sorted_values[:-1])
    ranks[order] = np.cumsum(is_new) - 1
    return sorted_values[is_new], ranks


def _firsts(group_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(group_ids != np.concatenate([[-1], group_ids[:-1]]))


def _segment_lengths(segment_starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([segment_starts[1:], [end]]) - segment_starts


def _segment_cumsum(sums: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
    cumulative = sums.cumsum(axis=1)
    offsets = cumulative[:, segment_starts] - sums[:, segment_starts]
    cumulative -= offsets.repeat(_segment_lengths(segment_starts, sums.shape[1]), 1)
    return cumulative


def _segment_argmax(gains: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
    max_gains = np.maximum.reduceat(gains, segment_starts).repeat(
        _segment_lengths(segment_starts, len(gains))
    )
    max_indices = np.flatnonzero(gains == max_gains)
    return max_indices[np.searchsorted(max_indices, segment_starts)]
