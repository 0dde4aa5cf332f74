"""Exchange clustering for the class bigram model (Kneser and Ney 1993; Uszkoreit and Brants 2008).

The items being clustered are integer IDs called *units*. In each step, the executors evaluate a
subset of the units independently and propose the class that maximizes each one's likelihood gain.
The moves are accepted unless they jointly lower the likelihood; if they do, the next step uses a
smaller subset.

``exchange_classes`` runs these steps on a bounded number of units. ``propose_moves`` applies the
same criterion to any number of words, using the classes of their adjacent tokens.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.llm.arrays import run_start_mask, get_text_buffers
from roadgauge.sources.scratch import materialize

# The unit that marks the boundary between two texts. It is the only member of class 0.
BOUNDARY_CLASS = 0
CELL_DTYPE = np.dtype("<u2")
UNIT_BATCH_SIZE = 256
# Smaller gains may be floating-point rounding error.
_MIN_GAIN = 1e-6


class _ContextProfiles(NamedTuple):
    """Successor class, predecessor class and self-loop counts for a batch of units."""

    units: np.ndarray
    after: np.ndarray
    before: np.ndarray
    loops: np.ndarray


def exchange_classes(
    bigrams: DataFrame, num_units: int, num_classes: int, num_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram counts.

    ``bigrams`` has the columns ``left``, ``right`` and ``count``. Non-boundary units get classes
    1 to ``num_classes``, initialized round-robin.
    """
    adjacency_df = _build_adjacency_lists(bigrams)
    assigned = np.arange(-1, num_units - 1) % num_classes + 1
    assigned[BOUNDARY_CLASS] = 0
    counts = _count_class_bigrams(adjacency_df, assigned, num_classes + 1)
    num_subsets = 2
    for step in range(num_steps):
        subset_df = adjacency_df.filter(
            f"unit <> {BOUNDARY_CLASS} and unit % {num_subsets} = {step % num_subsets}"
        )
        choose_classes = partial(_choose_unit_classes, assigned, counts)
        moves = _map_unit_profiles(
            subset_df,
            assigned,
            num_classes + 1,
            choose_classes,
            "unit long, class long",
        ).toArrow()
        proposed = assigned.copy()
        proposed[moves["unit"].to_numpy()] = moves["class"].to_numpy()
        proposed_counts = _count_class_bigrams(adjacency_df, proposed, num_classes + 1)
        if likelihood(proposed_counts) >= likelihood(counts):
            assigned, counts = proposed, proposed_counts
        else:
            num_subsets = 2 * num_subsets + 1
    return assigned, counts


def encode_context_cells(
    before: np.ndarray, after: np.ndarray, num_classes: int
) -> np.ndarray:
    """Encode the classes before and after tokens as cell indices.

    The class ID ``num_classes`` denotes the word itself.
    """
    return np.concatenate([before, num_classes + 1 + after])


def propose_moves(contexts: DataFrame, counts: np.ndarray, min_count: int) -> DataFrame:
    """Return each ``word`` that fits another class better, with the target class in ``move``.

    Only words with at least ``min_count`` tokens are considered. ``contexts`` may have any number
    of rows per ``word``, each with its ``class`` and the :func:`encode_context_cells` output for
    some of its tokens, packed in ``cells``. The rows are aggregated one batch at a time.
    """
    num_cells = 2 * (len(counts) + 1)

    def select_moves(words: pa.RecordBatch, sums: np.ndarray) -> pa.RecordBatch:
        before, after = np.hsplit(sums, 2)
        current = words["class"].to_numpy()
        eligible_rows = np.flatnonzero(after.sum(axis=1) >= min_count)
        moves = current.copy()
        for chunk in np.array_split(
            eligible_rows, len(eligible_rows) // UNIT_BATCH_SIZE + 1
        ):
            profile = after[chunk, :-1], before[chunk, :-1], after[chunk, -1]
            moves[chunk] = find_best_classes(counts, current[chunk], *profile)
        return pa.record_batch({"word": words["word"], "move": moves}).filter(
            moves != current
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_sums = [], 0
        for batch in batches:
            words = pa.concat_batches([*pending, batch.select(["word", "class"])])
            group_ids = words["word"].dictionary_encode().indices.to_numpy()
            cells, offsets = get_text_buffers(batch["cells"])
            rows = group_ids[len(pending) :].repeat(
                np.diff(offsets) // CELL_DTYPE.itemsize
            )
            sums = np.bincount(
                rows * num_cells + cells.view(CELL_DTYPE),
                minlength=(group_ids[-1] + 1) * num_cells,
            )
            words = words.filter(run_start_mask(group_ids))
            sums = sums.reshape(-1, num_cells)
            sums[0] += pending_sums
            pending, pending_sums = [words[-1:]], sums[-1]
            yield select_moves(words[:-1], sums[:-1])
        for words in pending:
            yield select_moves(words, pending_sums[None])

    sorted_df = contexts.repartition("word").sortWithinPartitions("word")
    return sorted_df.mapInArrow(process_partition, "word string, move long")


def find_best_classes(
    counts: np.ndarray,
    current: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the class with the highest likelihood gain for each word, evaluated independently.

    A word keeps its ``current`` class if no move helps. Each word has one row of class counts in
    ``after`` and ``before``; ``self_loops`` counts how often it follows itself.
    """
    word_idx = np.arange(len(current))
    totals = counts.sum(axis=1)
    diagonal = counts.diagonal()
    token_counts = after.sum(axis=1) + self_loops
    current_after = after[word_idx, current]
    current_before = before[word_idx, current]
    is_other_class = np.arange(len(counts)) != current[:, None]
    after = after * is_other_class
    before = before * is_other_class

    gains = _row_x_log_x_delta(counts, after) + _row_x_log_x_delta(counts.T, before)
    # The target class's diagonal cell receives both the row and the column update.
    gains += _x_log_x_delta(diagonal, after + before + self_loops[:, None])
    gains -= _x_log_x_delta(diagonal, after) + _x_log_x_delta(diagonal, before)
    # For cells shared by the target and current classes, subtract the word's bigrams first.
    gains += _x_log_x_delta(counts.T[current] - before, current_after[:, None])
    gains += _x_log_x_delta(counts[current] - after, current_before[:, None])
    gains -= 2 * _x_log_x_delta(totals, token_counts[:, None])

    removal_delta = (
        _x_log_x_delta(counts[current], -after)
        + _x_log_x_delta(counts.T[current], -before)
    ).sum(axis=1)
    removal_delta += _x_log_x_delta(
        diagonal[current], -current_after - current_before - self_loops
    )
    gains += (removal_delta - 2 * _x_log_x_delta(totals[current], -token_counts))[
        :, None
    ]
    gains[:, 0] = gains[word_idx, current] = 0
    return np.where(gains.max(axis=1) > _MIN_GAIN, gains.argmax(axis=1), current)


def likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return float(_x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum())


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in x log x from adding ``increments`` to ``counts``, skipping zeros."""
    counts, increments = np.broadcast_arrays(counts, increments)
    changed = increments != 0
    delta = np.zeros(increments.shape)
    old_counts = counts[changed]
    increments = increments[changed]
    # This form avoids precision loss when a small increment is added to a very large count.
    ratio = np.where(old_counts + increments > 0, increments, 0) / np.maximum(
        old_counts, 1
    )
    delta[changed] = increments * np.log(
        np.maximum(old_counts + increments, 1)
    ) + old_counts * np.log1p(ratio)
    return delta


def _row_x_log_x_delta(counts: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Return the total change in x log x from adding each profile to each row of ``counts``.

    Duplicate (value, column) entries are evaluated only once.
    """
    rows, columns = np.nonzero(profiles)
    entries = profiles[rows, columns].astype(np.int64) * len(counts) + columns
    entries, inverse = np.unique(entries, return_inverse=True)
    increments, columns = np.divmod(entries, len(counts))
    indicator = np.zeros((len(profiles), len(entries)))
    indicator[rows, inverse] = 1
    return indicator @ _x_log_x_delta(counts.T[columns], increments[:, None])


def _build_adjacency_lists(bigrams: DataFrame) -> DataFrame:
    """Return one row per unit with its left and right neighbours (at most two entries per unit)."""
    edges = F.array(
        F.expr("named_struct('unit', left, 'other', right, 'follows', true)"),
        F.expr("named_struct('unit', right, 'other', left, 'follows', false)"),
    )
    neighbours = F.collect_list(F.struct("other", "follows", "count")).alias(
        "neighbours"
    )
    return materialize(
        bigrams.select(F.inline(edges), "count").groupBy("unit").agg(neighbours)
    )


def _map_unit_profiles(
    adjacency_df: DataFrame,
    assigned: np.ndarray,
    num_classes: int,
    func: Callable[[_ContextProfiles], dict],
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch["unit"].to_numpy().astype(np.int64)
            rows = pc.list_parent_indices(batch["neighbours"]).to_numpy()
            neighbour_ids, follows, counts = map(
                np.asarray, batch["neighbours"].flatten().flatten()
            )
            columns = np.where(
                neighbour_ids == units[rows], num_classes, assigned[neighbour_ids]
            )
            cells = (2 * rows + follows) * (num_classes + 1) + columns
            sums = np.bincount(
                cells, counts, len(units) * 2 * (num_classes + 1)
            ).reshape(-1, 2, num_classes + 1)
            profiles = _ContextProfiles(
                units,
                sums[:, 1, :num_classes],
                sums[:, 0, :num_classes],
                sums[:, 1, num_classes],
            )
            yield pa.record_batch(func(profiles))

    return adjacency_df.mapInArrow(process_partition, schema)


def _count_class_bigrams(
    adjacency_df: DataFrame, assigned: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_batch(profiles: _ContextProfiles) -> dict:
        counts = np.zeros((num_classes, num_classes))
        unit_classes = assigned[profiles.units]
        np.add.at(counts, unit_classes, profiles.after)
        np.add.at(counts, (unit_classes, unit_classes), profiles.loops)
        return {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = _map_unit_profiles(
        adjacency_df, assigned, num_classes, count_batch, "cell long, count double"
    ).toArrow()
    counts = np.bincount(
        partial_counts["cell"].to_numpy(),
        partial_counts["count"].to_numpy(),
        num_classes * num_classes,
    )
    return counts.reshape(num_classes, num_classes).astype(float)


def _choose_unit_classes(
    assigned: np.ndarray, counts: np.ndarray, profiles: _ContextProfiles
) -> dict:
    units, *profile_arrays = profiles
    classes = assigned[units]
    for chunk in np.array_split(
        np.arange(len(units)), len(units) // UNIT_BATCH_SIZE + 1
    ):
        classes[chunk] = find_best_classes(
            counts, classes[chunk], *(array[chunk] for array in profile_arrays)
        )
    return {"unit": units, "class": classes}
