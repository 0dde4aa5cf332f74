"""Exact substring deduplication using a partitioned sparse suffix array.

A *window* is any substring of the minimum match length. Its *anchor* (minimizer) is the short
substring within it that has the lowest hash, so equal windows have equal anchors at equal offsets.
An anchor's *context* is the span of text covered by the windows that selected it.

1. Count anchors across the corpus. An anchor that occurs only once cannot be part of a repeat.
2. Extract the contexts of the remaining anchors and deduplicate them.
3. Partition the contexts by anchor. Each task sorts the suffixes that start at the anchor, and the
   reversed prefixes that precede it. Two windows are equal if and only if the longest common prefix
   (LCP) arrays match on both sides, so hashes only partition the work and never decide a match.
4. To handle skew, first slice the contexts of any anchor that has too many distinct ones. Windows
   in a narrow slice share far more than the anchor, which gives a finer partition key, down to the
   window itself.

A run of words shorter than a window contains no window. When word-based matching is enabled, these
runs are keyed by SHA-256 digest, like contexts, and duplicates are removed along with the windows.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.llm.arrays import (
    HASH_MULTIPLIER,
    SPACE,
    run_start_mask,
    split_batches,
    get_text_buffers,
)
from roadgauge.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    attach,
    let,
    row_key_columns,
    workspace,
)
from roadgauge.llm.suffix_sort import deep_shallow_sort
from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize

# Minimum passage length in words or bytes. The byte threshold also covers scripts without spaces.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250

MAX_ANCHOR_BYTES = 64
# Hash windows in batches that fit in the CPU cache.
WINDOW_BATCH_SIZE = 1 << 15
SORT_BATCH_SIZE = 1 << 14
SLICES_PER_STEP = 8
# Spark substitutes this character for an incomplete UTF-8 sequence.
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


class _Anchors(NamedTuple):
    """Anchors in concatenated texts, each with its source text index and context bounds."""

    hashes: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_group_size: int = 2000,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    If ``min_words`` is set, also remove every repeated run of that many whole words, regardless of
    its byte length. Words are delimited by ASCII whitespace.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, but may overlap or
    occur within one document. All matches are found on the original input, so every occurrence is
    removed. Adds these columns:

    - ``removed_spans``: the maximal removed spans as sorted ``start`` and ``stop`` byte offsets;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as valid text, without characters split by a span boundary.

    Null text is treated as empty, and a text shorter than ``min_bytes`` can only match through
    ``min_words``. Duplicate rows match each other regardless of their IDs. ``max_group_size`` caps
    the contexts a task needs for one anchor and does not affect the result. A task loads each text
    in full, using a few times its size in memory.
    """
    docs = attach(docs, find_repeats(docs, min_bytes, max_group_size, min_words))
    return docs.withColumns(remove_spans("removed_spans"))


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_group_size: int = 2000,
    min_words: int | None = None,
) -> DataFrame:
    """Return ``removed_spans`` by ``ROW_KEY`` for texts with repeats; see :func:`remove_repeats`."""
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    with workspace(docs.sparkSession) as persist_result:
        contexts = _split_skewed_groups(
            _find_shared_contexts(docs, min_bytes), min_bytes, max_group_size
        )
        occurrences = contexts.select(*ROW_KEY, "digest", "starts")
        repeated_ranges = _find_repeated_ranges(contexts, min_bytes)
        if min_words:
            runs = _find_short_runs(docs, min_words, min_bytes)
            occurrences = occurrences.unionByName(runs.drop("length"))
            repeated_ranges = repeated_ranges.unionByName(_find_repeated_runs(runs))
        return persist_result(_merge_spans(occurrences, repeated_ranges))


def remove_spans(spans_col: str) -> dict[str, Column]:
    """Build the :func:`remove_repeats` output columns from ``text`` and a nullable spans column."""
    spans = F.coalesce(spans_col, F.array().cast(_SPANS_SCHEMA))
    segments = let(_text_as_binary(), lambda text: _retained_segments(text, spans))
    valid_segments = F.transform(
        segments,
        lambda segment: F.btrim(F.make_valid_utf8(segment), F.lit(REPLACEMENT_CHAR)),
    )
    return {
        "removed_spans": spans,
        "kept_bytes": F.array_join(segments, "").cast("binary"),
        "kept_text": F.array_join(
            F.when(F.size(spans) == 0, segments).otherwise(valid_segments), ""
        ),
    }


def _text_as_binary() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def _retained_segments(text: Column, spans: Column) -> Column:
    def segment_before(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["stop"], F.lit(0))
        stop = F.coalesce(F.get(spans, index)["start"], F.length(text))
        return F.substring(
            text, (start + 1).cast("int"), (stop - start).cast("int")
        ).cast("string")

    return F.transform(F.sequence(F.lit(0), F.size(spans)), segment_before)


def _find_shared_contexts(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the contexts of anchors that occur more than once, with their ``starts`` in each text.

    ``group`` is the anchor's hash and ``lead`` is its offset within the context.
    """
    docs = docs.select("doc_id", "text").filter(F.octet_length("text") >= min_bytes)
    anchors = materialize(
        docs.select(*row_key_columns(), _text_as_binary()).mapInArrow(
            partial(_count_anchors, min_bytes),
            f"{ROW_KEY_SCHEMA}, anchor long, times long",
        )
    )
    anchor_counts = anchors.groupBy("anchor").agg(F.sum("times").alias("times"))
    shared_anchors = materialize(anchor_counts.filter("times > 1").select("anchor"))
    doc_anchors = lookup_join(
        anchors, shared_anchors, ["anchor"], ROW_KEY, "inner"
    ).groupBy(*ROW_KEY)
    doc_anchors = materialize(doc_anchors.agg(F.collect_set("anchor").alias("wanted")))
    candidate_docs = attach(docs, doc_anchors, "inner")
    contexts = candidate_docs.select(
        *row_key_columns(), _text_as_binary(), "wanted"
    ).mapInArrow(
        partial(_extract_contexts, min_bytes),
        f"{ROW_KEY_SCHEMA}, group long, lead int, context binary, starts array<long>",
    )
    return _materialize_with_digest(contexts)


def _materialize_with_digest(contexts: DataFrame) -> DataFrame:
    return materialize(contexts.withColumn("digest", F.unhex(F.sha2("context", 256))))


def _split_skewed_groups(
    contexts: DataFrame, min_bytes: int, max_group_size: int
) -> DataFrame:
    """Slice contexts in skewed groups until all fit ``max_group_size``, preserving every window."""
    unskewed_dfs = []
    width = min_bytes - _anchor_width(min_bytes) + 1
    while width > 1:
        group_sizes = contexts.groupBy("group").agg(
            F.count_distinct("digest").alias("size")
        )
        skewed_groups = materialize(group_sizes.filter(F.col("size") > max_group_size))
        if skewed_groups.isEmpty():
            break
        flagged = lookup_join(contexts, skewed_groups, ["group"], ROW_KEY)
        unskewed_dfs.append(flagged.filter("size is null").drop("size"))
        width = math.ceil(width / SLICES_PER_STEP)
        contexts = _materialize_with_digest(
            _slice_contexts(flagged.filter("size is not null"), min_bytes, width)
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, contexts)


def _slice_contexts(contexts: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Slice contexts by grouping their windows' anchor offsets into buckets of size ``width``."""
    lead = F.col("lead")
    bucket = F.col("cell")
    skipped = F.col("skipped")
    last_lead = lead - (F.length("context") - min_bytes)
    buckets = F.sequence((last_lead / width).cast("int"), (lead / width).cast("int"))
    bucket_min = bucket * width
    bucket_max = (bucket + 1) * width - 1
    length = min_bytes + lead - skipped - F.greatest(last_lead, bucket_min)
    common_substring = F.substring(
        "context", lead - bucket_min + 1, F.lit(min_bytes - width + 1)
    )
    return (
        contexts.withColumn("cell", F.explode(buckets))
        .withColumn("skipped", F.greatest(lead - bucket_max, F.lit(0)))
        .select(
            *ROW_KEY,
            F.xxhash64("group", bucket, common_substring).alias("group"),
            (lead - skipped).alias("lead"),
            F.substring("context", skipped + 1, length).alias("context"),
            F.transform("starts", lambda start: start + skipped).alias("starts"),
        )
    )


def _find_repeated_ranges(contexts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the repeated byte range, ``first`` to ``stop``, of each distinct context with one."""
    distinct_contexts = contexts.groupBy("group", "digest", "lead", "context").agg(
        F.sum(F.size("starts")).alias("times")
    )
    partitioned = distinct_contexts.repartition("group").sortWithinPartitions("group")
    schema = "digest binary, first long, stop long"
    return materialize(
        partitioned.mapInArrow(partial(_match_groups, min_bytes), schema)
    )


def _find_short_runs(docs: DataFrame, min_words: int, min_bytes: int) -> DataFrame:
    """Return runs of ``min_words`` words shorter than a window, with their ``starts`` per text."""
    runs = docs.select(*row_key_columns(), _text_as_binary()).mapInArrow(
        partial(_extract_short_runs, min_words, min_bytes),
        f"{ROW_KEY_SCHEMA}, digest binary, length long, starts array<long>",
    )
    return materialize(runs)


def _find_repeated_runs(runs: DataFrame) -> DataFrame:
    """Return the full byte range of each word run that occurs more than once."""
    run_counts = runs.groupBy("digest", "length").agg(
        F.sum(F.size("starts")).alias("times")
    )
    repeated = run_counts.filter("times > 1")
    return materialize(repeated.selectExpr("digest", "0L as first", "length as stop"))


def _merge_spans(occurrences: DataFrame, repeated_ranges: DataFrame) -> DataFrame:
    spans = (
        lookup_join(occurrences, repeated_ranges, ["digest"], ROW_KEY, "inner")
        .withColumn("at", F.explode("starts"))
        .selectExpr(*ROW_KEY, "at + first as start", "at + stop as stop")
    )
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("gap").over(window_spec))
        .groupBy(*ROW_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("removed_spans"))
    )


def _anchor_width(min_bytes: int) -> int:
    """Return the largest power of two that fits in half a window, capped at ``MAX_ANCHOR_BYTES``."""
    return min(1 << (min_bytes.bit_length() - 2), MAX_ANCHOR_BYTES)


def _choose_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a (first window, anchor position, anchor hash) row each time the anchor changes."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hash_width = 8
    while hash_width < _anchor_width(min_bytes):
        hashes = (
            hashes[:-hash_width] * (HASH_MULTIPLIER + np.uint64(hash_width))
            + hashes[hash_width:]
        )
        hash_width *= 2

    # Pack the position into the low 32 bits so the minimum also gives its leftmost position.
    position_mask = np.uint64(0xFFFFFFFF)
    rolling_min = ((hashes * HASH_MULTIPLIER) & ~position_mask) | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_candidates = min_bytes - hash_width + 1
    num_compared = 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        num_compared += step
    first_windows = np.flatnonzero(run_start_mask(rolling_min))
    positions = (rolling_min[first_windows] & position_mask).astype(np.int64)
    return np.column_stack([first_windows, positions, hashes[positions].view(np.int64)])


def _find_anchors(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> _Anchors:
    """Find the anchors in concatenated texts. Each text must be at least one window long."""
    num_windows = len(data) - min_bytes + 1
    batch_bytes = WINDOW_BATCH_SIZE + min_bytes - 1
    anchor_rows = np.concatenate(
        [
            _choose_anchors(data[offset : offset + batch_bytes], min_bytes)
            + [offset, offset, 0]
            for offset in range(0, num_windows, WINDOW_BATCH_SIZE)
        ]
    )
    first_windows, positions, hashes = anchor_rows[run_start_mask(anchor_rows[:, 1])].T
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    starts = np.maximum(first_windows, offsets[doc_indices])
    stops = np.minimum(
        np.append(first_windows[1:], num_windows) - 1 + min_bytes,
        offsets[doc_indices + 1],
    )
    has_full_window = stops - starts >= min_bytes
    return _Anchors(
        *(
            column[has_full_window]
            for column in (hashes, doc_indices, positions, starts, stops)
        )
    )


def _count_anchors(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        anchors = _find_anchors(*get_text_buffers(batch["text"]), min_bytes)
        rows = (
            batch.select(ROW_KEY)
            .take(anchors.owners)
            .append_column("anchor", anchors.hashes)
        )
        groups = pa.table(rows).group_by(rows.column_names, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "times"}
        )
        yield from counts.to_batches()


def _extract_contexts(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = get_text_buffers(batch["text"])
        anchors = _find_anchors(data, offsets, min_bytes)
        is_shared = np.isin(anchors.hashes, batch["wanted"].flatten().to_numpy())
        text = data.tobytes()
        doc_offsets = offsets.tolist()
        occurrences = defaultdict(list)
        for group, doc_index, position, start, stop in np.column_stack(anchors)[
            is_shared
        ].tolist():
            occurrences[doc_index, group, position - start, text[start:stop]].append(
                start - doc_offsets[doc_index]
            )
        doc_indices, groups, leads, contexts = zip(*occurrences, strict=True)
        yield pa.record_batch(
            {
                **{name: batch[name].take(list(doc_indices)) for name in ROW_KEY},
                "group": pa.array(groups, pa.int64()),
                "lead": pa.array(leads, pa.int32()),
                "context": pa.array(contexts, pa.binary()),
                "starts": pa.array(occurrences.values(), pa.list_(pa.int64())),
            }
        )


def _extract_short_runs(
    min_words: int, min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = get_text_buffers(batch["text"])
        # Pad each text with spaces so words do not merge across document boundaries.
        data = np.insert(data, offsets, SPACE)
        doc_offsets = offsets + np.arange(1, len(offsets) + 1)
        is_whitespace = (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        stops = word_boundaries[2 * min_words - 1 :: 2]
        starts = word_boundaries[: 2 * len(stops) : 2]
        short_indices = np.flatnonzero(stops - starts < min_bytes)
        doc_indices = np.searchsorted(doc_offsets, starts[short_indices], "right") - 1
        runs = np.column_stack(
            [
                doc_indices,
                doc_offsets[doc_indices],
                starts[short_indices],
                stops[short_indices],
            ]
        )
        text = data.tobytes()
        occurrences = defaultdict(list)
        for doc_index, doc_offset, start, stop in runs[
            stops[short_indices] < doc_offsets[doc_indices + 1]
        ].tolist():
            digest = hashlib.sha256(text[start:stop]).digest()
            occurrences[doc_index, digest, stop - start].append(start - doc_offset)
        if occurrences:
            doc_indices, digests, lengths = zip(*occurrences, strict=True)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(list(doc_indices)) for name in ROW_KEY},
                    "digest": pa.array(digests, pa.binary()),
                    "length": pa.array(lengths, pa.int64()),
                    "starts": pa.array(occurrences.values(), pa.list_(pa.int64())),
                }
            )


def _match_groups(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match contexts in batches of complete groups. The input must be sorted by group."""
    pending_batches = []
    for batch in batches:
        pending_batches.append(batch)
        if sum(map(len, pending_batches)) >= SORT_BATCH_SIZE:
            rows = pa.concat_batches(pending_batches)
            groups = rows["group"].to_numpy()
            if last_group_start := int(np.searchsorted(groups, groups[-1])):
                yield _match_contexts(rows[:last_group_start], min_bytes)
                pending_batches = [rows[last_group_start:]]
    if pending_batches:
        yield _match_contexts(pa.concat_batches(pending_batches), min_bytes)


def _match_contexts(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find each context's repeated windows. They all contain its anchor, so they form one range."""
    leads = batch["lead"].to_numpy()
    lengths = np.diff(get_text_buffers(batch["context"])[1])
    contexts = list(zip(batch["context"].to_pylist(), leads.tolist(), strict=True))
    suffix_order, suffix_lcp = deep_shallow_sort(
        [text[lead:] for text, lead in contexts]
    )
    prefix_order, prefix_lcp = deep_shallow_sort(
        [text[:lead][::-1] for text, lead in contexts]
    )
    suffix_ranks = np.argsort(suffix_order)
    prefix_ranks = np.argsort(prefix_order)

    is_duplicate = batch["times"].to_numpy() > 1
    first = np.where(is_duplicate, 0, lengths)
    stop = np.where(is_duplicate, lengths, 0)
    last_leads = leads - (lengths - min_bytes)
    for lead in range(last_leads.min(), leads.max() + 1):
        candidates = np.flatnonzero((last_leads <= lead) & (lead <= leads))
        prefix_ids = np.cumsum(prefix_lcp < lead)[prefix_ranks[candidates]]
        suffix_ids = np.cumsum(suffix_lcp < min_bytes - lead)[suffix_ranks[candidates]]
        _, window_ids, counts = np.unique(
            prefix_ids << 32 | suffix_ids, return_inverse=True, return_counts=True
        )
        matched = candidates[counts[window_ids] > 1]
        first[matched] = np.minimum(first[matched], leads[matched] - lead)
        stop[matched] = np.maximum(stop[matched], leads[matched] - lead + min_bytes)
    repeated_ranges = pa.record_batch(
        {"digest": batch["digest"], "first": first, "stop": stop}
    )
    return repeated_ranges.filter(stop > 0)
