"""Cluster documents whose SimHash fingerprints differ in only a few bits (Charikar, 2002).

1. Compute a 64-bit fingerprint for each text, and deduplicate the fingerprints.
2. Plan the search (``hamming``) from two fixed-size aggregates: bit correlations and segment
   histograms. A small sample estimates the corpus density, which sets the bit partition width.
3. Index every fingerprint in one bucket per bit partition, and probe the buckets within its own
   thresholds. Skewed buckets are split into tiles of bounded size.
4. Verify the distance from each probe to the indexed entries in its tile. Each task returns a
   spanning forest instead of all matching pairs.
5. Merge the forests into connected components.

The search is exact: estimates affect only which buckets are probed, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgauge.llm import hamming
from roadgauge.llm.arrays import (
    SPACE,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from roadgauge.llm.frames import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    attach,
    row_key_columns,
    sum_counts,
    sanitized_text,
    workspace,
)
from roadgauge.llm.hamming import BITS, BitPartitioning, ProbePlanner
from roadgauge.llm.stars import find_connected_components
from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize

SHINGLE_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 20
# Fingerprints sampled to choose the number of bit partitions. The choice does not affect recall.
PLANNING_SAMPLE_SIZE = 1024


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for fingerprinting, the match threshold and search partitioning."""

    shingle_words: int = 5
    max_distance: int = 3
    seed: int = 42
    # Neither of these changes the result. By default the partition count is tuned to the corpus.
    partitions: int | None = None
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.tile_rows < 1:
            raise ValueError("a shingle needs a word, and a tile a row")
        if not 0 <= self.max_distance < BITS or self.partitions not in (
            None,
            *range(1, BITS + 1),
        ):
            raise ValueError(f"the distance and the partitions must fit in {BITS} bits")


def group_by_simhash(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` (the smallest id in the component) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. A bit is set if more than half of the shingle hashes have it set, so a
    tie gives 0. Null texts and texts with no words have fingerprint 0 and are matched as usual.

    Each row is clustered by its own text, even if other rows share its id, and duplicate rows get
    identical results. A row with a null id can connect other rows, but never supplies the component
    id and is kept only if all ids in its component are null; ``component_id`` is then null. A task
    loads each text in full, and needs about fifteen times its size in memory.
    """
    with workspace(docs.sparkSession) as persist_output:
        fingerprinted_df = materialize(
            docs.select(*row_key_columns(), fingerprint(settings).alias("fingerprint"))
        )
        min_doc_id = F.min(F.nullif("doc", F.lit(NULL_ID_SENTINEL))).alias("first")
        distinct_df = materialize(
            fingerprinted_df.groupBy("fingerprint").agg(min_doc_id)
        )

        components_df = find_connected_components(
            find_hamming_links(distinct_df, settings)
        )
        components_df = components_df.select(F.col("node").alias("fingerprint"), "root")
        clustered_df = distinct_df.join(components_df, "fingerprint", "left")
        clustered_df = materialize(
            clustered_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        component_ids_df = materialize(
            clustered_df.groupBy("root").agg(F.min("first").alias("component_id"))
        )
        assignments_df = lookup_join(
            clustered_df, component_ids_df, ["root"], ["fingerprint"]
        )
        assignments_df = materialize(
            assignments_df.select("fingerprint", "component_id")
        )

        is_kept = F.col("doc") == F.coalesce("component_id", F.lit(NULL_ID_SENTINEL))
        results_df = lookup_join(
            fingerprinted_df.distinct(), assignments_df, ["fingerprint"], ROW_KEY
        )
        results_df = persist_output(results_df.withColumn("kept", is_kept))
    return attach(docs, results_df)


def fingerprint(settings: SimHashSettings = SimHashSettings()) -> Column:
    """Return the 64-bit SimHash of the ``text`` column as a long."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _simhash(text.as_py(), settings) for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash_udf(sanitized_text())


def find_hamming_links(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` with the same connectivity as all matches.

    The input must have a non-null ``fingerprint`` column, and is scanned several times.
    """
    fingerprints = fingerprints.select("fingerprint")
    entries = materialize(
        fingerprints.mapInArrow(
            partial(
                _emit_index_and_probe_entries, _plan_search(fingerprints, settings)
            ),
            "bucket long, fingerprint long, filed boolean, probing boolean",
        )
    )
    tiled_df = _assign_tiles(entries, settings.tile_rows).repartition("tile")
    return tiled_df.sortWithinPartitions("tile", "fingerprint").mapInArrow(
        partial(_link_tiles, settings.max_distance), "node long, root long"
    )


def _simhash(text: bytes, settings: SimHashSettings) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    boundaries = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == SPACE
    )
    shingle_size = min(settings.shingle_words, len(boundaries) - 1)
    starts = boundaries[:-shingle_size]
    stops = boundaries[shingle_size:] - 1
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(starts), SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + SHINGLE_BATCH_SIZE)
        spans = zip(starts[chunk].tolist(), stops[chunk].tolist(), strict=True)
        hashes = [
            xxhash.xxh64_intdigest(normalized[start:stop], settings.seed)
            for start, stop in spans
        ]
        bits = hamming.to_bit_matrix(np.array(hashes, np.uint64).view(np.int64))
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(starts), bitorder="little").view("<i8")[0]


def _plan_search(fingerprints: DataFrame, settings: SimHashSettings) -> ProbePlanner:
    def count_bit_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = hamming.to_bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
        return (bits.T @ bits).astype(np.int64)

    row_count = fingerprints.count()
    cooccurrences = sum_counts(fingerprints, count_bit_cooccurrences, (BITS, BITS))
    if settings.partitions:
        partitions = hamming.group_correlated_bits(
            cooccurrences, row_count, settings.partitions
        )
    else:
        sample_df = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(
            PLANNING_SAMPLE_SIZE
        )
        sample = sample_df.toArrow()["fingerprint"].to_numpy()
        partitions = hamming.choose_bit_partitions(
            cooccurrences, sample, row_count, settings.max_distance
        )
    partitioning = BitPartitioning(partitions)
    histograms = sum_counts(
        fingerprints,
        lambda batch: partitioning.histograms(batch["fingerprint"].to_numpy()),
        partitioning.histogram_shape,
    )
    return ProbePlanner(partitioning, histograms, settings.max_distance)


def _emit_index_and_probe_entries(
    planner: ProbePlanner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(
            pa.record_batch, planner.entries(batch["fingerprint"].to_numpy())
        )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Add a ``tile`` key, splitting skewed buckets into one tile per index and probe block pair."""
    roles = ("filed", "probing")
    block_counts = [
        F.greatest(F.ceil(F.count_if(role) / tile_rows), F.lit(1)).alias(
            f"{role}_blocks"
        )
        for role in roles
    ]
    bucket_sizes_df = entries.groupBy("bucket").agg(*block_counts)
    skewed_buckets_df = materialize(
        bucket_sizes_df.filter("filed_blocks > 1 or probing_blocks > 1")
    )
    entries = lookup_join(entries, skewed_buckets_df, ["bucket"], ["fingerprint"])

    def replicate_to_tiles(role: str, other_role: str) -> Column:
        own_block = F.pmod(F.xxhash64("fingerprint"), F.col(f"{role}_blocks"))

        def build_tile_entry(other_block: Column) -> Column:
            block_by_role = {role: own_block, other_role: other_block}
            tile = F.xxhash64("bucket", *[block_by_role[name] for name in roles]).alias(
                "tile"
            )
            return F.struct(tile, *[F.lit(name == role).alias(name) for name in roles])

        other_blocks = F.sequence(F.lit(0), F.col(f"{other_role}_blocks") - 1)
        return F.when(
            F.col(role), F.transform(other_blocks, build_tile_entry)
        ).otherwise(F.array())

    single_tile = F.array(F.struct(F.xxhash64("bucket").alias("tile"), *roles))
    split_tiles = F.concat(
        replicate_to_tiles(*roles), replicate_to_tiles(*reversed(roles))
    )
    return entries.select(
        "fingerprint",
        F.inline(F.when(F.isnull("filed_blocks"), single_tile).otherwise(split_tiles)),
    )


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted entries, buffering each batch's last tile until it is complete."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        buffered = [batch[last_tile_start:]]
        if last_tile_start:
            yield _build_spanning_forest(batch[:last_tile_start], max_distance)
    for batch in buffered:
        yield _build_spanning_forest(batch, max_distance)


def _build_spanning_forest(
    entries: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Compare each probe with the smaller fingerprints indexed in its tile, and union matches."""
    fingerprints, nodes = np.unique(
        entries["fingerprint"].to_numpy(), return_inverse=True
    )
    is_indexed = np.asarray(entries["filed"])
    probes = np.flatnonzero(np.asarray(entries["probing"]))
    indexed_nodes = nodes[is_indexed]
    indexed_offsets = lengths_to_offsets(is_indexed)[:-1]
    tile_starts = np.maximum.accumulate(
        indexed_offsets * run_start_mask(entries["tile"].to_numpy())
    )
    pair_counts = indexed_offsets - tile_starts

    roots = np.arange(len(fingerprints))
    is_chunk_start = run_start_mask(pair_counts[probes].cumsum() // PAIR_BATCH_SIZE)
    for chunk in np.split(probes, np.flatnonzero(is_chunk_start)[1:]):
        left = nodes[chunk].repeat(pair_counts[chunk])
        right = indexed_nodes[concat_ranges(tile_starts[chunk], pair_counts[chunk])]
        is_match = (
            hamming.hamming_distances(fingerprints[left], fingerprints[right])
            <= max_distance
        )
        roots = _merge_components(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"node": fingerprints[has_parent], "root": fingerprints[roots[has_parent]]}
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given edges into ``roots`` and return the smallest node reachable from each."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
