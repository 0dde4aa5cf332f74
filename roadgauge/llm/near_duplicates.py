"""Near-duplicate detection using MinHash LSH, a sequential test and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated.
2. Documents that match on a signature band are candidates. Each LSH bucket selects its most
   connected member as leader, and buckets with the same leader merge into a *neighbourhood*. A
   document is therefore shuffled once per neighbourhood rather than once per band.
3. Each neighbourhood is split into tiles of bounded size that all include the leader. A task
   verifies a tile's candidate pairs, skips those already connected, and returns a spanning forest.
4. In multi-tile neighbourhoods, members not connected to the leader are compared with all others,
   tile by tile. Every candidate pair that could merge two groups is tested, but pairs are never
   materialized as rows.
5. With many such members (e.g. pages sharing a template), step 4 would be quadratic. They are first
   regrouped by exact prefix filtering (see ``prefixes``), and steps 3 and 4 run on the remainder.
6. The forests are merged into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgauge.llm.arrays import split_batches, get_text_buffers
from roadgauge.llm.frames import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    attach,
    row_key_columns,
    unique_column_name,
    sanitized_text,
    workspace,
)
from roadgauge.llm.minhash import ExactShingleSets, Shingles, MinHashScheme
from roadgauge.llm.prefixes import build_prefix_buckets
from roadgauge.llm.stars import find_connected_components
from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize

# Regrouping shuffles every shingle, which costs about as much as copying each text to this many tiles.
MAX_OPEN_BLOCKS = 4


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity criteria and tile size limits for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity of the shingle sets, compared as an exact decimal value.
    threshold: float = 0.8
    # False negative probability for a pair exactly at the threshold. It drops steeply above it.
    miss_probability: float = 1e-6
    tile_documents: int = 1000
    tile_bytes: int = 4 << 20
    seed: int = 42

    def sketching(self) -> MinHashScheme:
        """Validate the settings and build the corresponding MinHash scheme."""
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )
        return MinHashScheme(self.threshold, self.miss_probability, self.seed)

    def exact_threshold(self) -> Fraction:
        """Return the threshold as a fraction, without floating-point error."""
        return Fraction(self.threshold).limit_denominator()


def group_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (smallest id in the connected component) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle. Null texts and texts without words never match. Rows that share a
    ``doc_id`` are treated as one document with the matches of all its texts. A row with a null id
    cannot represent a group, so it is kept with a null ``component_id``. Each task loads whole
    texts and needs about 20 times their size in memory.
    """
    return attach(docs, _find_duplicate_groups(docs, likeness).drop("rows"))


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the documents kept by ``group_near_duplicates``, deduplicated on id and text."""
    count_col = unique_column_name(docs, "rows")
    kept_keys = (
        _find_duplicate_groups(docs, likeness)
        .filter("kept")
        .select(*ROW_KEY, F.col("rows").alias(count_col))
    )
    deduplicated = attach(docs, kept_keys.filter(F.col(count_col) == 1), "inner")
    duplicate_keys = kept_keys.filter(F.col(count_col) > 1)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionAll(
            attach(docs, duplicate_keys, "inner").dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(count_col)


def _find_duplicate_groups(
    docs: DataFrame, likeness: NearDuplicateSettings
) -> DataFrame:
    scheme = likeness.sketching()
    docs = docs.select("doc_id", "text")
    with workspace(docs.sparkSession) as persist_result:
        sketches = materialize(
            docs.select(*row_key_columns(), sanitized_text()).mapInArrow(
                partial(_compute_signatures, likeness.shingle_words, scheme),
                "doc long, text_hash long, bytes long, n_shingles long, digest binary, "
                "signature binary",
            )
        )
        eligible = sketches.filter(
            (F.col("n_shingles") > 0) & (F.col("doc") != NULL_ID_SENTINEL)
        )
        representative = F.min(F.struct(*ROW_KEY, "bytes", "signature")).alias("first")
        unique_sketches = materialize(
            eligible.groupBy("digest").agg(representative).select("digest", "first.*")
        )
        roots = unique_sketches.select("digest", F.col("doc").alias("root"))
        exact_edges = lookup_join(
            eligible.select("digest", "doc"), roots, ["digest"], ["doc"]
        )

        members = _build_neighbourhoods(_explode_bands(unique_sketches, scheme))
        edges = _find_links(docs, unique_sketches, members, likeness).unionByName(
            exact_edges.drop("digest")
        )
        components = find_connected_components(
            edges.filter("doc <> root").toDF("node", "root")
        )

        row_counts = sketches.groupBy(*ROW_KEY, "n_shingles").agg(
            F.count("*").alias("rows")
        )
        component_id = F.coalesce("root", "doc")
        return persist_result(
            lookup_join(
                row_counts, components.toDF("doc", "root"), ["doc"], ["text_hash"]
            ).select(
                *ROW_KEY,
                "rows",
                "n_shingles",
                F.nullif(component_id, F.lit(NULL_ID_SENTINEL)).alias("component_id"),
                (component_id == F.col("doc")).alias("kept"),
            )
        )


def _explode_bands(unique_sketches: DataFrame, sketching: MinHashScheme) -> DataFrame:
    """Return one row per document and LSH band, with the band's hash as ``bucket``."""
    band_bytes = 2 * sketching.band_values
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(sketching.bands)
    ]
    return unique_sketches.select(
        *ROW_KEY, "bytes", F.explode(F.array(buckets)).alias("bucket")
    )


def _build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return one row per document and distinct bucket ``leader``, ignoring singleton buckets."""
    bucket_sizes = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    candidates = materialize(
        lookup_join(entries, bucket_sizes, ["bucket"], ROW_KEY, "inner")
        .groupBy(*ROW_KEY, "bytes")
        .agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets"))
    )
    entries = candidates.withColumn("bucket", F.explode("buckets")).drop("buckets")
    # Combine total bucket size and a tie-breaker in one number so max_by stays a hash aggregate.
    leader_score = F.col("company") + F.abs(F.xxhash64("doc") / 2.0**64)
    leaders = materialize(
        entries.groupBy("bucket").agg(F.max_by("doc", leader_score).alias("leader"))
    )
    with_leaders = lookup_join(entries, leaders, ["bucket"], ROW_KEY, "inner")
    return materialize(with_leaders.select("leader", *ROW_KEY, "bytes").distinct())


def _find_links(
    docs: DataFrame,
    unique_sketches: DataFrame,
    members: DataFrame,
    likeness: NearDuplicateSettings,
) -> DataFrame:
    """Return (``doc``, ``root``) edges with the same connectivity as all matching candidate pairs."""
    member_keys = members.select(*ROW_KEY).distinct()
    signatures = materialize(
        member_keys.join(unique_sketches.select(*ROW_KEY, "signature"), list(ROW_KEY))
    )
    contents = attach(docs, signatures, "inner").select(
        *row_key_columns(), "signature", sanitized_text()
    )
    forests = _forests(
        members, materialize(contents.distinct()), likeness, regroup=True
    )
    return reduce(DataFrame.union, forests).select("doc", "root")


def _forests(
    members: DataFrame,
    contents: DataFrame,
    likeness: NearDuplicateSettings,
    regroup: bool,
) -> Iterator[DataFrame]:
    """Yield spanning forests that together connect all matching pairs within each neighbourhood."""
    linker = _TileLinker(likeness)

    def link_tiles(assignments: DataFrame) -> DataFrame:
        tiles = lookup_join(assignments, contents, ROW_KEY, ["row", "column"], "inner")
        return materialize(
            tiles.groupBy("leader", "row", "column").applyInArrow(
                lambda tile: linker.link(tile),
                "leader long, doc long, text_hash long, bytes long, root long, led boolean",
            )
        )

    tile_counts = members.groupBy("leader").agg(
        _tile_count(F.lit(True), likeness).alias("tiles")
    )
    multi_tile = materialize(tile_counts.filter("tiles > 1"))
    first_pass = link_tiles(
        _assign_leader_tiles(lookup_join(members, multi_tile, ["leader"], ROW_KEY))
    )
    yield first_pass
    if multi_tile.isEmpty():
        return

    member_status = (
        lookup_join(first_pass, multi_tile, ["leader"], ROW_KEY, "inner")
        .drop("root", "tiles")
        .distinct()
    )
    block_counts = member_status.groupBy("leader").agg(
        _tile_count(~F.col("led"), likeness).alias("open_blocks"),
        _tile_count(F.col("led"), likeness).alias("led_blocks"),
    )
    block_counts = materialize(block_counts.filter("open_blocks > 0"))
    unresolved = lookup_join(member_status, block_counts, ["leader"], ROW_KEY, "inner")
    is_oversized = F.col("open_blocks") > MAX_OPEN_BLOCKS
    if regroup and not block_counts.filter(is_oversized).isEmpty():
        oversized = unresolved.filter(is_oversized).groupBy(*ROW_KEY, "bytes")
        oversized = oversized.agg(
            F.expr("coalesce(min(if(led, leader, null)), doc) as party")
        )
        texts = oversized.join(contents.drop("signature"), list(ROW_KEY))
        entries = build_prefix_buckets(
            texts, likeness.shingle_words, likeness.exact_threshold()
        )
        yield from _forests(
            _build_neighbourhoods(entries), contents, likeness, regroup=False
        )
        unresolved = unresolved.filter(~is_oversized)
    yield link_tiles(materialize(_assign_block_pair_tiles(unresolved)))


def _tile_count(condition: Column, likeness: NearDuplicateSettings) -> Column:
    by_count = F.count_if(condition) / likeness.tile_documents
    return F.ceil(
        F.greatest(
            by_count, F.sum(F.when(condition, F.col("bytes"))) / likeness.tile_bytes
        )
    )


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one tile of its neighbourhood and replicate the leader to all tiles."""
    num_tiles = F.coalesce("tiles", F.lit(1))
    is_leader = F.col("doc") == F.col("leader")
    hashed_block = F.array(F.pmod(F.xxhash64(*ROW_KEY), num_tiles))
    block = F.explode(
        F.when(is_leader, F.sequence(F.lit(0), num_tiles - 1)).otherwise(hashed_block)
    )
    diagonal_cols = {
        "row": F.col("block"),
        "column": F.col("block"),
        "led": F.lit(False),
    }
    return members.withColumn("block", block).withColumns(diagonal_cols).drop("tiles")


def _assign_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign members to block-pair tiles so that each open block is compared with every block.

    Open blocks hold the members that are not yet connected to the leader.
    """
    open_blocks = F.col("open_blocks")
    leader_blocks = F.col("led_blocks")
    linked_to_leader = F.col("led")
    key_hash = F.xxhash64(*ROW_KEY)
    block = F.when(
        linked_to_leader, open_blocks + F.pmod(key_hash, leader_blocks)
    ).otherwise(F.pmod(key_hash, open_blocks))
    num_pairs = F.when(linked_to_leader, open_blocks).otherwise(
        open_blocks + leader_blocks
    )
    return (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_pairs - 1)))
        .withColumns(
            {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
        )
        .drop("open_blocks", "led_blocks", "other")
    )


def _compute_signatures(
    shingle_words: int, sketching: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = Shingles(batch["text"], shingle_words).hashed_sets()
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ROW_KEY},
                "bytes": np.diff(get_text_buffers(batch["text"])[1]),
                "n_shingles": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "signature": [
                    sketching.signature(hashes).tobytes() for hashes in shingle_sets
                ],
            }
        )


class _TileLinker:
    """Finds connected components of near-duplicate documents within a tile."""

    def __init__(self, likeness: NearDuplicateSettings) -> None:
        self.shingle_words = likeness.shingle_words
        self.sketching = likeness.sketching()
        self.share, self.whole = likeness.exact_threshold().as_integer_ratio()

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the tile's members with ``root`` and ``led`` columns.

        ``root`` is the smallest id in the member's component within this tile, and ``led`` is
        whether that component contains the leader.
        """
        tile = tile.sort_by(
            [("block", "ascending"), ("doc", "ascending")]
        ).combine_chunks()
        doc_ids = tile["doc"].to_numpy()
        labels = self._groups(tile.to_batches()[0])
        roots = np.full(len(doc_ids), doc_ids.max())
        np.minimum.at(roots, labels, doc_ids)
        linked_to_leader = np.isin(labels, labels[doc_ids == tile["leader"][0].as_py()])
        members = tile.select(["leader", *ROW_KEY, "bytes"])
        return members.append_column("root", [roots[labels]]).append_column(
            "led", [linked_to_leader]
        )

    def _groups(self, tile: pa.RecordBatch) -> np.ndarray:
        signatures = (
            get_text_buffers(tile["signature"])[0].view("<u2").reshape(len(tile), -1)
        )
        bands = self.sketching.band_keys(signatures)
        blocks = tile["block"].to_numpy()
        linked_to_leader = np.asarray(tile["led"])
        # In a two-block tile, only cross-block pairs need to be compared.
        second_block_start = int(np.searchsorted(blocks, blocks[-1]))
        labels = np.where(
            linked_to_leader, linked_to_leader.argmax(), np.arange(len(tile))
        )
        shingle_sets = None
        for row in range(second_block_start or len(tile) - 1):
            start = max(row + 1, second_block_start)
            candidates = start + np.flatnonzero(labels[start:] != labels[row])
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            candidates = self.sketching.survivors(signatures, row, candidates)
            if not len(candidates):
                continue
            shingle_sets = shingle_sets or ExactShingleSets(
                Shingles(tile["text"], self.shingle_words).exact_sets()
            )
            intersection_sizes, union_sizes = shingle_sets.overlaps(row, candidates)
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[
                labels[
                    candidates[
                        intersection_sizes * self.whole >= union_sizes * self.share
                    ]
                ]
            ] = True
            labels[merge_mask[labels]] = labels[row]
        return labels
