"""Detect exact and fuzzy matches of benchmark items in documents.

Any match within the allowed edit distance contains a nearly unchanged segment of the item (see
``pigeonhole``). Each such seed hit identifies an item-sized candidate span in the document, which is
then verified by exact edit distance.

In approximate mode, CGK random walks (see ``cgk``) generate the candidates instead, and may miss
some fuzzy matches. Items are grouped by length, and each group uses the largest window width for
which a match is guaranteed to contain a full document window at any offset. Walks are added until
lightly edited copies of the items themselves are found at the target recall.

Editing an item of only a few words turns it into a different phrase, so short items match exactly.

Executors index the benchmark in bounded-size blocks and memory-map all of them (see
``shared_files``), so the documents are scanned only once regardless of benchmark size.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.llm.arrays import normalize_texts, get_text_buffers, iter_text_slices
from roadgauge.llm.cgk import (
    CGKIndex,
    extract_windows,
    substring_edit_distance,
    find_window_starts,
)
from roadgauge.llm.frames import sanitized_text
from roadgauge.llm.pigeonhole import PigeonholeIndex, max_seed_width
from roadgauge.llm.shared_files import PACKED_SCHEMA, SharedObjects, pack, share

log = logging.getLogger(__name__)

# Shorter items must match exactly, on word boundaries.
MIN_FUZZY_MATCH_BYTES = 18
# Symbols, and characters of scripts written without spaces, are each treated as a separate token.
SINGLE_CHAR_TOKEN_PATTERN = (
    r"([\p{So}\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

WINDOW_WIDTHS = (8, 16, 32, 64, 128)
# An item must be long enough for one stride, the shift to the next word, and the window itself.
WIDTHS_PER_ITEM = 2.25
WINDOW_BATCH_BYTES = 1 << 19
RECALL_TRIALS = 1000
MAX_WALKS = 256

_LEAKS_SCHEMA = "array<struct<item_id: long, distance: int>>"
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))


@dataclass(frozen=True)
class LeakSearchSettings:
    """Leak detection parameters. Edits are counted in bytes, as a fraction of the item's length."""

    max_edit_share: float = 0.2
    # Used only in ``approximate`` mode: copies with this fraction of random edits are found at a rate
    # of at least ``recall``. Exact copies are always found; those with more edits are often missed.
    design_edit_share: float = 0.05
    recall: float = 0.95
    # Shorter items are treated as common phrases and skipped. The skipped count is logged.
    min_item_bytes: int = 0
    # Bytes of benchmark text indexed per task. The index is about 160 times this size.
    block_bytes: int = 1 << 20
    seed: int = 42
    approximate: bool = False

    def allowed_edits(self, item: bytes) -> int:
        """Return the maximum edit distance at which a span of text still matches the item."""
        return int(self.max_edit_share * len(item))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of each match's ``item_id`` and edit ``distance``.

    Texts are lowercased, and whitespace and ASCII punctuation are collapsed to single spaces. Items
    under 18 bytes after normalization must match exactly, on word boundaries. Null or empty
    documents and items never match. Duplicate benchmark rows count once, and item ids may be null.
    Documents are searched independently, so their ids and duplicates do not affect the result. A
    task loads each text in full and needs about 10 times its size in memory.
    """
    shared_index = _index_benchmark(benchmark, settings)

    @F.arrow_udf(_LEAKS_SCHEMA)
    def match_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = shared_index.open()
        for documents in batches:
            for row_slice in iter_text_slices(documents):
                normalized = normalize_texts(documents[row_slice])
                leaks = [[] for _ in range(len(normalized))]
                for block in blocks:
                    for doc_idx, item_id, distance in block.leaks_in(normalized):
                        leaks[doc_idx].append((item_id, distance))
                yield pa.array(leaks, _LEAKS_ARROW_TYPE)

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF a second time.
    leaks = match_items.asNondeterministic()(sanitized_text())
    docs = docs.withColumn("leaks", F.sort_array(F.array_distinct(leaks)))
    return docs.withColumn("contaminated", F.size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags as contaminated, preserving the input schema."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_leaks(wrapped, benchmark, settings)
        .filter("not contaminated")
        .select("row.*")
    )


def _index_benchmark(
    benchmark: DataFrame, settings: LeakSearchSettings
) -> SharedObjects:
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    length = F.octet_length("text")
    is_eligible = length >= settings.min_item_bytes
    total_bytes, n_skipped = items.agg(
        F.sum(F.when(is_eligible, length)), F.count_if(~is_eligible)
    ).first()
    if n_skipped:
        log.warning(
            "skipping %d benchmark items under %d bytes",
            n_skipped,
            settings.min_item_bytes,
        )
    n_blocks = ceil((total_bytes or 1) / settings.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    groups = items.filter(is_eligible).withColumn("block", block_id).groupBy("block")
    return share(
        groups.applyInArrow(
            lambda group: pack(_BenchmarkIndexBlock(group, settings)), PACKED_SCHEMA
        )
    )


class _BenchmarkIndexBlock:
    """Exact and fuzzy match indexes for one block of benchmark items."""

    def __init__(self, items: pa.Table, settings: LeakSearchSettings) -> None:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        normalized = normalize_texts(items["text"].combine_chunks())
        self.search = settings
        self.item_ids = items["item_id"].to_pylist()
        self.texts = [text.encode().rstrip(b" ") for text in normalized.to_pylist()]

        group_cls = _WindowWidthGroup if settings.approximate else _SeedWidthGroup
        by_width = defaultdict(list)
        self.phrases = ahocorasick.Automaton()
        for item_idx, (text, padded) in enumerate(
            zip(self.texts, _pad_words(normalized), strict=True)
        ):
            if len(text) >= MIN_FUZZY_MATCH_BYTES:
                by_width[group_cls.width_for(text, settings)].append(item_idx)
            elif padded.strip():
                self.phrases.add_word(padded, (*self.phrases.get(padded, ()), item_idx))
        self.phrases.make_automaton()
        self.classes = [
            group_cls(*entry, self.texts, settings) for entry in by_width.items()
        ]

    def leaks_in(self, normalized: pa.Array) -> Iterator[tuple[int, int | None, int]]:
        """Yield (document index, item id, edit distance) for each match in the normalized texts."""
        data, offsets = get_text_buffers(normalized)
        for group in self.classes:
            for (doc_idx, item_idx), starts in group.candidates(data, offsets).items():
                item = self.texts[item_idx]
                document = data[offsets[doc_idx] : offsets[doc_idx + 1]]
                max_edits = self.search.allowed_edits(item)
                distance = _min_edit_distance(item, document, sorted(starts), max_edits)
                if distance <= max_edits:
                    yield doc_idx, self.item_ids[item_idx], distance
        for doc_idx, padded in enumerate(
            _pad_words(normalized) if len(self.phrases) else []
        ):
            for item_indices in {indices for _, indices in self.phrases.iter(padded)}:
                yield from (
                    (doc_idx, self.item_ids[item_idx], 0) for item_idx in item_indices
                )


def _pad_words(normalized: pa.Array) -> list[str]:
    """Strip punctuation and return each text with exactly one space before and after each word."""
    spaced = pc.replace_substring_regex(normalized, r"\p{P}+", " ")
    spaced = pc.replace_substring_regex(spaced, SINGLE_CHAR_TOKEN_PATTERN, r" \1 ")
    return [f" {' '.join(text.split())} " for text in spaced.to_pylist()]


def _min_edit_distance(
    item: bytes, document: np.ndarray, starts: list[int], max_edits: int
) -> int:
    """Return the item's minimum edit distance to the spans around ``starts``, merging overlaps."""
    spans = []
    for start in starts:
        if not spans or start - max_edits > spans[-1][1]:
            spans.append([max(start - max_edits, 0), 0])
        spans[-1][1] = start + len(item) + max_edits
    return min(
        substring_edit_distance(item, document[low:high].tobytes())
        for low, high in spans
    )


class _SeedWidthGroup:
    """Pigeonhole index over items with the same seed width. Produces no false negatives."""

    @staticmethod
    def width_for(item: bytes, settings: LeakSearchSettings) -> int:
        return max_seed_width(len(item), settings.allowed_edits(item))

    def __init__(
        self,
        width: int,
        item_indices: list[int],
        texts: list[bytes],
        settings: LeakSearchSettings,
    ):
        items = [texts[item_idx] for item_idx in item_indices]
        self.numbers = np.array(item_indices)
        self.index = PigeonholeIndex(
            items, list(map(settings.allowed_edits, items)), width
        )

    def candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (document index, item index) pair to its candidate start offsets in the document."""
        candidate_starts = defaultdict(set)
        for starts, local_indices, seed_offsets in self.index.search(data):
            docs = np.searchsorted(offsets, starts, "right") - 1
            hits = np.column_stack(
                [
                    docs,
                    self.numbers[local_indices],
                    starts - offsets[docs] - seed_offsets,
                ]
            )
            for doc_idx, item_idx, match_start in hits.tolist():
                candidate_starts[doc_idx, item_idx].add(match_start)
        return candidate_starts


class _WindowWidthGroup:
    """CGK indexes over items with the same window width, with enough walks for the target recall."""

    @staticmethod
    def width_for(item: bytes, settings: LeakSearchSettings) -> int:
        return max(
            width for width in WINDOW_WIDTHS if WIDTHS_PER_ITEM * width <= len(item)
        )

    def __init__(
        self,
        width: int,
        item_indices: list[int],
        texts: list[bytes],
        settings: LeakSearchSettings,
    ):
        rng = np.random.default_rng([settings.seed, width])
        items = [texts[item_idx] for item_idx in item_indices]
        data, offsets = get_text_buffers(pa.array(items))
        starts, window_items = find_window_starts(data, offsets, width, 1)
        windows = extract_windows(data, starts, width)
        self.width, self.walks = width, []
        self.numbers = np.array(item_indices)[window_items]
        self.leads = starts - offsets[window_items]

        trial_items = rng.integers(len(items), size=RECALL_TRIALS)
        copies = [
            _simulate_edits(items[i], settings.design_edit_share, width, rng)
            for i in trial_items
        ]
        data, offsets = get_text_buffers(pa.array(copies))
        starts, trials = find_window_starts(data, offsets, width, width)
        queries = extract_windows(data, starts, width)
        found = np.zeros(RECALL_TRIALS, bool)
        # The measured recall must exceed the target by two standard errors.
        while found.mean() - 2 * found.std() / RECALL_TRIALS**0.5 < settings.recall:
            if len(self.walks) == MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks reach a recall of only {found.mean():.3f}"
                )
            self.walks.append(CGKIndex(windows, rng))
            query_rows, index_rows = self.walks[-1].collisions(queries)
            found[
                trials[query_rows][
                    window_items[index_rows] == trial_items[trials[query_rows]]
                ]
            ] = True

    def candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (document index, item index) pair to its candidate start offsets in the document."""
        starts, window_docs = find_window_starts(data, offsets, self.width, self.width)
        candidate_starts = defaultdict(set)
        batch_size = WINDOW_BATCH_BYTES // self.width
        for batch_start in range(0, len(starts), batch_size):
            windows = extract_windows(
                data, starts[batch_start : batch_start + batch_size], self.width
            )
            for walk in self.walks:
                query_rows, index_rows = walk.collisions(windows)
                docs = window_docs[batch_start + query_rows]
                match_starts = (
                    starts[batch_start + query_rows]
                    - offsets[docs]
                    - self.leads[index_rows]
                )
                hits = np.column_stack([docs, self.numbers[index_rows], match_starts])
                for doc_idx, item_idx, match_start in hits.tolist():
                    candidate_starts[doc_idx, item_idx].add(match_start)
        return candidate_starts


def _simulate_edits(
    text: bytes, edit_rate: float, width: int, rng: np.random.Generator
) -> bytes:
    """Return a randomly edited copy of the text, padded so that it starts at a random offset."""
    edited = bytearray(text)
    n_edits = round(edit_rate * len(text))
    for pos, source_pos, edit_type in rng.integers(
        [len(text), len(text), 3], size=(n_edits, 3)
    ).tolist():
        n_deleted, n_inserted = ((1, 1), (1, 0), (0, 1))[edit_type]
        edited[pos : pos + n_deleted] = text[source_pos : source_pos + n_inserted]
    return b"#" * int(rng.integers(width)) + b" " + bytes(edited) + b" " + b"#" * width
