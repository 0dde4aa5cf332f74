"""Order-preserving packing of documents into training sequences, using dynamic programming.

Token ids are concatenated into one stream ordered by ``doc_id``. The cost of splitting the stream
into sequences is the total padding plus a penalty for each split inside a document. The best
predecessor of a split is a sliding-window minimum, which a monotonic queue provides in amortized
constant time, so the optimal splits are found in a single pass.

Blocks of consecutive ids are planned in parallel. Block boundaries are selected by hashing the ids,
so the result does not depend on the cluster or on how the ids are distributed.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.llm.arrays import lengths_to_offsets, concat_ranges, split_batches
from roadgauge.llm.frames import NULL_ID_SENTINEL, sanitized_text
from roadgauge.llm.tokens import WordEncoder, read_tokenizer, decode_vocabulary

# Caps the list of block boundaries sent to every task. A larger corpus gets longer blocks.
MAX_BLOCKS = 1 << 20
# Each block is planned in chunks of about this many tokens to bound task memory.
PLAN_BATCH_SIZE = 1 << 22
ENCODE_BATCH_BYTES = 32 << 20
SENTENCE_TERMINATORS = (".", "!", "?", '."', '!"', '?"', "。")

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings. Penalties are measured in padding tokens."""

    sequence_tokens: int = 1024
    separator_id: int = 0
    # Penalties for splitting a document between sentences and within a sentence, respectively.
    document_penalty: int = 8
    sentence_penalty: int = 64
    # Only sentences with more tokens than this may be split, at every ``cut_every``-th token.
    long_sentence: int = 128
    cut_every: int = 16
    documents_per_block: int = 1024


def pack_documents(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize the documents, append the separator to each, and pack them into sequences.

    Returns one row per document piece: ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, the target ``sequence_id`` and ``offset``, and its
    ``token_ids`` as little-endian unsigned 32-bit integers. Sequence ids increase with ``doc_id``
    and have gaps between blocks. Other input columns are dropped.

    A null or empty text produces only the separator. Duplicate rows are each packed. Null ids sort
    first, and rows with the same id are ordered by their tokens. Each text is tokenized whole,
    which needs about 100 times its size in memory.
    """
    definition = read_tokenizer(tokenizer_path)
    vocabulary = decode_vocabulary(definition)
    # Use the narrowest dtype that fits the token ids to reduce shuffle size.
    id_type = np.min_scalar_type(max(len(vocabulary) - 1, settings.separator_id))
    tokenize = partial(
        _tokenize_batches,
        definition,
        _compute_block_boundaries(docs, settings),
        id_type,
    )
    return (
        docs.select(F.col("doc_id").cast("long"), sanitized_text())
        .mapInArrow(tokenize, "block long, doc_id long, ids binary")
        .repartition("block")
        .sortWithinPartitions("block", "doc_id", "ids")
        .mapInArrow(_PackingPlanner(settings, vocabulary, id_type).pack, _PIECES_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return one row per sequence, with ``n_tokens`` and ``token_ids`` padded with the separator."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["token_ids"])
    )
    pad_token = F.lit(settings.separator_id.to_bytes(4, "little"))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.rpad(token_ids, 4 * settings.sequence_tokens, pad_token).alias("token_ids"),
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the split positions that minimize padding plus penalties, including both endpoints.

    Adjacent positions must be at most ``capacity`` apart. Ties are broken by the later split.
    """
    predecessors = [0] * len(positions)
    # Entries are (cumulative cost + position, position, index), increasing in all three fields.
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - capacity:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + capacity + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _compute_block_boundaries(docs: DataFrame, settings: PackingSettings) -> np.ndarray:
    """Return the sorted ids at which blocks start, capped at ``MAX_BLOCKS`` entries."""
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna()
    candidates = doc_ids.filter(
        F.xxhash64("doc_id") % settings.documents_per_block == 0
    ).distinct()
    boundaries = candidates.orderBy(F.xxhash64("doc_id")).limit(MAX_BLOCKS)
    return np.sort(boundaries.toArrow()["doc_id"].to_numpy())


def _to_binary_array(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.py_buffer((offsets * token_ids.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(token_ids)]
    )


def _tokenize_batches(
    definition: str,
    borders: np.ndarray,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches, ENCODE_BATCH_BYTES):
        encoder = encoder or WordEncoder(definition)
        for rows, token_ids, offsets in encoder.encode(batch["text"]):
            doc_ids = batch["doc_id"][rows]
            blocks = np.searchsorted(
                borders, doc_ids.fill_null(NULL_ID_SENTINEL).to_numpy(), "right"
            )
            token_ids = _to_binary_array(token_ids.astype(id_type), offsets)
            yield pa.record_batch(
                {"block": blocks, "doc_id": doc_ids, "ids": token_ids}
            )


class _PackingPlanner:
    """Splits a partition's sorted documents into pieces and assigns them to sequences."""

    def __init__(
        self, settings: PackingSettings, texts: list[str], id_type: np.dtype
    ) -> None:
        self.packing, self.id_type = settings, id_type
        texts = texts + [""] * (settings.separator_id + 1 - len(texts))
        self.ends_sentence = np.array(
            [text.endswith(SENTENCE_TERMINATORS) for text in texts]
        )
        self.ends_line = np.array([text.endswith("\n") for text in texts])
        self.opens_with_space = np.array([text[:1].isspace() for text in texts])

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for block, doc_ids, documents in self._stretches(batches):
            pieces = self._pack_stretch(
                doc_ids, documents, max(next_sequence_id, block << 32)
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    def _stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, list, list]]:
        separator = np.array(self.packing.separator_id, self.id_type).tobytes()
        current_block = None
        doc_ids = []
        documents = []
        num_tokens = 0
        for batch in batches:
            for block, doc_id, token_bytes in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if documents and (
                    block != current_block or num_tokens >= PLAN_BATCH_SIZE
                ):
                    yield current_block, doc_ids, documents
                    doc_ids, documents, num_tokens = [], [], 0
                current_block = block
                num_tokens = num_tokens + len(token_bytes) // len(separator) + 1
                doc_ids.append(doc_id)
                documents.append(token_bytes + separator)
        if documents:
            yield current_block, doc_ids, documents

    def _pack_stretch(
        self, doc_ids: list, documents: list, first_sequence_id: int
    ) -> pa.RecordBatch:
        token_ids = np.frombuffer(b"".join(documents), self.id_type)
        doc_lengths = np.array(list(map(len, documents))) // token_ids.itemsize
        doc_offsets = lengths_to_offsets(doc_lengths)
        positions, penalties = self._places(token_ids, doc_offsets)
        splits = np.array(
            find_optimal_splits(positions, penalties, self.packing.sequence_tokens)
        )

        piece_offsets = np.union1d(splits, doc_offsets)
        starts = piece_offsets[:-1]
        doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
        sequence_indices = np.searchsorted(splits, starts, "right") - 1
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
                "start": starts - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": first_sequence_id + sequence_indices,
                "offset": starts - splits[sequence_indices],
                "token_ids": _to_binary_array(token_ids.astype("<u4"), piece_offsets),
            }
        )

    def _places(
        self, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return the candidate split positions in the token stream and their penalties."""
        settings = self.packing
        penalties = np.full(len(token_ids) + 1, -1, np.int32)
        is_sentence_end = (
            self.ends_sentence[token_ids[:-1]] & self.opens_with_space[token_ids[1:]]
        )
        penalties[1:-1][
            is_sentence_end | self.ends_line[token_ids[:-1]]
        ] = settings.document_penalty
        penalties[doc_offsets] = 0

        boundaries = np.flatnonzero(penalties >= 0)
        lengths = np.diff(boundaries)
        is_long = lengths > min(settings.long_sentence, settings.sequence_tokens)
        step = min(settings.cut_every, settings.sequence_tokens)
        split_counts = (lengths[is_long] - 1) // step
        inner_splits = np.repeat(
            boundaries[:-1][is_long], split_counts
        ) + step * concat_ranges(np.ones_like(split_counts), split_counts)
        penalties[inner_splits] = settings.sentence_penalty

        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()
