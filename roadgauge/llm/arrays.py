"""NumPy and Arrow helpers for vectorised text processing on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 4 << 20
SPACE = ord(" ")
# Odd 64-bit multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: ``distinct[codes[i]]`` belongs to text ``owners[i]``."""

    codes: np.ndarray
    distinct: pa.Array
    owners: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield slices within ``max_bytes`` and ``max_rows``. An oversized text gets its own slice."""
    _, offsets = get_text_buffers(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``, using :func:`iter_text_slices`."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column], max_bytes):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    return TokenizedTexts(
        codes[is_non_empty], encoded.dictionary, text_indices[is_non_empty]
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and collapse each run of non-alphanumeric ASCII characters to one space."""
    data, offsets = get_text_buffers(pc.utf8_lower(texts))
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_space = data == SPACE
    follows_space = np.concatenate([[True], is_space])
    follows_space[offsets] = True
    drop_mask = is_space & follows_space[:-1]
    return strings_from_buffers(
        data[~drop_mask], offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    )
