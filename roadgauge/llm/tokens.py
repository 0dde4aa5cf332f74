"""Byte-level BPE tokenization that encodes each distinct word in a batch only once."""

import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadgauge.llm.arrays import (
    SPACE,
    lengths_to_offsets,
    concat_ranges,
    strings_from_buffers,
    get_text_buffers,
    iter_text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORDS_PER_CALL = 64
CALLS_PER_BATCH = 256
# UTF-8 lead bytes of characters that are never whitespace. All multi-byte Unicode spaces begin
# with C2, E1, E2 or E3.
PRINTABLE_LEAD_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


def read_tokenizer(path: str | None = None) -> str:
    """Load a tokenizer as JSON, by default from the directory set in ``TOKENIZER_DIR``.

    The JSON is serialized with the tasks, so executors do not need a copy of the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_on_words = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    if not splits_on_words or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def decode_vocabulary(tokenizer_json: str) -> list[str]:
    """Return the decoded text of each token id."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ]


class WordEncoder:
    """Produces the same token ids as tokenizing whole texts, several times faster.

    A byte-level tokenizer never merges across the space before a word. Texts are split at those
    spaces, and only the distinct words, about a tenth of the total, are encoded.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.opens_word = np.isin(np.arange(256), PRINTABLE_LEAD_BYTES)
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
            self.opens_word[token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, token ids and per-text token offsets for each chunk of texts."""
        data, offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._word_starts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = strings_from_buffers(data, boundaries).dictionary_encode()
        codes = words.indices.to_numpy()
        word_offsets = np.searchsorted(boundaries, offsets)
        token_ids, token_offsets = self._encode_distinct(words.dictionary)
        token_counts = np.diff(token_offsets)

        for rows in iter_text_slices(texts, 1 << 20):
            chunk_offsets = word_offsets[rows.start : rows.stop + 1]
            chunk_codes = codes[chunk_offsets[0] : chunk_offsets[-1]]
            text_offsets = lengths_to_offsets(token_counts[chunk_codes])[
                chunk_offsets - chunk_offsets[0]
            ]
            yield rows, token_ids[
                concat_ranges(token_offsets[chunk_codes], token_counts[chunk_codes])
            ], text_offsets

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == SPACE)
        return spaces[self.opens_word[data[1:][spaces]]]

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-word offsets, encoding words together where it is safe."""
        data, offsets = get_text_buffers(words)
        can_concat = np.isin(offsets, self._word_starts(data), kind="table")
        can_concat[:-1] &= np.diff(offsets) > 1
        can_concat[::WORDS_PER_CALL] = False
        word_groups = strings_from_buffers(data, offsets[~can_concat])

        token_ids = [np.zeros(0, np.uint32)]
        for start, stop in pairwise(
            [*range(0, len(word_groups), CALLS_PER_BATCH), len(word_groups)]
        ):
            batch = word_groups[start:stop].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            token_ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
        token_ids = np.concatenate(token_ids)
        return token_ids, np.searchsorted(
            lengths_to_offsets(self.token_bytes[token_ids]), offsets
        )
