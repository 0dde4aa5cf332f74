"""Word shingles, MinHash signatures and sequential candidate pruning (BayesLSH-Lite).

Given ``m`` matches among ``n`` signature values and a uniform prior, the similarity has a
Beta(m + 1, n - m + 1) posterior. A pair is pruned as soon as too little posterior mass lies above
the threshold (Satuluri and Parthasarathy, VLDB 2012). The remaining pairs are compared exactly.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from roadgauge.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)

VALUES_PER_TEST = 32
SHINGLE_BATCH_SIZE = 512
# Band length is chosen so that about this fraction of bands match for a pair at the threshold.
BAND_AGREEMENT = 0.35
MAX_BAND_VALUES = 16


class Shingles:
    """The ``size``-word shingles of a batch of texts. A shorter text yields one padded shingle."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = split_words(texts)
        lengths = np.bincount(words.owners, minlength=len(texts))
        self.size, self.distinct = size, words.distinct
        self.codes = np.full(
            len(words.codes) + (size - 1) * len(texts), len(words.distinct)
        )
        self.codes[np.arange(len(words.codes)) + (size - 1) * words.owners] = (
            words.codes
        )
        self.counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
        self.starts = concat_ranges(
            lengths_to_offsets(lengths + size - 1)[:-1], self.counts
        )

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes that are stable across tasks."""
        words = [
            *self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[
            self.codes
        ]
        hashes = np.zeros(len(self.starts), np.uint64)
        for offset in range(self.size):
            hashes = (hashes ^ word_hashes[self.starts + offset]) * HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return self._sets(hashes)

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's shingle set as sorted, collision-free, dictionary-encoded ids."""
        shingle_ids = np.zeros(len(self.starts), np.int64)
        for offset in range(self.size):
            prefix_keys = pa.array(shingle_ids << 32 | self.codes[self.starts + offset])
            shingle_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return self._sets(shingle_ids)

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        sorted_groups = map(np.sort, np.split(values, np.cumsum(self.counts)[:-1]))
        return [group[run_start_mask(group)] for group in sorted_groups]


class MinHashScheme:
    """MinHash signatures, LSH bands and pruning tests for a target false-negative rate.

    ``miss_probability`` applies to a pair at the threshold, split evenly between bands and tests.
    """

    def __init__(self, threshold: float, miss_probability: float, seed: int) -> None:
        log_threshold = min(
            math.log(threshold), math.log(BAND_AGREEMENT) / MAX_BAND_VALUES
        )
        self.band_values = max(round(math.log(BAND_AGREEMENT) / log_threshold), 1)
        band_miss = max(1 - threshold**self.band_values, miss_probability / 2)
        self.bands = math.ceil(math.log(miss_probability / 2) / math.log(band_miss))
        self.length = self.bands * self.band_values

        rng = np.random.default_rng(seed)
        self.factors, self.shifts = (
            rng.integers(0, 1 << 32, (2, self.length), np.uint32) | 1
        )
        self.band_factors = rng.integers(0, 1 << 64, self.band_values, np.uint64)
        prefix_lengths = [
            *range(VALUES_PER_TEST, self.length, VALUES_PER_TEST),
            self.length,
        ]
        miss_per_test = miss_probability / 2 / len(prefix_lengths)
        self.tests = [
            (n, min_required_matches(n, threshold, miss_per_test))
            for n in prefix_lengths
        ]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the low 16 bits of each MinHash value. Collisions can only add false candidates."""
        min_hashes = np.full(self.length, 0xFFFFFFFF, np.uint32)
        hashes = hashes.astype(np.uint32)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            permuted = hashes[start : start + SHINGLE_BATCH_SIZE, None] * self.factors
            permuted += self.shifts
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype("<u2")

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket key."""
        return signatures.reshape(-1, self.bands, self.band_values) @ self.band_factors

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` whose signatures pass all pruning tests against ``row``."""
        matches = np.zeros(len(candidates), np.int64)
        n_compared = 0
        for n_values, min_matches in self.tests:
            if not len(candidates):
                break
            batch = slice(n_compared, n_values)
            matches += (signatures[candidates, batch] == signatures[row, batch]).sum(
                axis=1
            )
            passed = matches >= min_matches
            candidates = candidates[passed]
            matches = matches[passed]
            n_compared = n_values
        return candidates


def min_required_matches(n_values: int, threshold: float, probability: float) -> int:
    """Return the fewest matches at which P(similarity >= threshold) is at least ``probability``.

    That tail of the Beta posterior equals the lower tail of a binomial with one more trial.
    """
    trials = n_values + 1
    tails = accumulate(
        math.comb(trials, matches)
        * threshold**matches
        * (1 - threshold) ** (trials - matches)
        for matches in range(n_values)
    )
    return sum(tail < probability for tail in tails)


class ExactShingleSets:
    """Computes exact overlaps between the shingle sets of near-duplicate texts.

    Each set is stored as a small delta: its symmetric difference from the shingles found in most
    sets. Two sets differ exactly where their deltas do.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        is_common = 2 * np.bincount(np.concatenate(sets)) > len(sets)
        common = np.flatnonzero(is_common)
        deltas = [
            np.setxor1d(shingles, common, assume_unique=True) for shingles in sets
        ]
        self.sizes = np.array(list(map(len, sets)))
        self.lengths = np.array(list(map(len, deltas)))
        self.offsets = lengths_to_offsets(self.lengths)
        self.deviations = np.concatenate(deltas)
        self.marks = np.zeros(len(is_common), bool)

    def overlaps(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``row`` with each of the ``candidates``."""
        row_delta = self.deviations[self.offsets[row] : self.offsets[row + 1]]
        lengths = self.lengths[candidates]
        self.marks[row_delta] = True
        hits = np.flatnonzero(
            self.marks[
                self.deviations[concat_ranges(self.offsets[candidates], lengths)]
            ]
        )
        self.marks[row_delta] = False
        sym_diff_sizes = (
            len(row_delta)
            + lengths
            - 2 * np.diff(np.searchsorted(hits, lengths_to_offsets(lengths)))
        )
        total_sizes = self.sizes[row] + self.sizes[candidates]
        return (total_sizes - sym_diff_sizes) // 2, (total_sizes + sym_diff_sizes) // 2
