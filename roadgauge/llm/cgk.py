"""Approximate edit-distance search over text windows using CGK embeddings and bit-sampling LSH.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a string.
Each step emits the current symbol, and a random bit derived from the step and symbol decides
whether to advance. Walks over two similar strings tend to resynchronize after an edit, which maps
edit distance to Hamming distance. Windows whose embeddings match at a few sampled positions become
candidate pairs (Zhang and Zhang, KDD 2017).
"""

import numpy as np

from roadgauge.llm.arrays import HASH_MULTIPLIER, SPACE, concat_ranges

SAMPLES_PER_WALK = 6
STEPS_PER_SAMPLE = 12
FILTER_BITS_PER_KEY = 32


def find_window_starts(
    data: np.ndarray, offsets: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and text index of each window in the concatenated texts.

    Windows start every ``stride`` bytes and snap forward to the next word if one begins within a
    quarter of ``width``. Regardless of alignment, every start is therefore also a stride-1 start.
    """
    counts = np.maximum((np.diff(offsets) - width) // stride + 1, 0)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    strided_starts = offsets[text_indices] + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    is_space = extract_windows(data, strided_starts, width // 4) == SPACE
    starts = strided_starts + np.where(
        is_space.any(axis=1), is_space.argmax(axis=1) + 1, 0
    )
    is_valid = (starts + width <= offsets[text_indices + 1]) & (
        np.diff(starts, prepend=-1) != 0
    )
    return starts[is_valid], text_indices[is_valid]


def extract_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row per window, terminated by a zero byte that the walk never advances past."""
    windows = np.zeros((len(starts), width + 1), np.uint8)
    if len(starts):
        windows[:, :width] = np.lib.stride_tricks.sliding_window_view(data, width)[
            starts
        ]
    return windows


class CGKIndex:
    """LSH index of fixed-width windows, keyed by several samples of one random CGK embedding."""

    def __init__(self, windows: np.ndarray, rng: np.random.Generator) -> None:
        # The walk takes two steps per symbol on average.
        num_steps = 2 * (windows.shape[1] - 1)
        self.coins = rng.integers(0, 256, num_steps, np.uint8) | 1
        self.samples = np.array(
            [
                rng.choice(num_steps, STEPS_PER_SAMPLE, replace=False)
                for _ in range(SAMPLES_PER_WALK)
            ]
        )
        keys = self._keys(windows)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rows = (order % len(windows)).astype(np.int32)

        # A bitmap over key prefixes filters out nearly all probes before the binary search.
        prefix_bits = (len(keys) * FILTER_BITS_PER_KEY).bit_length()
        self.shift = np.uint64(64 - prefix_bits)
        occupied = np.zeros(1 << prefix_bits, bool)
        occupied[keys >> self.shift] = True
        self.occupied = np.packbits(occupied, bitorder="little")

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings, with one row per step and one column per window."""
        symbols = windows.ravel()
        positions = np.arange(0, windows.size, windows.shape[1])
        embeddings = np.empty((len(self.coins), len(windows)), np.uint8)
        for step_symbols, multiplier in zip(embeddings, self.coins, strict=True):
            symbols.take(positions, out=step_symbols, mode="clip")
            positions += (step_symbols * multiplier) > 127
        return embeddings

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of (query window, indexed window) pairs that share an LSH key."""
        keys = self._keys(windows)
        slots = (keys >> self.shift).view(np.int64)
        probes = np.flatnonzero(
            self.occupied[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        )
        match_starts = np.searchsorted(self.keys, keys[probes], "left")
        match_counts = np.searchsorted(self.keys, keys[probes], "right") - match_starts
        return (
            np.repeat(probes, match_counts) % max(len(windows), 1),
            self.rows[concat_ranges(match_starts, match_counts)],
        )

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        embeddings = self.embed(windows)
        keys = np.empty((len(self.samples), len(windows)), np.uint64)
        keys[:] = np.arange(len(self.samples), dtype=np.uint64)[:, None] << np.uint64(8)
        for steps in self.samples.T:
            keys += embeddings[steps]
            keys *= HASH_MULTIPLIER
        return keys.ravel()


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``.

    Uses Myers' bit-parallel algorithm (JACM 1999). ``vp``/``vn`` and ``hp``/``hn`` are the bit
    vectors of positive/negative vertical and horizontal deltas; ``d0`` marks zero diagonal deltas.
    """
    if pattern in text:
        return 0
    symbol_masks = [0] * 256
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        xv = symbol_masks[symbol] | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp, hn = vn | (full_mask & ~(d0 | vp)), vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        hp <<= 1
        vp = full_mask & (hn << 1 | ~(d0 | hp))
        vn = hp & d0 & full_mask
    return min_distance
