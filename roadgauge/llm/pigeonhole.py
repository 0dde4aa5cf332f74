"""Pigeonhole filter for approximate string matching by edit distance, with no false negatives.

A pattern that allows ``k`` edits is split into ``k // 2 + 1`` pieces, so a match averages fewer
than two edits per piece. However the pieces are grouped, the same bound holds for at least one
group, one pair in that group, and one piece of that pair (Navarro and Baeza-Yates, 1999). The search
runs bottom-up. It looks up the pieces' prefixes (*seeds*) with at most one edit at every byte offset
of the text, then keeps the hits whose pair and group are also within their edit limits.
"""

from collections.abc import Iterator

import numpy as np

from roadgauge.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# With one byte removed, a seed fits in a 64-bit key.
MAX_SEED_BYTES = 9
PAIRS_PER_GROUP = 3
SLOTS_PER_KEY = 16
# Pairs and groups are verified on a reduced alphabet, which can lower a distance but never raise it.
ALPHABET_SIZE = 64
POSITION_BATCH_SIZE = 1 << 16
# Position batches with more hits than this are split in half.
HIT_BATCH_SIZE = 1 << 18
COMPARISON_BATCH_SIZE = 1 << 13

# Batches of (text positions, indices of the pieces that may start at those positions).
_Hits = Iterator[tuple[np.ndarray, np.ndarray]]


def max_seed_width(length: int, max_edits: int) -> int:
    """Return the largest seed width that fits every piece of a pattern allowing ``max_edits``."""
    return min(length // (max_edits // 2 + 1), MAX_SEED_BYTES)


class PigeonholeIndex:
    """Index of the pieces of patterns that share a seed ``width``, with per-pattern edit limits."""

    def __init__(self, patterns: list[bytes], max_edits: list[int], width: int) -> None:
        if width < 2:
            raise ValueError(
                "too many edits are allowed to tell an item from other text"
            )
        data = np.frombuffer(b"".join(patterns), np.uint8)
        lengths, max_edits = np.array(list(map(len, patterns))), np.array(max_edits)
        piece_counts = max_edits // 2 + 1
        pattern_ids = np.repeat(np.arange(len(patterns)), piece_counts)
        ranks = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_counts = piece_counts[pattern_ids]
        self.width = width
        self.owners = pattern_ids
        self.leads = ranks * lengths[pattern_ids] // piece_counts
        starts = lengths_to_offsets(lengths)[pattern_ids] + self.leads

        pair_counts = (piece_counts + 1) // 2
        group_ids = ranks // 2 * -(-pair_counts // PAIRS_PER_GROUP) // pair_counts
        self.levels = [
            _VerificationLevel(
                data,
                starts,
                run_start_mask(pattern_ids << 32 | run_ids),
                max_edits[pattern_ids],
                word,
            )
            for run_ids, word in ((ranks // 2, np.uint32), (group_ids, np.uint64))
        ]
        # Substitution: text and seed match once that byte is removed from both. Insertion: the text
        # without the inserted byte matches the seed without its last byte. Deletion is the reverse.
        keys = [
            key[starts]
            for key in _hash_gapped_windows(data, len(data), width, range(width))
        ]
        self.tables = [
            *(_SeedTable([key, keys[-1]]) for key in keys[1:-1]),
            _SeedTable(keys),
        ]

    def search(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of hits as (position in ``data``, pattern index, offset in the pattern)."""
        symbols = data % ALPHABET_SIZE
        hits = self._seed_hits(data)
        for level in self.levels:
            hits = level.close_hits(symbols, hits)
        for positions, pieces in hits:
            yield positions, self.owners[pieces], self.leads[pieces]

    def _seed_hits(self, data: np.ndarray) -> _Hits:
        batch_starts = range(0, len(data), POSITION_BATCH_SIZE)
        pending = [
            (start, min(POSITION_BATCH_SIZE, len(data) - start))
            for start in batch_starts
        ]
        while pending:
            start, size = pending.pop()
            # Skip gap 0: it is equivalent to a gap at the last byte of the next window.
            keys = _hash_gapped_windows(
                data[start:], size, self.width, range(1, self.width)
            )
            matches = [
                table.find(key) for table, key in zip(self.tables, keys, strict=True)
            ]
            if (
                size > 1
                and sum(counts.sum() for *_, counts in matches) > HIT_BATCH_SIZE
            ):
                pending += [(start, size // 2), (start + size // 2, size - size // 2)]
                continue
            hits = [
                np.repeat(query_indices, counts) << 32
                | table.pieces[concat_ranges(rows, counts)]
                for table, (query_indices, rows, counts) in zip(
                    self.tables, matches, strict=True
                )
            ]
            hits = np.sort(np.concatenate(hits))
            hits = hits[run_start_mask(hits)]
            yield start + (hits >> 32), hits & 0xFFFFFFFF


def _hash_gapped_windows(
    data: np.ndarray, size: int, width: int, gaps: range
) -> Iterator[np.ndarray]:
    """For each gap, yield collision-free hashes of the first ``size`` windows with that byte removed."""
    padded = data[: size + 8].tobytes() + bytes(8)
    words = np.ndarray(size + 1, "<u8", padded, strides=1) & np.uint64(
        256 ** (width - 1) - 1
    )
    adjacent_xor = words[:-1] ^ words[1:]
    for gap in gaps:
        keys = adjacent_xor & np.uint64(256**gap - 1)
        keys ^= words[1:]
        keys *= HASH_MULTIPLIER
        yield keys


class _SeedTable:
    """Indexes each piece under several keys, with an occupancy filter that rejects most misses."""

    def __init__(self, key_variants: list[np.ndarray]) -> None:
        keys = np.concatenate(key_variants)
        order = np.argsort(keys)
        key_starts = np.flatnonzero(run_start_mask(keys[order]))
        self.keys = keys[order[key_starts]]
        self.bounds = np.append(key_starts, [len(keys)] * 2).astype(np.int32)
        self.pieces = (order % len(key_variants[0])).astype(np.int32)
        bits = (len(self.keys) * SLOTS_PER_KEY).bit_length()
        self.shift = np.uint64(64 - bits)
        self.occupied = np.zeros(1 << bits, bool)
        slots = (self.keys >> self.shift).view(np.int64)
        self.occupied[slots] = True
        # Offset of the first key in each group of eight slots. A max-value sentinel ends every scan.
        self.entries = lengths_to_offsets(np.bincount(slots >> 3)).astype(np.int32)
        self.keys = np.append(self.keys, ~np.uint64(0))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching keys, with their first row and row count in ``pieces``."""
        slots = (keys >> self.shift).view(np.int64)
        query_indices = np.flatnonzero(self.occupied.take(slots, mode="clip"))
        keys = keys[query_indices]
        cursors = self.entries[slots[query_indices] >> 3].astype(np.int64)
        active = np.flatnonzero(self.keys[cursors] < keys)
        while len(active):
            cursors[active] += 1
            active = active[self.keys[cursors[active]] < keys[active]]
        matched = np.flatnonzero(self.keys[cursors] == keys)
        cursors = cursors[matched]
        return (
            query_indices[matched],
            self.bounds[cursors],
            self.bounds[cursors + 1] - self.bounds[cursors],
        )


class _VerificationLevel:
    """Verifies runs of consecutive pieces, each truncated to as many bytes as ``word`` has bits."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        is_run_start: np.ndarray,
        max_edits: np.ndarray,
        word: type,
    ) -> None:
        self.runs = is_run_start.cumsum() - 1
        run_starts = starts[is_run_start]
        bits = np.iinfo(word).bits
        lengths = np.minimum(np.diff(run_starts, append=len(data)), bits)
        self.allowed = np.minimum(
            2 * np.bincount(self.runs) - 1, max_edits[is_run_start]
        )
        self.reach = starts - (run_starts - self.allowed)[self.runs]
        self.steps = (lengths + 2 * self.allowed).max()
        self.lengths = lengths.astype(word)
        self.top = word(bits - 1)
        # Each run is aligned to end at the word's top bit. The unused low bits match every symbol.
        self.unused = (word(1) << (bits - lengths).astype(word)) - word(1)
        self.masks = np.repeat(self.unused, ALPHABET_SIZE)
        mask_offsets = np.repeat(np.arange(len(run_starts)) * ALPHABET_SIZE, lengths)
        position_bits = word(1) << concat_ranges(bits - lengths, lengths).astype(word)
        np.bitwise_or.at(
            self.masks,
            mask_offsets + data[concat_ranges(run_starts, lengths)] % ALPHABET_SIZE,
            position_bits,
        )

    def close_hits(self, symbols: np.ndarray, hits: _Hits) -> _Hits:
        """Yield the hits whose runs are within the edit limit. Small batches are merged first."""
        for batch in hits:
            batches, size = [batch], len(batch[0])
            while size < COMPARISON_BATCH_SIZE and (next_batch := next(hits, None)):
                batches.append(next_batch)
                size += len(next_batch[0])
            positions, pieces = map(np.concatenate, zip(*batches, strict=True))
            within_limit = self._is_close(symbols, positions, pieces)
            yield positions[within_limit], pieces[within_limit]

    def _is_close(
        self, symbols: np.ndarray, positions: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Check whether each piece's run matches near its position within the edit limit.

        Uses the bit-parallel algorithm of Myers (1999). ``vp``/``vn`` and ``hp``/``hn`` are the
        positive/negative vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
        """
        runs = self.runs[pieces]
        positions = positions - self.reach[pieces]
        mask_offsets = runs * ALPHABET_SIZE
        vp = ~self.unused[runs]
        distance = self.lengths[runs]
        vn = np.zeros_like(vp)
        min_distance = distance.copy()
        for step in range(self.steps):
            eq = (
                self.masks.take(
                    mask_offsets + symbols.take(positions + step, mode="clip")
                )
                | vn
            )
            d0 = (((eq & vp) + vp) ^ vp) | eq
            hp, hn = vn | ~(d0 | vp), vp & d0
            distance += hp >> self.top
            distance -= hn >> self.top
            np.minimum(min_distance, distance, out=min_distance)
            hp <<= 1
            vp, vn = hn << 1 | ~(d0 | hp), hp & d0
        return min_distance <= self.allowed[runs]
