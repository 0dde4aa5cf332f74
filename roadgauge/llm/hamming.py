"""Plan Hamming-distance searches over fingerprints using the general pigeonhole principle.

The 64 bits are split into m partitions, each with a threshold of at least -1. If the thresholds
sum to ``max_distance - m + 1``, two fingerprints within ``max_distance`` bits are within the
threshold in at least one partition (Qin et al., ICDE 2018). Every such allocation finds all
neighbours, so each fingerprint can use its own cheapest one. Correlated bits are grouped together
so that a common pattern skews only one partition, which a threshold of -1 skips. Pages that share
a template skew all narrow partitions at once, so fewer, wider partitions are used in that case.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# Candidate counts are estimated from histograms over segments of at most this many bits.
SEGMENT_BITS = 11
# A probe is a shuffled row, which costs about as much as comparing this many candidates.
PROBE_COST = 200
PROBES_AT_ONCE = 1 << 20


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    octets = np.ascontiguousarray(fingerprints, "<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between two arrays of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def choose_partition_count(size: int, max_distance: int) -> int:
    """Return the cheapest partition count for ``size`` uniformly distributed fingerprints.

    Fewer partitions need more probes, but their buckets stay small in a very large corpus.
    """

    def estimate_cost(count: int) -> float:
        width = BITS // count
        step_groups = np.array_split(np.arange(max_distance + 1), count)
        probes = sum(_hamming_ball_size(width, len(group) - 1) for group in step_groups)
        return probes * (PROBE_COST + size / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def choose_bit_partitions(
    cooccurrence: np.ndarray, sample: np.ndarray, size: int, max_distance: int
) -> list[list[int]]:
    """Choose the cheapest bit partitions for a ``sample`` of the ``size`` distinct fingerprints.

    Starts from :func:`choose_partition_count` and tries fewer partitions while their probe cost
    alone is below the best total so far. A single partition yields only true neighbours, so its
    probe cost bounds the mean cost of false positives, however skewed the data is.
    """
    best_partitions, best_cost = [], np.inf
    for count in range(choose_partition_count(size, max_distance), 0, -1):
        partitions = group_correlated_bits(cooccurrence, size, count)
        if (
            estimate_search_cost(partitions, sample[:1], size, max_distance)
            >= best_cost
        ):
            break
        if (
            cost := estimate_search_cost(partitions, sample, size, max_distance)
        ) < best_cost:
            best_partitions, best_cost = partitions, cost
    return best_partitions


def estimate_search_cost(
    partitions: Sequence[Sequence[int]],
    sample: np.ndarray,
    size: int,
    max_distance: int,
) -> float:
    """Estimate the mean probe and candidate cost per fingerprint at its optimal thresholds."""
    rows = np.arange(len(sample))[:, None]
    radii = range(max_distance + 1)
    costs = np.zeros((len(sample), len(partitions), max_distance + 2))
    for partition, bits in enumerate(partitions):
        masked = sample & _flip_masks(bits, len(bits))[0]
        distances = hamming_distances(masked[:, None], masked)
        neighbours = np.column_stack(
            [(distances <= radius).sum(axis=1) - 1 for radius in radii]
        )
        probes = np.array(
            [_hamming_ball_size(len(bits), radius) for radius in radii], float
        )
        selectivity = np.maximum(
            neighbours / max(len(sample) - 1, 1), probes / 2.0 ** len(bits)
        )
        costs[:, partition, 1:] = PROBE_COST * probes + size * selectivity
    optimal_costs = costs[
        rows, np.arange(len(partitions)), allocate_thresholds(costs) + 1
    ]
    return optimal_costs.sum() / max(len(sample), 1)


def group_correlated_bits(
    cooccurrence: np.ndarray, size: int, count: int
) -> list[list[int]]:
    """Greedily group the bits into ``count`` partitions of strongly correlated bits.

    ``cooccurrence[i, j]`` is how many of ``size`` fingerprints have both bit i and bit j set.
    """
    joint = cooccurrence / max(size, 1)
    marginal = joint.diagonal()
    std = np.sqrt(marginal * (1 - marginal))
    affinity = np.abs(joint - np.outer(marginal, marginal)) / (
        np.outer(std, std) + 1e-12
    )
    np.fill_diagonal(affinity, 0)

    unassigned, partitions = list(range(BITS)), []
    for slots in np.array_split(np.arange(BITS), count):
        bits = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(bits) < len(slots):
            bits.append(
                unassigned.pop(affinity[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's cheapest thresholds by dynamic programming over the partitions.

    ``costs[row, partition, steps]`` is the cost of the threshold ``steps - 1``. In a valid
    allocation, the steps sum to the maximum for a single partition, ``costs.shape[2] - 1``.
    """
    n_rows, n_partitions, n_choices = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for partition in range(1, n_partitions):
        options = np.full((n_rows, n_choices, n_choices), np.inf)
        for steps in range(n_choices):
            options[:, steps:, steps] = (
                min_costs[:, : n_choices - steps] + costs[:, partition, [steps]]
            )
        min_costs = options.min(axis=2)
        backpointers.append(options.argmin(axis=2))

    steps = np.zeros((n_rows, n_partitions), np.int64)
    remaining = np.full(n_rows, n_choices - 1)
    for partition in range(n_partitions - 1, 0, -1):
        steps[:, partition] = backpointers[partition - 1][np.arange(n_rows), remaining]
        remaining -= steps[:, partition]
    steps[:, 0] = remaining
    return steps - 1


class BitPartitioning:
    """Bit partitions, each split into segments that are narrow enough for a histogram."""

    def __init__(self, partitions: Sequence[Sequence[int]]) -> None:
        self.partitions = partitions
        self.segments = [
            (partition, segment)
            for partition, bits in enumerate(partitions)
            for segment in np.array_split(bits, -(-len(bits) // SEGMENT_BITS))
        ]
        self.histogram_shape = len(self.segments), 1 << SEGMENT_BITS

    def segment_values(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Pack each fingerprint's bits into one integer per segment."""
        bits = to_bit_matrix(fingerprints)
        return [
            bits[:, segment] @ (1 << np.arange(len(segment)))
            for _, segment in self.segments
        ]

    def histograms(self, fingerprints: np.ndarray) -> np.ndarray:
        """Count the fingerprints by value in each segment."""
        by_segment = self.segment_values(fingerprints)
        return np.array(
            [np.bincount(values, minlength=1 << SEGMENT_BITS) for values in by_segment]
        )


class ProbePlanner:
    """Chooses each fingerprint's buckets, given the segment ``histograms`` of the whole corpus."""

    def __init__(
        self, layout: BitPartitioning, histograms: np.ndarray, max_distance: int
    ) -> None:
        self.layout = layout
        self.max_distance = max_distance
        self.size = int(histograms[0].sum())
        # shells[segment, value, d] is the fraction of the corpus exactly d bits from the value.
        self.shells = np.zeros((*histograms.shape, max_distance + 1))
        self.shells[:, :, 0] = histograms / max(self.size, 1)
        for bit in range(SEGMENT_BITS):
            self.shells[:, :, 1:] += self.shells[
                :, np.arange(1 << SEGMENT_BITS) ^ 1 << bit, :-1
            ]

    def candidates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate counts by row, partition and threshold, assuming independent segments."""
        n_distances = self.max_distance + 1
        pmf = np.zeros((len(fingerprints), len(self.layout.partitions), n_distances))
        pmf[:, :, 0] = 1
        by_segment = self.layout.segment_values(fingerprints)
        for (partition, _), shells, values in zip(
            self.layout.segments, self.shells, by_segment
        ):
            prev_pmf = pmf[:, partition].copy()
            segment_pmf = shells[values]
            for dist in range(n_distances):
                pmf[:, partition, dist] = (
                    prev_pmf[:, : dist + 1] * segment_pmf[:, dist::-1]
                ).sum(1)
        return self.size * pmf.cumsum(axis=2)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's per-partition thresholds, minimising probe and candidate cost."""
        probes = [
            [
                _hamming_ball_size(len(bits), radius)
                for radius in range(self.max_distance + 1)
            ]
            for bits in self.layout.partitions
        ]
        costs = self.candidates(fingerprints) + PROBE_COST * np.array(probes, float)
        return allocate_thresholds(np.pad(costs, [(0, 0), (0, 0), (1, 0)]))

    def entries(self, fingerprints: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
        """Yield batches of bucket entries, flagged as indexed (``filed``), ``probing`` or both.

        A bucket is a value of one partition's bits. Each fingerprint is indexed under its own
        values and probes the buckets within its thresholds.
        """
        thresholds = self.thresholds(fingerprints)
        for bits, radii in zip(self.layout.partitions, thresholds.T):
            home_buckets = fingerprints & _flip_masks(bits, len(bits))[0]
            yield _build_entries(home_buckets, fingerprints, True, radii >= 0)
            for radius in range(1, radii.max(initial=0) + 1):
                masks = _flip_masks(bits, radius)
                rows = np.flatnonzero(radii >= radius)
                for batch in np.array_split(
                    rows, len(rows) * len(masks) // PROBES_AT_ONCE + 1
                ):
                    buckets = (home_buckets[batch, None] ^ masks).ravel()
                    yield _build_entries(
                        buckets, fingerprints[batch].repeat(len(masks)), False, True
                    )


def _build_entries(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    filed: bool,
    probing: np.ndarray | bool,
) -> dict[str, np.ndarray]:
    return {
        "bucket": buckets,
        "fingerprint": fingerprints,
        "filed": np.full(len(buckets), filed),
        "probing": np.full(len(buckets), probing),
    }


def _flip_masks(bits: Sequence[int], count: int) -> np.ndarray:
    """Return every bitmask with exactly ``count`` of the given bits set."""
    masks = [sum(1 << bit for bit in subset) for subset in combinations(bits, count)]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))
