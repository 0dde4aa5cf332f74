"""Distance bounds from the n-simplex projection (Connor, Vadicamo and Rabitti, SISAP 2017).

The pairwise distances of n pivots define a base simplex in n - 1 dimensions. A vector's distances
to the pivots define an *apex* over that base, whose last coordinate is its altitude. The distance
between two apexes is a lower bound on the distance between their vectors. Reflecting one apex
across the base gives an upper bound.
"""

import math

import numpy as np

# Minimum altitude of a new pivot above the current base, as a fraction of the base's first edge.
# Near-degenerate bases would amplify rounding errors.
MIN_ALTITUDE = 0.05
# Bounds are widened by this fraction of the lengths involved, which far exceeds rounding error.
BOUND_TOLERANCE = 1e-4


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return exact squared distances of integer vectors, as Python ints if int64 could overflow."""
    max_difference = sum(
        int(np.abs(operand).max(initial=0)) for operand in (left, right)
    )
    if max_difference > math.isqrt((2**63 - 1) // left.shape[-1]):
        left, right = left.astype(object), right.astype(object)
    differences = left - right
    return (differences * differences).sum(axis=-1)


class Simplex:
    """A base simplex of affinely independent ``pivots``, with the first pivot at the origin."""

    def __init__(self, pivots: np.ndarray) -> None:
        self.pivots = pivots
        self.edges_sq = squared_distances(pivots[1:], pivots[0]).astype(float)
        self.vertices = np.linalg.cholesky(
            self._along_edges(self._to_pivots(pivots[1:]))
        )

    @classmethod
    def spanning(cls, candidates: np.ndarray, max_pivots: int) -> "Simplex":
        """Build a simplex from up to ``max_pivots`` candidates, chosen greedily by altitude."""
        simplex = cls(candidates[:1])
        while len(simplex.pivots) < max_pivots:
            altitudes = simplex.apexes(candidates)[:, -1]
            if altitudes.max() <= MIN_ALTITUDE * simplex.extent:
                break
            simplex = cls(np.vstack([simplex.pivots, candidates[altitudes.argmax()]]))
        return simplex

    @property
    def extent(self) -> float:
        """The length of the longest edge from the origin."""
        return math.sqrt(self.edges_sq.max(initial=0))

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Project each point to its apex, using only its distances to the pivots."""
        distances_sq = self._to_pivots(points)
        base_coords = np.linalg.solve(
            self.vertices, self._along_edges(distances_sq).T
        ).T
        altitude_sq = distances_sq[:, 0].astype(float) - np.square(base_coords).sum(
            axis=1
        )
        return np.column_stack([base_coords, np.sqrt(np.maximum(altitude_sq, 0))])

    def bounds(
        self, apexes: np.ndarray, other_apexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper distance bounds, with ``apexes`` as rows and others as columns."""
        norms = np.linalg.norm(apexes, axis=1)[:, None]
        other_norms = np.linalg.norm(other_apexes, axis=1)
        lower_sq = np.maximum(
            norms**2 + other_norms**2 - 2 * apexes @ other_apexes.T, 0
        )
        upper_sq = lower_sq + 4 * np.outer(apexes[:, -1], other_apexes[:, -1])
        tolerance = BOUND_TOLERANCE * (norms + other_norms + self.extent)
        return np.sqrt(lower_sq) - tolerance, np.sqrt(upper_sq) + tolerance

    def _to_pivots(self, points: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [squared_distances(points, pivot) for pivot in self.pivots]
        )

    def _along_edges(self, distances_sq: np.ndarray) -> np.ndarray:
        """Return each point's inner products with the edges from the origin (law of cosines)."""
        return (
            (distances_sq[:, :1] - distances_sq[:, 1:]).astype(float) + self.edges_sq
        ) / 2
