"""Exact top-k sparse dot-product search using a block-max index (Ding and Suel, SIGIR 2011).

Vectors are partitioned into blocks, each an inverted index that stores the maximum weight per term.
These maxima give an upper bound on any score in the block, so a query skips blocks that cannot
reach its current k-th best score. Within a block, it scans the postings of its rare terms and looks
up its frequent terms only for candidates that can still reach that score.
Terms are arbitrary 64-bit integers, and each block stores only the terms it contains.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from roadgauge.llm.arrays import lengths_to_offsets

BLOCK_VECTORS = 4096
# Terms that occur in at least this many of a block's vectors are stored in a dense matrix for
# random access by vector, unless their factor is above the median.
DENSE_FROM = 64
# Round similarities to this many decimals so that floating-point summation order cannot break ties.
DECIMALS = 12


class Vectors(NamedTuple):
    """A batch of ``size`` sparse vectors in coordinate (COO) format.

    Vector ``owners[i]`` has the positive weight ``weights[i]`` for ``terms[codes[i]]``. ``owners``
    is sorted in ascending order.
    """

    size: int
    owners: np.ndarray
    codes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def scaled(self, factors: np.ndarray) -> "Vectors":
        """Scale each term by its factor and L2-normalize, dropping terms whose factor is 0."""
        mask = factors[self.codes] > 0
        vector_indices = self.owners[mask]
        codes = self.codes[mask]
        weights = (
            self.weights[mask] * factors[codes] / self.lengths(factors)[vector_indices]
        )
        return Vectors(self.size, vector_indices, codes, self.terms, weights)

    def lengths(self, factors: np.ndarray) -> np.ndarray:
        """Return each vector's L2 norm after scaling by ``factors``, or 1 for a zero vector."""
        squared_norms = np.bincount(
            self.owners, np.square(self.weights * factors[self.codes]), self.size
        )
        return np.sqrt(squared_norms + (squared_norms == 0))


class PostingsBlock:
    """Inverted index for a block of vectors, scaled by term factors and divided by vector norms.

    The vectors' ``terms`` must be sorted and unique. Raw weights have low cardinality, so postings
    store them dictionary-encoded, and factors and norms are applied at query time.
    """

    def __init__(
        self, vectors: Vectors, factors: np.ndarray, norms: np.ndarray
    ) -> None:
        self.size, vector_indices, codes, self.terms, weights = vectors
        # Append a sentinel row with no postings for terms that are not in this block.
        self.factors = np.append(factors, 0)
        self.lengths = norms
        counts = np.bincount(codes, minlength=len(self.factors))
        maxima = np.zeros(len(counts))
        scaled_weights = weights * factors[codes] / norms[vector_indices]
        np.maximum.at(maxima, codes, scaled_weights)
        self.maxima = np.nextafter(maxima.astype(np.float16), np.float16(np.inf)) * (
            maxima > 0
        )

        self.values, weight_codes = np.unique(
            np.append(0, weights), return_inverse=True
        )
        weight_codes = weight_codes[1:].astype(np.min_scalar_type(len(self.values)))
        is_dense = (counts >= DENSE_FROM) & (self.factors <= np.median(self.factors))
        self.columns = (is_dense.cumsum() * is_dense).astype(np.int32)
        dense_mask = is_dense[codes]
        self.dense = np.zeros((self.size, 1 + is_dense.sum()), weight_codes.dtype)
        self.dense[vector_indices[dense_mask], self.columns[codes[dense_mask]]] = (
            weight_codes[dense_mask]
        )
        self.dense_lengths = np.sqrt(
            np.bincount(vector_indices, dense_mask * scaled_weights**2, self.size)
        )
        postings = np.flatnonzero(~dense_mask)[
            np.argsort(codes[~dense_mask], kind="stable")
        ]
        self.places = vector_indices[postings].astype(np.uint16)
        self.listed = weight_codes[postings]
        self.offsets = lengths_to_offsets(counts * ~is_dense).astype(np.int32)

    def rows_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's row index in this block, or the sentinel row if it is absent."""
        rows = np.searchsorted(self.terms, terms)
        return np.where(np.append(self.terms, 0)[rows] == terms, rows, len(self.terms))

    def contenders(
        self, rows: np.ndarray, weights: np.ndarray, threshold: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate vector indices and their dot products with the query.

        The candidates include every vector in the block's top k that reaches ``threshold``.
        """
        starts = self.offsets.take(rows)
        scaled_weights = weights * self.factors.take(rows)
        counts = self.offsets.take(rows + 1) - starts
        ends = counts.cumsum()
        postings = (starts + counts - ends).repeat(counts) + np.arange(ends[-1])
        contributions = scaled_weights.repeat(counts) * self.values.take(
            self.listed.take(postings)
        )
        sparse_scores = (
            np.bincount(self.places.take(postings), contributions, self.size)
            / self.lengths
        )
        if len(above_threshold := sparse_scores[sparse_scores > threshold]) >= k:
            threshold = np.partition(above_threshold, -k)[-k]

        columns = self.columns.take(rows)
        dense_terms = columns.nonzero()[0]
        weights = weights[dense_terms]
        threshold = _score_lower_bound(threshold)
        candidates = (
            sparse_scores > threshold - weights @ self.maxima.take(rows[dense_terms])
        ).nonzero()[0]
        dense_bounds = (weights @ weights) ** 0.5 * self.dense_lengths[candidates]
        candidates = candidates[sparse_scores[candidates] + dense_bounds > threshold]
        weight_codes = self.dense.take(
            candidates[:, None] * self.dense.shape[1] + columns[dense_terms]
        )
        dense_scores = (
            self.values.take(weight_codes)
            @ scaled_weights[dense_terms]
            / self.lengths[candidates]
        )
        return candidates, sparse_scores[candidates] + dense_scores


class BlockMaxIndex:
    """Top-k index over postings blocks. Each vector has a unique id, also used to break ties."""

    def __init__(
        self, blocks: Sequence[PostingsBlock], vector_ids: Sequence[np.ndarray]
    ) -> None:
        self.blocks, self.numbers = blocks, vector_ids

    def rows_of(self, terms: np.ndarray) -> list[np.ndarray]:
        """Return the row indices of ``terms`` in each block."""
        return [block.rows_of(terms) for block in self.blocks]

    def nearest(
        self, queries: Vectors, rows: Sequence[np.ndarray], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k vector ids and dot products, by descending score and then id.

        ``rows`` is the result of :meth:`rows_of` for the query terms. Results are zero-padded when
        fewer than k vectors have a positive score.
        """
        num_queries, query_indices, codes, _, weights = queries
        neighbour_ids = np.zeros((num_queries, k), np.int64)
        scores = np.zeros((num_queries, k))
        upper_bounds = np.zeros((len(self.blocks), num_queries))
        for bounds, block, block_rows in zip(
            upper_bounds, self.blocks, rows, strict=True
        ):
            bounds += np.bincount(
                query_indices,
                weights * block.maxima[block_rows].astype(float)[codes],
                num_queries,
            )

        offsets = lengths_to_offsets(np.bincount(query_indices, minlength=num_queries))
        for query, (top_ids, top_scores, bounds) in enumerate(
            zip(neighbour_ids, scores, upper_bounds.T, strict=True)
        ):
            query_slice = slice(offsets[query], offsets[query + 1])
            for block_index in np.argsort(-bounds):
                if bounds[block_index] <= _score_lower_bound(top_scores[-1]):
                    break
                block_query = (
                    rows[block_index][codes[query_slice]],
                    weights[query_slice],
                )
                candidates, products = self.blocks[block_index].contenders(
                    *block_query, top_scores[-1], k
                )
                hits = (products > _score_lower_bound(top_scores[-1])).nonzero()[0]
                if not len(hits):
                    continue
                merged_ids = np.concatenate(
                    [top_ids, self.numbers[block_index][candidates[hits]]]
                )
                products = np.concatenate([top_scores, products[hits].round(DECIMALS)])
                order = np.lexsort((merged_ids, -products))[:k]
                top_ids[:], top_scores[:] = merged_ids[order], products[order]
        return neighbour_ids, scores


def _score_lower_bound(score: float) -> float:
    return max(score - 2 * 10.0**-DECIMALS, 0)
