"""Cell assignment and query probe order for an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, and each subvector is assigned to the nearest codeword in its subspace's
codebook. The pair of codewords identifies the cell. A codeword's radius is the distance to its farthest assigned
subvector, so a query's inner product with any such subvector differs from its inner product with the codeword by at
most the radius times the norm of the query's subvector. Codewords and bounds are integers, so every task computes the
same probe order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heapreplace
from itertools import pairwise

import numpy as np

LLOYD_STEPS = 8
# Norms are computed in floating point, so they are inflated by this factor to keep the bounds valid after rounding.
SAFETY_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Codebooks:
    """Two codebooks of equal size, one per subspace. Codewords ``i`` and ``j`` identify cell ``i * size + j``."""

    words: Sequence[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> Codebooks:
        """Run k-means on each subspace of ``sample``, which must be in random order."""
        return cls(
            [
                _k_means(subvecs.astype(np.float64), size)
                for subvecs in _split_subspaces(sample)
            ]
        )

    @property
    def size(self) -> int:
        return len(self.words[0])

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each vector's cell and, per subspace, the distance to its assigned codeword."""
        subspaces = _split_subspaces(vectors)
        codes = [
            _nearest_centroids(subvecs.astype(np.float64), codebook.astype(np.float64))
            for subvecs, codebook in zip(subspaces, self.words)
        ]
        distances = [
            np.linalg.norm(subvecs - codebook[indices], axis=1)
            for subvecs, codebook, indices in zip(subspaces, self.words, codes)
        ]
        return codes[0] * self.size + codes[1], distances

    def bounds(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the scores of assigned subvectors, by query, subspace and codeword."""
        subspaces = _split_subspaces(queries)
        codeword_scores = np.stack(
            [
                inner_products(subvecs, codebook)
                for subvecs, codebook in zip(subspaces, self.words)
            ],
            axis=1,
        )
        norms = np.stack(
            [np.sqrt((subvecs * subvecs).sum(axis=1)) for subvecs in subspaces], axis=1
        )
        max_error = np.ceil(SAFETY_FACTOR * norms[:, :, None] * radii).astype(np.int64)
        return codeword_scores - max_error, codeword_scores + max_error


def multi_sequence(
    row_scores: np.ndarray, col_scores: np.ndarray, min_score: float = -math.inf
) -> Iterator[int]:
    """Yield cells ``i * len(col_scores) + j`` by descending ``row_scores[i] + col_scores[j]``, down to ``min_score``.

    The heap holds one entry per ``i``, encoded as the single integer ``cell - score * num_cells``. Advancing an entry
    to its next ``j`` therefore takes one addition, and ties are broken in favor of the smaller cell.
    """
    num_cols = len(col_scores)
    num_cells = len(row_scores) * len(col_scores)
    col_entries = sorted(
        j - score * num_cells for j, score in enumerate(col_scores.tolist())
    )
    deltas = [0] * num_cols
    for entry, next_entry in pairwise(col_entries):
        deltas[entry % num_cols] = next_entry - entry
    heap = sorted(
        i * num_cols - score * num_cells + col_entries[0]
        for i, score in enumerate(row_scores.tolist())
    )
    cutoff = (1 - min_score) * num_cells
    while heap and (entry := heap[0]) < cutoff:
        yield (cell := entry % num_cells)
        if delta := deltas[cell % num_cols]:
            heapreplace(heap, entry + delta)
        else:
            heappop(heap)


def cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast two integer matrices to the fastest dtype in which the inner products of their rows are exact."""
    max_abs_values = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    product_bound = left.shape[1] * math.prod(max_abs_values)
    dtype = (
        np.float32
        if product_bound < 1 << 24
        else np.float64 if product_bound < 1 << 53 else np.int64
    )
    return left.astype(dtype), right.astype(dtype)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise inner products between the rows of two integer matrices."""
    left, right = cast_for_exact_matmul(left, right)
    return (left @ right.T).astype(np.int64)


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.int64), 2, axis=1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids * centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(
        axis=1
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[np.arange(num_clusters) % len(points)]
    for _ in range(LLOYD_STEPS):
        codes = _nearest_centroids(points, centroids)
        for code in np.unique(codes):
            centroids[code] = points[codes == code].mean(axis=0)
    return np.rint(centroids).astype(np.int64)
