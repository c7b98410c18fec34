"""Exact cross-products of integer columns, computed from popcounts of their bit planes.

After subtracting its minimum, a column is a weighted sum of a few bit planes, each packing 64 rows per word. The dot
product of two columns is then the sum, over all pairs of planes, of the popcount of their bitwise AND, weighted by a
power of two (O'Neil and Quass, 1997).
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64
# Maximum number of words to AND at once, so that a tile fits in the CPU cache.
TILE_WORDS = 1 << 16


def cross_products(values: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A`` in arbitrary-precision integers, where ``A`` is ``values`` with a column of ones prepended.

    The first row of the result holds the row count and the column sums. ``values`` must have at least one row.
    """
    column_mins = values.min(axis=0)
    planes = to_bit_planes(
        np.column_stack([np.ones(len(values), np.int64), values - column_mins])
    )
    num_cols = planes.shape[1]

    products = np.zeros((num_cols, num_cols), object)
    for exponent in range(2 * len(planes) - 1):
        counts = np.zeros((num_cols, num_cols), np.int64)
        for low_bit in range(max(0, exponent - len(planes) + 1), exponent // 2 + 1):
            popcounts = _count_shared_bits(planes[low_bit], planes[exponent - low_bit])
            counts += popcounts if 2 * low_bit == exponent else popcounts + popcounts.T
        products += counts.astype(object) << exponent

    # Undo the shift: each original column is the shifted column plus a multiple of the column of ones.
    shift = np.array([0, *column_mins.tolist()], object)
    products += np.outer(products[:, 0], shift)
    return products + np.outer(shift, products[0])


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack non-negative ``values`` into bit planes of 64-bit words, indexed by bit, column and word."""
    columns = np.zeros(
        (values.shape[1], -(-len(values) // WORD_BITS) * WORD_BITS),
        np.min_scalar_type(values.max()),
    )
    columns[:, : len(values)] = values.T
    bits = range(int(values.max()).bit_length())
    return np.array([np.packbits(columns >> bit & 1, axis=1) for bit in bits]).view(
        np.uint64
    )


def _count_shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    step = max(1, TILE_WORDS // right.size)
    tiles = (
        left[start : start + step, None] & right for start in range(0, len(left), step)
    )
    return np.concatenate(
        [np.bitwise_count(tile).sum(axis=2, dtype=np.uint32) for tile in tiles]
    ).astype(np.int64)
