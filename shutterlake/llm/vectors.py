"""Quantize embeddings to integer vectors so that sums and products are exact."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, greatest, lit

VALUES_PER_SLICE = 1 << 19


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each component ``c`` to ``floor(scale * c) + offset``."""

    scale: int
    offset: int = 0

    def matrix(
        self, vectors: pa.Array | pa.ChunkedArray, dimensions: int
    ) -> np.ndarray:
        """Return a quantized matrix with one row per vector. Shorter vectors are zero-padded before quantization."""
        is_present = (
            np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        values = np.zeros(is_present.shape)
        values[is_present] = pc.list_flatten(vectors).to_numpy()
        return np.floor(self.scale * values).astype(np.int64) + self.offset


def max_abs_component(vector: Column) -> Column:
    """Return the largest absolute value in the vector, or zero if it has no values."""
    return greatest(array_max(vector), -array_min(vector), lit(0.0))


def is_within_limit(vector: Column, limit: Column | float) -> Column:
    """Return true if every component is a number with an absolute value below ``limit``, otherwise false or null."""
    # array_contains returns null rather than false when the value is absent and any component is null.
    return ~array_contains(vector, float("nan")) & (max_abs_component(vector) < limit)


def iter_vector_slices(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices of a few megabytes each, regardless of the number of dimensions."""
    rows_per_slice = max(1, VALUES_PER_SLICE // max(dimensions, 1))
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)
