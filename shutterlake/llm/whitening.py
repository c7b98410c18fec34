"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Tasks compute exact cross-product sums with :mod:`shutterlake.llm.bit_planes`, and Spark aggregates them as decimals.
The matrix is centered in integer arithmetic, so the covariance loses no precision when the mean is large and does not
depend on partitioning. Only this matrix, whose size depends only on the dimensions, is collected to the driver.

Input rows have a ``vec_id`` and an ``embedding``; other columns are ignored. A row is dropped if its vector is null or
has a component that is null, non-finite, or beyond ``MAX_VALUE`` once scaled to the grid. Shorter vectors, including
empty ones, are zero-padded. Ids are passed through and may be null or duplicated. Rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterlake.llm.batches import arrow_schema
from shutterlake.llm.bit_planes import cross_products
from shutterlake.llm.vectors import (
    QuantizationGrid,
    is_within_limit,
    iter_vector_slices,
)

DEFAULT_GRID = QuantizationGrid(scale=64, offset=1_000_000)
NUM_COMPONENTS = 32
# The sum of squares of ten trillion values of this size still fits in a 38-digit decimal.
MAX_VALUE = 1 << 41

WHITENED_FIELDS = "vec_id long, whitened array<double>, deviation long"


@dataclass(frozen=True)
class WhiteningModel:
    """The ``count`` and ``sums`` of the fitted vectors, with their top principal ``axes`` and ``variances``."""

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        components: int = NUM_COMPONENTS,
        grid: QuantizationGrid = DEFAULT_GRID,
    ) -> WhiteningModel:
        """Compute the top ``components`` principal axes of all valid rows, in descending order of variance.

        Zero-variance axes cannot be scaled and are dropped, so fewer than two distinct vectors produce no axes. The
        sign of each axis is chosen so that its largest-magnitude entry is positive.
        """
        vectors = _filter_valid_vectors(embeddings, grid)
        dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
        moments = _sum_symmetric_matrices(
            vectors, grid, dimensions, cross_products, dimensions + 1, "decimal(38, 0)"
        )
        moments = np.frompyfunc(int, 1, 1)(moments)
        count, sums = moments[0, 0], moments[0, 1:]
        covariance = (
            (count * moments[1:, 1:] - np.outer(sums, sums)) / max(count, 1) ** 2
        ).astype(np.float64)

        variances, axes = np.linalg.eigh(covariance)
        tolerance = variances.max(initial=0) * dimensions * np.finfo(np.float64).eps
        top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
        return cls(
            grid,
            count,
            sums,
            float(covariance.trace()),
            variances[top_indices],
            axes[:, top_indices] * signs,
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``whitened`` and ``deviation`` for each valid row.

        Vectors must not be longer than the fitted ones. The deviation is the squared distance from the mean, multiplied
        by the squared count to make it an integer. It is exact, or null if it overflows 64 bits.
        """
        schema = arrow_schema(WHITENED_FIELDS)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_vector_slices(batches, len(self.sums)):
                values = self.grid.matrix(batch["embedding"], len(self.sums))
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(
                    self.variances
                )
                whitened = pa.ListArray.from_arrays(
                    offsets, self._project(values).ravel()
                )
                yield pa.record_batch(
                    [batch["vec_id"], whitened, self._deviations(values)], schema=schema
                )

        return _filter_valid_vectors(embeddings, self.grid).mapInArrow(
            whiten, WHITENED_FIELDS
        )

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute error between the whitened covariance and the identity; 0 if no row is valid."""

        def compute_moments(values: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([np.ones(len(values)), self._project(values)])
            return augmented.T @ augmented

        num_components = len(self.variances)
        vectors = _filter_valid_vectors(embeddings, self.grid)
        moments = _sum_symmetric_matrices(
            vectors,
            self.grid,
            len(self.sums),
            compute_moments,
            num_components + 1,
            "double",
        ).astype(np.float64)
        if not moments[0, 0]:
            return 0.0
        means = moments / moments[0, 0]
        return float(
            np.abs(
                means[1:, 1:]
                - np.outer(means[0, 1:], means[0, 1:])
                - np.eye(num_components)
            ).max(initial=0)
        )

    def _from_mean(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values minus the floor of the mean, and the remainder of ``sums`` divided by ``count``."""
        count = max(self.count, 1)
        return values - (self.sums // count).astype(np.int64), (
            self.sums % count
        ).astype(np.int64)

    def _project(self, values: np.ndarray) -> np.ndarray:
        differences, remainder = self._from_mean(values)
        return (differences - remainder / max(self.count, 1)) @ (
            self.axes / np.sqrt(self.variances)
        )

    def _deviations(self, values: np.ndarray) -> pa.Array:
        """Compute deviations exactly modulo 2**64, using a floating-point estimate to detect and null out overflows."""
        differences, remainder = self._from_mean(values)
        exact, estimate = (
            ((count * differences - remainder) ** 2).sum(axis=1)
            for count in (self.count, float(self.count))
        )
        return pa.array(exact, mask=(exact < 0) | (estimate > 1.5 * 2**63))


def _filter_valid_vectors(embeddings: DataFrame, grid: QuantizationGrid) -> DataFrame:
    vectors = embeddings.select(embeddings["vec_id"].cast("long"), "embedding")
    return vectors.filter(is_within_limit(vectors["embedding"], MAX_VALUE / grid.scale))


def _sum_symmetric_matrices(
    vectors: DataFrame,
    grid: QuantizationGrid,
    dimensions: int,
    matrix_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
    value_type: str,
) -> np.ndarray:
    """Sum the symmetric matrices that ``matrix_fn`` returns for each batch. Each task emits one partial sum."""
    schema_ddl = f"cell long, value {value_type}"
    schema = arrow_schema(schema_ddl)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            matrix_fn(grid.matrix(batch["embedding"], dimensions))
            for batch in iter_vector_slices(batches, dimensions)
        )
        upper_triangle = sum(matrices, np.zeros((size, size), object))[
            np.triu_indices(size)
        ]
        nonzero_cells = np.flatnonzero(upper_triangle)
        yield pa.record_batch(
            [nonzero_cells, upper_triangle[nonzero_cells].tolist()], schema=schema
        )

    cell_sums_df = (
        vectors.select("embedding")
        .mapInArrow(sum_partition, schema_ddl)
        .groupBy("cell")
        .agg(F.sum("value").alias("sum"))
    )
    cell_sums = cell_sums_df.toArrow()
    total = np.zeros((size, size), object)
    rows, columns = (
        indices[cell_sums["cell"].to_numpy()] for indices in np.triu_indices(size)
    )
    total[rows, columns] = total[columns, rows] = cell_sums["sum"].to_pylist()
    return total
