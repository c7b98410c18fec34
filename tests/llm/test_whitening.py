"""Tests for bit-sliced cross-products against matrix multiplication, and for whitening against an SVD of all rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from shutterlake.llm.bit_planes import cross_products
from shutterlake.llm.vectors import QuantizationGrid
from shutterlake.llm.whitening import MAX_VALUE, WhiteningModel
from tests.llm.corpora import Vector, tally, make_invalid_vectors, create_embeddings_df

SHAPES = st.tuples(st.sampled_from([1, 2, 63, 64, 65, 200]), st.integers(0, 5))


@given(
    arrays(
        np.int64,
        SHAPES,
        elements=st.integers(-MAX_VALUE, MAX_VALUE) | st.integers(-3, 3),
    )
)
def test_popcount_cross_products_are_exact(values):
    with_ones = np.column_stack([np.ones(len(values), np.int64), values]).astype(object)

    assert cross_products(values).tolist() == (with_ones.T @ with_ones).tolist()


def reference_whitening(
    vectors: list[list[float]], components: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return deviations, whitened rows and explained variance ratios, using an SVD of the centered rows."""
    x = np.array(
        [[math.floor(64 * c) + 1_000_000 for c in vector] for vector in vectors], object
    )
    centered = len(x) * x - x.sum(axis=0)
    u, singular_values, _ = np.linalg.svd(centered.astype(float), full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        (centered**2).sum(axis=1).tolist(),
        u[:, :components] * len(x) ** 0.5,
        variance_ratios[:components],
    )


def assert_close_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


def test_drops_invalid_rows_pads_short_vectors_and_keeps_duplicates(
    spark, shuffle_output_keeps_vanishing
):
    rng = np.random.default_rng(0)
    correlated = (rng.normal(size=(150, 5)) @ rng.normal(size=(5, 5))).tolist()
    valid_rows = [Vector(i, vector) for i, vector in enumerate(correlated)]
    valid_rows = [
        Vector(None, correlated[3], None),
        *valid_rows,
        valid_rows[-1],
        Vector(200, [1.5]),
        Vector(201, []),
    ]
    embeddings_df = create_embeddings_df(spark, valid_rows + make_invalid_vectors(5))
    deviations, whitened, _ = reference_whitening(
        [(vector.embedding + [0] * 5)[:5] for vector in valid_rows], 3
    )

    actual = (
        WhiteningModel.fit(embeddings_df, components=3)
        .transform(embeddings_df)
        .orderBy("vec_id")
        .collect()
    )

    assert [row[::2] for row in actual] == [
        (vector.vec_id, deviation) for vector, deviation in zip(valid_rows, deviations)
    ]
    assert_close_up_to_sign(np.array([row.whitened for row in actual]), whitened)


def test_fit_is_exactly_invariant_to_mean_offset_and_partitioning(spark):
    vectors = [
        Vector(n, vector)
        for n, vector in enumerate(
            np.random.default_rng(1).normal(size=(300, 6)).tolist()
        )
    ]

    baseline = WhiteningModel.fit(
        create_embeddings_df(spark, vectors, 1), grid=QuantizationGrid(64)
    )
    shifted = WhiteningModel.fit(
        create_embeddings_df(spark, vectors, 7),
        grid=QuantizationGrid(64, offset=10**12),
    )

    assert (
        baseline.variances.tolist() == shifted.variances.tolist()
        and baseline.axes.tolist() == shifted.axes.tolist()
    )


def test_identity_error_is_computed_on_given_dataframe(spark):
    values = np.random.default_rng(2).integers(-9, 9, (200, 4))
    train_df, doubled_df = (
        create_embeddings_df(
            spark, [Vector(0, row) for row in (scale * values).tolist()]
        )
        for scale in (1, 2)
    )

    model = WhiteningModel.fit(train_df)

    assert model.identity_error(train_df) < 1e-12 and model.identity_error(
        doubled_df
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[]], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[0.0, 0.0, 5.0], [1.0, 2.0, 5.0], [3.0, 6.0, 5.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    embeddings_df = create_embeddings_df(
        spark, [Vector(1, vector) for vector in vectors]
    )

    model = WhiteningModel.fit(embeddings_df)

    assert (
        model.explained == pytest.approx([1.0] * components)
        and model.identity_error(embeddings_df) < 1e-12
    )
    assert [len(row.whitened) for row in model.transform(embeddings_df).collect()] == [
        components
    ] * len(vectors)


def test_deviation_is_exact_within_int64_and_null_on_overflow(spark):
    max_root = math.isqrt(2**63 - 1)
    model = WhiteningModel.fit(
        create_embeddings_df(spark, [Vector(0, [0.0])]), grid=QuantizationGrid(1)
    )

    result_df = model.transform(
        create_embeddings_df(
            spark, [Vector(n, [float(n)]) for n in (max_root, max_root + 1, 2**32)]
        )
    )

    assert tally(result_df, "vec_id", "deviation").keys() == {
        (max_root, max_root**2),
        (max_root + 1, None),
        (2**32, None),
    }
