"""Tests for hard negative mining and the multi-index, checked against brute-force pairwise scoring."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product
from operator import mul

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, explode

from shutterlake.llm import multi_index
from shutterlake.llm.cells import Codebooks, inner_products, multi_sequence
from shutterlake.llm.hard_negatives import DEFAULT_GRID, mine_hard_negatives
from shutterlake.llm.multi_index import IndexConfig, MultiIndex
from tests.llm.corpora import Vector, tally, make_invalid_vectors, create_embeddings_df

SCORES = arrays(np.int64, st.integers(1, 6), elements=st.integers(-4, 4))
POINTS = arrays(
    np.int64,
    st.tuples(st.integers(1, 12), st.integers(1, 5)),
    elements=st.integers(-300, 300),
)


@given(SCORES, SCORES, st.integers(-9, 9), st.sampled_from([1, 2**59]))
def test_multi_sequence_yields_cells_by_descending_sum_down_to_min_score(
    first, second, min_score, scale
):
    sums = [a + b for a, b in product(first, second)]
    order = sorted(range(len(sums)), key=lambda cell: -sums[cell])

    assert list(multi_sequence(scale * first, scale * second)) == order
    assert list(multi_sequence(scale * first, scale * second, scale * min_score)) == [
        c for c in order if sums[c] >= min_score
    ]


@given(st.integers(0, 70_000), st.integers(1, 20), st.integers(2, 40))
def test_probe_waves_cover_each_cell_once_and_respect_growth_limit(
    num_cells, first_wave_cells, growth
):
    starts, ends = zip(
        *IndexConfig(first_wave_cells=first_wave_cells, wave_growth=growth).waves(
            num_cells
        )
    )

    assert (
        starts == (0, *ends[:-1])
        and ends[0] <= first_wave_cells
        and ends[-1] == max(num_cells, 1)
    )
    assert all(
        start < end <= growth * (start + 1) for start, end in zip(starts[1:], ends[1:])
    )


@given(POINTS, st.integers(1, 4))
def test_scores_are_within_cell_bounds(points, codebook_size):
    codebooks = Codebooks.fit(points, codebook_size)
    cells, distances = codebooks.assign(points)
    codes = np.divmod(cells, codebook_size)
    radii = np.zeros((2, codebook_size))
    for subspace in (0, 1):
        np.maximum.at(radii[subspace], codes[subspace], distances[subspace])

    lower, upper = (
        bound[:, 0, codes[0]] + bound[:, 1, codes[1]]
        for bound in codebooks.bounds(points, radii)
    )

    assert (lower <= points @ points.T).all() and (points @ points.T <= upper).all()


@pytest.mark.parametrize("component", [2_895, 2**12 + 1, -(2**26) - 1, 2**29 + 1])
def test_inner_products_are_exact_beyond_floating_point_precision(component):
    vectors = np.array([[component, 3], [component, 2]])

    assert (inner_products(vectors, vectors) - component**2).tolist() == [
        [9, 6],
        [6, 4],
    ]


def reference_triplets(
    vectors: list[Vector], anchor_stride: int, window: tuple[int, int] = (30, 90)
) -> Counter:
    rows = [
        (vec_id, label, [math.floor(256 * c) for c in embedding])
        for vec_id, embedding, label in vectors
    ]
    triplets = Counter()
    for anchor_id, anchor_label, x in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (-sum(map(mul, x, y)), vec_id, label)
            for vec_id, label, y in rows
            if vec_id != anchor_id
        )
        negatives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, label in ranked
            if label != anchor_label
        ]
        for negated_score, positive_id, _ in [
            entry for entry in ranked if entry[2] == anchor_label
        ][:5]:
            in_window = [
                entry
                for entry in negatives
                if -window[0] * negated_score
                <= 100 * entry[1]
                <= -window[1] * negated_score
            ]
            triplets.update(
                (anchor_id, positive_id, rank, vec_id, -negated_score, score)
                for rank, (vec_id, score) in enumerate(in_window[:10], 1)
            )
    return triplets


def run_hard_negative_mining(
    spark, vectors: list[Vector], anchor_stride: int, **options
) -> Counter:
    embeddings_df = create_embeddings_df(spark, vectors)
    return tally(
        mine_hard_negatives(
            embeddings_df,
            embeddings_df.filter(col("vec_id") % anchor_stride == 0),
            **options,
        ),
        "*",
    )


def test_ties_duplicates_and_invalid_rows_match_brute_force_across_waves_and_blocks(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    grid_points = (rng.integers(-3, 4, (400, 5)) / 256).tolist()
    valid_rows = [
        Vector(n - 50, grid_points[0] if n % 3 == 0 else vector, n % 4)
        for n, vector in enumerate(grid_points)
    ]
    valid_rows += [
        Vector(500, []),
        Vector(510, [0.02]),
        Vector(520, grid_points[1], 7),
        Vector(530, [1.0] * 5, 8),
    ]
    valid_rows += [Vector(540, [-1.0] * 5, 8)]
    ignored_rows = [
        *make_invalid_vectors(5),
        *valid_rows[:9],
        Vector(None, grid_points[2]),
        Vector(600, grid_points[3], None),
    ]
    ignored_rows += [Vector(10, grid_points[4], 99)]
    config = IndexConfig(
        sample_values=500,
        cell_rows=10,
        shard_values=120,
        first_wave_cells=2,
        wave_growth=5,
    )
    monkeypatch.setattr(multi_index, "TILE", 16)

    assert run_hard_negative_mining(
        spark, valid_rows + ignored_rows, 10, layout=config
    ) == reference_triplets(valid_rows, 10)


def test_search_prunes_most_cells_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    angles = rng.integers(0, 12, (3_000, 2)) * math.tau / 12
    points = np.stack([np.cos(angles), np.sin(angles)], axis=2).reshape(
        -1, 4
    ) + rng.normal(0, 0.01, (3_000, 4))
    vectors = [Vector(i, point, i % 3) for i, point in enumerate(points.tolist())]
    original_scan = MultiIndex._scan
    scanned_fractions = []

    def scan_spy(index, probes_df, *args):
        probed_cells_df = probes_df.select(
            "query", explode("cells").alias("cell")
        ).distinct()
        scanned_fractions.append(
            probed_cells_df.join(index.rows, "cell").count() / (30 * len(vectors))
        )
        return original_scan(index, probes_df, *args)

    monkeypatch.setattr(MultiIndex, "_scan", scan_spy)

    actual = run_hard_negative_mining(
        spark,
        vectors,
        100,
        layout=IndexConfig(cell_rows=4, first_wave_cells=16, wave_growth=4),
    )

    assert actual == reference_triplets(vectors, 100)
    assert sum(scanned_fractions) / 2 < 0.25


def test_only_hot_shards_are_replicated(spark, monkeypatch):
    points = np.random.default_rng(3).normal(0, 1, (200, 2)).tolist()
    embeddings_df = create_embeddings_df(
        spark, [Vector(i, point) for i, point in enumerate(points)]
    )
    index = MultiIndex.build(
        embeddings_df, DEFAULT_GRID, IndexConfig(cell_rows=10, shard_values=60)
    )
    probes_df = spark.range(205).selectExpr(
        "id AS query", "if(id < 200, 0L, 1L) AS shard", "array(0) AS cells"
    )

    def report_group_sizes(directory, k, same_label, rows, queries):
        return {
            "query": queries["shard"][:1],
            "window": [0],
            "id": [len(rows)],
            "score": [len(queries)],
        }

    monkeypatch.setattr(multi_index, "_best_hits", report_group_sizes)

    groups = (
        index._scan(probes_df, 1, True)
        .toDF("shard", "window", "rows", "queries")
        .collect()
    )

    assert Counter(group.shard for group in groups) == {0: 10, 1: 1}
    assert (
        sum(group.queries for group in groups) == 205
        and max(group.queries for group in groups) < 40
    )
    shard_sizes = dict(index.rows.groupBy("shard").count().collect())
    assert all(group.rows == shard_sizes[group.shard] for group in groups)


def test_custom_window_matches_brute_force_despite_shuffle_output_loss(
    spark, shuffle_output_keeps_vanishing
):
    points = np.random.default_rng(2).normal(0, 300, (60, 3)).tolist()
    vectors = [Vector(i, point, i % 2) for i, point in enumerate(points)]

    assert run_hard_negative_mining(
        spark, vectors, 5, window=(-50, 100)
    ) == reference_triplets(vectors, 5, (-50, 100))


@pytest.mark.parametrize(
    "vectors", [make_invalid_vectors(3), [Vector(0, [1.0]), Vector(1, [0.5])]]
)
def test_returns_no_triplets_for_too_few_rows(spark, vectors):
    assert not run_hard_negative_mining(spark, vectors, 1)
