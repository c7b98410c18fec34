"""Tests for quality statistics against a pure-Python reference, and for robust estimates with injected outliers."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from shutterlake.llm.corpus import read_table, write_working_table
from shutterlake.llm.outliers import chi_square_quantile, fit_mcd
from shutterlake.llm.quality import score_quality
from tests.llm.corpora import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split,
    tally,
    words,
)

CLEAN_DOCS = [Doc(i, generate_text(12 + 9 * i, i)) for i in range(80)]
# Synthetic, deliberately low-quality documents.
JUNK_DOCS = [
    Doc(100, " | ".join(words(80, "menu"))),
    Doc(101, "$$$ ".join(words(80, "symbols"))),
    Doc(102, generate_text(80, "shouting").upper()),
    Doc(103, " ".join(str(7919 * i) for i in range(80))),
    Doc(104, " ".join("".join(words(9, i)) for i in range(80))),
    Doc(105, " | ".join(words(80, "small source")), source="small"),
    Doc(106, " ".join(f"{word} {word} {word}" for word in words(20, "stutter"))),
    *(Doc(1_000 + i, " | ".join(words(80, "flood"))) for i in range(200)),
]
TABULAR_DOCS = [
    Doc(200 + i, " | ".join(words(80, i)), "de", "tables") for i in range(40)
]
RARE_LANGUAGE_DOC = Doc(300, " | ".join(words(80, "rare language")), "xx")
REPETITIVE_DOCS = [
    Doc(400, "a b\n\na b\n \na b \n \na b\r\na b"),
    Doc(401, " ".join([*words(5, 1), *words(40, 2), *words(5, 1)])),
    Doc(402, " ".join([*words(5, 1), *words(39, 2), *words(5, 1)])),
]
DOCS = [
    *CLEAN_DOCS,
    *JUNK_DOCS,
    *TABULAR_DOCS,
    RARE_LANGUAGE_DOC,
    *REPETITIVE_DOCS,
    *make_edge_case_docs(),
]


@pytest.fixture(scope="module")
def judged(spark):
    return write_working_table(score_quality(create_docs_df(spark, DOCS)))


def plain_statistics(doc: Doc) -> tuple:
    tokens = split(doc.text)
    lines = [line for line in (doc.text or "").split("\n") if split(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", doc.text or ""))
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        doc.doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference(judged):
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]

    assert tally(judged, *columns) == Counter(map(plain_statistics, DOCS))
    assert judged.filter("base_failed AND kept").isEmpty()


def test_rejects_outliers_and_keeps_documents_typical_of_their_group(judged):
    kept_ids = {row.doc_id for row in judged.filter("kept").collect()}

    assert kept_ids >= {doc.doc_id for doc in [*CLEAN_DOCS, *TABULAR_DOCS]} | {
        None,
        401,
        9006,
        9007,
        9008,
        9009,
        9010,
    }
    assert kept_ids.isdisjoint(doc.doc_id for doc in [*JUNK_DOCS, RARE_LANGUAGE_DOC])
    assert judged.filter("NOT base_failed AND distance IS NULL").isEmpty()


def test_rejects_multivariate_outlier(spark):
    def make_doc(doc_id: int, n_capitals: int, n_periods: int) -> Doc:
        tokens = [
            word + "." * (i < n_periods) for i, word in enumerate(words(1_000, doc_id))
        ]
        return Doc(
            doc_id,
            " ".join(
                word.title() if i < n_capitals else word
                for i, word in enumerate(tokens)
            ),
        )

    # Capital and period counts are correlated in every document but the last, whose counts are individually typical.
    docs = [make_doc(i, 40 + 2 * i, 40 + 2 * i) for i in range(100)] + [
        make_doc(100, 110, 170)
    ]

    assert tally(
        score_quality(create_docs_df(spark, docs)).filter("NOT kept"), "doc_id"
    ).keys() == {(100,)}


def test_distance_changes_smoothly_with_source_size(spark):
    tabular_docs = [
        Doc(n, doc.text, source=str(size))
        for size in (29, 30, 31)
        for n, doc in enumerate(TABULAR_DOCS[:size], 1_000)
    ]
    docs = [*(Doc(i, generate_text(80, i)) for i in range(300)), *tabular_docs]

    first_doc_rows = (
        score_quality(create_docs_df(spark, docs)).filter("doc_id = 1000").collect()
    )

    min_distance, median_distance, max_distance = sorted(
        row.distance for row in first_doc_rows
    )
    assert max_distance < 1.05 * median_distance < 1.05**2 * min_distance


def test_mcd_matches_exhaustive_subset_search(spark):
    rng = np.random.default_rng(3)
    rows = np.vstack(
        [
            rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 9),
            [[2, -2], [-3, 2], [9, 9]],
        ]
    )
    best_subset = min(
        map(np.array, combinations(rows, 9)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )
    points_df = spark.createDataFrame(
        pa.Table.from_pylist([{"pool": "all", "x": x} for x in rows])
    )

    (model,) = fit_mcd(points_df, 2, support=0.75).collect()

    product = np.reshape(model.precision, (2, 2)) @ np.cov(best_subset.T)
    assert model.center == pytest.approx(best_subset.mean(axis=0))
    assert product / product[0, 0] == pytest.approx(np.eye(2), abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers_per_pool(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 240.0], [240.0, 400.0]])
    centers = {"near": [0, 0], "far": [900, -300]}
    pools = {
        pool: center
        + np.vstack(
            [
                rng.multivariate_normal([0, 0], covariance, 4_000),
                rng.normal(90, 3, (1_000, 2)),
            ]
        )
        for pool, center in centers.items()
    }
    pools["small"] = np.zeros((9, 2))
    points = pa.Table.from_pylist(
        [{"pool": pool, "x": x} for pool, rows in pools.items() for x in rows]
    )

    models = fit_mcd(
        write_working_table(spark.createDataFrame(points)), 2, support=0.75, min_rows=10
    ).collect()

    assert {model.pool for model in models} == centers.keys()
    for model in models:
        estimated_cov = np.linalg.inv(np.reshape(model.precision, (2, 2)))
        assert model.center == pytest.approx(centers[model.pool], abs=2)
        assert estimated_cov[0, 1] / estimated_cov[0, 0] == pytest.approx(0.6, abs=0.07)
        assert 400 < estimated_cov[0, 0] < 700


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(7, 0.999) == pytest.approx(24.322, abs=1e-3)
