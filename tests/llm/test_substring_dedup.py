"""Tests for repeated passage removal, checked against brute-force n-gram enumeration."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from shutterlake.llm.substring_dedup import PartitionConfig, remove_repeated_passages
from tests.llm.corpora import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split,
    words,
)


def reference_substring_dedup(docs: list[Doc], length: int) -> Counter:
    ranked_docs = [
        (math.inf if doc.doc_id is None else doc.doc_id, split(doc.text))
        for doc in docs
    ]
    min_rank_by_ngram = {}
    for rank, tokens in sorted(ranked_docs):
        for i in range(len(tokens) - length + 1):
            min_rank_by_ngram.setdefault(tuple(tokens[i : i + length]), rank)
    results = Counter()
    for doc, (rank, tokens) in zip(docs, ranked_docs):
        starts = [
            i
            for i in range(len(tokens) - length + 1)
            if min_rank_by_ngram[tuple(tokens[i : i + length])] < rank
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        results[
            doc.doc_id,
            len(tokens),
            len(removed),
            " ".join(w for i, w in enumerate(tokens) if i not in removed),
        ] += 1
    return results


def run_substring_dedup(spark, docs: list[Doc], *args) -> Counter:
    rows = remove_repeated_passages(create_docs_df(spark, docs), *args).collect()
    return Counter(
        (row.doc_id, row.size, row.removed, " ".join(split(row.kept))) for row in rows
    )


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    passage = words(60, "passage")
    docs = [
        *make_edge_case_docs(),
        Doc(1, " ".join(passage * 2)),
        Doc(2, "\t\n".join(["x", *passage[:12], "x", *passage[20:33]])),
        Doc(3, " ".join(passage).upper()),
        Doc(4, "la " * 13),
        *(
            Doc(
                50 - n,
                f"{generate_text(n, n)} {generate_text(55, 'shared')} {generate_text(20, -n)}",
            )
            for n in range(1, 30)
        ),
    ]

    assert run_substring_dedup(spark, docs) == reference_substring_dedup(docs, 13)


@pytest.mark.parametrize("length, first_length, fan_out", [(13, 1, 3), (1, 4, 100)])
def test_small_blocks_with_custom_fan_out_and_window_lengths_match_brute_force(
    spark, length, first_length, fan_out
):
    rng = random.Random(length)
    docs = [
        Doc(rng.randrange(90), " ".join(rng.choices("abé", [9, 9, 1], k=n)))
        for n in range(120)
    ]

    actual = run_substring_dedup(
        spark,
        docs,
        length,
        first_length,
        PartitionConfig(block_bytes=600, fan_out=fan_out),
    )

    assert actual == reference_substring_dedup(docs, length)


def test_preserves_line_breaks_despite_shuffle_output_loss(
    spark, shuffle_output_keeps_vanishing
):
    docs = [Doc(1, "b c d"), Doc(2, "a\n\nb  c d e\tf\n")]

    rows = (
        remove_repeated_passages(create_docs_df(spark, docs), window_words=3)
        .orderBy("doc_id")
        .collect()
    )

    assert [(row.kept, row.spans) for row in rows] == [
        ("b c d", []),
        ("a\n\ne\tf\n", [(1, 4)]),
    ]


def test_corpus_without_duplicates_is_unchanged(spark):
    docs = [Doc(n, generate_text(40, n)) for n in range(5)]

    assert run_substring_dedup(spark, docs) == reference_substring_dedup(docs, 13)
