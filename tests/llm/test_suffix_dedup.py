"""Tests for byte-level deduplication and BWT merging, checked against brute-force window counts and suffix sorting."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size
from shutterlake.llm.arrays import unpack_binary
from shutterlake.llm.burrows_wheeler import MergedBWT, transform
from shutterlake.llm.suffix_dedup import PartitionConfig, remove_repeated_bytes
from tests.llm.corpora import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    tally,
)

STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=14).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def compute_bwt(strings: list[bytes]) -> np.ndarray:
    return transform(*unpack_binary(pa.array(strings)))


@given(SHARDS)
def test_merged_bwt_equals_bwt_of_all_strings(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (s[i:], n, s[i - 1] + 1 if i else 0)
        for n, s in enumerate(strings)
        for i in range(len(s) + 1)
    )

    merged = MergedBWT([compute_bwt(shard) for shard in shards], depth=16)

    assert merged.symbols[merged.interleave].tolist() == [
        prev_symbol for _, _, prev_symbol in suffixes
    ]
    for lcp_bound, (left, right) in zip(merged.common[1:], pairwise(suffixes)):
        assert (
            lcp_bound <= len(os.path.commonprefix([left[0], right[0]])) <= 2 * lcp_bound
        )


@given(SHARDS, st.integers(1, 9))
def test_merged_bwt_finds_exactly_the_repeated_windows(shards, depth):
    strings = [string for shard in shards for string in shard]
    windows = [string[i : i + depth] for string in strings for i in range(len(string))]

    merged = MergedBWT([compute_bwt(shard) for shard in shards], depth)

    expected = [
        offset
        for offset, window in enumerate(windows)
        if len(window) == depth and windows.count(window) > 1
    ]
    assert (
        merged.repeats(np.array([len(string) for string in strings])).tolist()
        == expected
    )


def reference_suffix_dedup(docs: list[Doc], length: int) -> Counter:
    texts = [(doc.text or "").encode() for doc in docs]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = Counter()
    for doc, text in zip(docs, texts):
        keep_mask = bytearray([1]) * len(text)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        num_spans = len(re.findall(b"\0+", keep_mask))
        results[
            doc.doc_id,
            len(text),
            keep_mask.count(0),
            num_spans,
            bytes(compress(text, keep_mask)),
        ] += 1
    return results


def run_suffix_dedup(spark, docs: list[Doc], *args) -> Counter:
    result_df = remove_repeated_bytes(create_docs_df(spark, docs), *args)
    return tally(result_df, "doc_id", "size", "removed", size("spans"), "kept")


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=2_000))
    docs = [
        *make_edge_case_docs(),
        *(Doc(n, f"{n}{letters[:399]}{n}-{n}{letters[500:900]}{n}") for n in (1, 2)),
        Doc(3, letters[1_000:1_300]),
        Doc(4, letters[1_300:1_600]),
        Doc(5, letters[1_000:1_600]),
        Doc(6, f"{generate_text(90, 'twice')} and {generate_text(90, 'twice')}"),
        *(
            Doc(
                10 + n,
                f"{generate_text(n, n)} {generate_text(120, 'passage')} {generate_text(50, -n)}",
            )
            for n in range(1, 30)
        ),
    ]

    assert run_suffix_dedup(spark, docs) == reference_suffix_dedup(docs, 400)


def test_periodic_texts_match_brute_force(spark):
    rng = random.Random(1)

    def make_periodic_text(period: int) -> str:
        unit = "".join(rng.choices(string.printable, k=period))
        return (unit * 1_500)[
            : rng.choice([399 + period, 400 + period, rng.randint(401, 1_500)])
        ]

    texts = ["ab" * 300, "z" * 401, *map(make_periodic_text, range(1, 401))]
    docs = [Doc(i, text) for i, text in enumerate(texts)]

    assert run_suffix_dedup(spark, docs) == reference_suffix_dedup(docs, 400)


@pytest.mark.parametrize("length", [1, 60])
def test_small_buckets_and_skewed_anchors_match_brute_force(spark, length):
    rng = random.Random(length)
    passages = [
        "".join(rng.choices("abé", k=rng.randint(20, 70))) for _ in range(12)
    ] + ["ab" * 50]
    docs = [
        Doc(n, "".join(rng.choice(passages)[rng.randrange(9) :] for _ in range(n % 7)))
        for n in range(150)
    ]
    docs.append(Doc(999, "abxa"))
    config = PartitionConfig(
        bucket_bytes=2_000,
        shards_per_bucket=3,
        max_shard_bytes=500,
        max_anchor_bytes=400,
    )

    assert run_suffix_dedup(spark, docs, length, config) == reference_suffix_dedup(
        docs, length
    )
