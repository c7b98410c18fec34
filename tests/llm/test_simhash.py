"""Tests for SimHash grouping and Hamming search, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from shutterlake.llm import hamming
from shutterlake.llm.corpus import write_working_table
from shutterlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    split,
    tally,
    words,
)


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    tokens = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split(text)
    ]
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hash_counts = Counter(
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))
    )


@pytest.fixture(scope="module")
def corpus():
    """Return documents, including a chain of one-word edits, with their fingerprints, groups and component IDs."""
    docs, tokens = make_edge_case_docs(), words(900, "chain")
    for n in range(40):
        tokens[n * 20] = f"edit{n}"
        docs.append(Doc(500 - n, " ".join(tokens)))
    docs += [Doc(n, " ".join(words(30, n % 20))) for n in range(60)]
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    groups = [frozenset([index]) for index in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            merged = groups[left] | groups[right]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    assert any(
        hamming_distance(fingerprints[i], fingerprints[j]) > 2
        for group in groups
        for i, j in combinations(group, 2)
    )
    component_ids = [
        min((docs[i].doc_id for i in group if docs[i].doc_id is not None), default=None)
        for group in groups
    ]
    return docs, fingerprints, groups, component_ids


def test_groups_match_brute_force(spark, corpus):
    docs, fingerprints, _, component_ids = corpus

    actual = tally(
        find_near_duplicate_groups(create_docs_df(spark, docs)),
        "doc_id",
        "fingerprint",
        "component_id",
    )

    assert actual == Counter(
        zip((doc.doc_id for doc in docs), fingerprints, component_ids)
    )


def test_keeps_exactly_one_row_per_group(spark, corpus):
    docs, _, groups, component_ids = corpus
    docs_df = create_docs_df(spark, docs)

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    assert tally(deduplicated_df, "doc_id", "owner") == Counter(
        (doc_id, "extra") for _, doc_id in set(zip(groups, component_ids))
    )


@pytest.mark.parametrize("distance, partitions", [(2, None), (2, 2), (1, 1), (5, 4)])
def test_finds_all_pairs_among_skewed_and_correlated_codes(spark, distance, partitions):
    rng = random.Random(distance)
    center = rng.getrandbits(64)
    skewed_codes = {
        center ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(0, 6)))
        for _ in range(2_000)
    }
    correlated_codes = {rng.getrandbits(32) * (2**32 + 1) for _ in range(150)}
    codes = sorted(
        map(
            signed,
            skewed_codes
            | correlated_codes
            | {code ^ 1 << rng.randrange(64) for code in correlated_codes},
        )
    )
    assert len(skewed_codes) > hamming.SALT_BUCKET_SIZE

    codes_df = write_working_table(spark.createDataFrame(np.array(codes), "code long"))
    actual = tally(
        hamming.find_hamming_pairs(codes_df, distance, partitions), "src", "dst"
    )

    assert actual == Counter(
        pair for pair in combinations(codes, 2) if hamming_distance(*pair) <= distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(4, 5, 50)).cumsum(axis=1)

    thresholds, total_cost = hamming.allocate_thresholds(
        [list(partition_costs) for partition_costs in costs], distance=3
    )

    valid_allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    assert total_cost == pytest.approx(
        np.min(
            [
                costs[range(4), allocation].sum(axis=0)
                for allocation in valid_allocations
            ],
            axis=0,
        )
    )
    assert total_cost == pytest.approx(
        np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(axis=(0, 1))
    )
    assert ((thresholds + 1).sum(axis=0) == 4).all()


def test_code_skips_partition_where_it_is_a_hot_key():
    flip_masks = [np.array([0]), np.array([1, 2, 4])]
    skewed = hamming.BitPartition(
        np.int64(7), flip_masks, np.array([5]), np.array([10**6]), 1.0
    )
    uniform = hamming.BitPartition(
        np.int64(7), flip_masks, np.array([]), np.array([]), 1.0
    )

    thresholds, _ = hamming.allocate_thresholds(
        [partition.costs(np.array([5, 2])) for partition in (skewed, uniform)],
        distance=1,
    )

    assert thresholds.T.tolist() == [[-1, 1], [0, 0]]


def test_correlated_bits_share_a_partition():
    cluster_ids = np.arange(64) % 4

    groups = hamming.group_correlated_bits(
        np.where(cluster_ids[:, None] == cluster_ids, -0.9, 0.1), 4
    )

    assert sorted(groups) == [list(range(first_bit, 64, 4)) for first_bit in range(4)]


def test_partition_count_decreases_as_code_count_grows():
    assert [
        hamming.choose_partition_count(num_codes, 2) for num_codes in (0, 10**6, 10**10)
    ] == [3, 3, 2]
