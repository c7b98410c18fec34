"""Tests for sequence packing: lossless round trips and minimum-cost cut points."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shutterlake.llm.corpus import write_working_table
from shutterlake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from shutterlake.llm.tokens import TextEncoder, default_tokenizer
from tests.llm.corpora import Doc, create_docs_df, make_edge_case_docs, generate_text

EDGE_CASE_FRAGMENTS = [*" \n\taé7.,'\xa0 　\x1c", "  ", "Be", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(
        st.lists(
            st.lists(
                st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
            ).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_ids_match()


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_have_minimum_cost(seed):
    rng, capacity = random.Random(seed), 12
    positions = np.cumsum([0, *(rng.randint(1, 7) for _ in range(10))]).tolist()
    penalties = {position: rng.choice([0, 2, 9]) for position in positions}

    def compute_cost(cuts):
        sizes = [end - start for start, end in pairwise(cuts)]
        return (
            np.inf
            if max(sizes) > capacity
            else capacity * len(sizes) - sum(sizes) + sum(map(penalties.get, cuts))
        )

    candidates = (
        inner_cuts
        for count in range(10)
        for inner_cuts in combinations(positions[1:-1], count)
    )
    min_cost = min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )
    assert (
        compute_cost(find_optimal_cuts(positions, list(penalties.values()), capacity))
        == min_cost
    )


def test_sequences_contain_all_documents_in_order(spark, tokenizer):
    docs = make_edge_case_docs() + [
        Doc(i, generate_text(5 + 7 * i, i)) for i in range(100)
    ]
    config = PackingConfig(end_id=50_000, run_tokens=100_000)
    chunks_df = write_working_table(
        pack_documents(create_docs_df(spark, docs), default_tokenizer(), config)
    )

    sorted_chunks = sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    rebuilt_docs, token_stream = [], []
    for chunk in sorted_chunks:
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        if chunk.start == 0:
            rebuilt_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.start, chunk.length) == (len(rebuilt_docs[-1][2]), len(ids))
        assert chunk.sequence_id + chunk.offset == len(token_stream)
        rebuilt_docs[-1][2].extend(ids)
        token_stream += ids
    expected = [
        [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 50_000]
        for doc in docs
    ]
    assert Counter(map(str, rebuilt_docs)) == Counter(
        str((doc.doc_id, len(ids), ids)) for doc, ids in zip(docs, expected)
    )
    doc_order = [np.inf if doc_id is None else doc_id for doc_id, _, _ in rebuilt_docs]
    assert doc_order == sorted(doc_order)

    sequences = assemble_sequences(chunks_df, config).collect()
    for sequence in sequences:
        padding = 0 if sequence.length.bit_count() == 1 else 1024 - sequence.length
        content = token_stream[
            sequence.sequence_id : sequence.sequence_id + sequence.length
        ]
        assert sequence.length <= 1024
        assert (
            np.frombuffer(sequence.ids, "<u4").tolist() == content + [50_000] * padding
        )
    assert len(token_stream) > 0.97 * 1024 * len(sequences)


def test_cuts_at_sentence_boundaries_when_mid_sentence_penalty_is_high(
    spark, tokenizer
):
    docs = [Doc(1, "One two three four five six seven. " * 40 + "The end")]
    config = PackingConfig(
        capacity=30, within_sentence_penalty=1_000, within_sentence_step=2
    )

    chunks = (
        pack_documents(create_docs_df(spark, docs), default_tokenizer(), config)
        .orderBy("start")
        .collect()
    )

    assert {
        tokenizer.decode(np.frombuffer(chunk.ids, "<u4")[-2:]) for chunk in chunks[:-1]
    } == {" seven."}
