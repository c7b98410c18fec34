"""Tests for benchmark decontamination and the positional index, checked against brute-force scans."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import array_join

from shutterlake.llm.decontamination import drop_contaminated, find_contamination
from shutterlake.llm.postings import PositionalIndex
from tests.llm.corpora import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    tally,
    words,
)

QUESTION = words(30, "question")
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, ", ".join(QUESTION[10:]).title()),
    (10, "Two words"),
    (11, "la " * 20),
    (12, "École"),
    (13, "one"),
    (13, "one"),
    (14, "?!"),
    (15, None),
    (16, generate_text(14, "repeated row")),
    (None, generate_text(20, "no id")),
]


def terms(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def plain_overlap(doc: Doc) -> tuple:
    items_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        for start in range(max(len(terms(text)) - 12, 1) if terms(text) else 0):
            items_by_ngram.setdefault(terms(text)[start : start + 13], set()).add(
                item_id
            )
    tokens = terms(doc.text)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, items_by_ngram)):
        for start in range(len(tokens) - size + 1):
            if tokens[start : start + size] in items_by_ngram:
                hit_positions.update(range(start, start + size))
                item_ids |= items_by_ngram[tokens[start : start + size]]
    joined_ids = ",".join(sorted(map(str, item_ids - {None})))
    return (
        doc.doc_id,
        len(tokens),
        len(hit_positions),
        joined_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


def test_contamination_matches_brute_force_despite_shuffle_output_loss(
    spark, shuffle_output_keeps_vanishing
):
    docs = [
        *make_edge_case_docs(),
        Doc(1, "-\n_".join(QUESTION)),
        Doc(2, " ".join(QUESTION[:12] + ["other"] + QUESTION[13:25])),
        Doc(3, " ".join(QUESTION[:13] + words(247, 3))),
        Doc(4, " ".join(QUESTION[:13] + words(248, 4))),
        Doc(5, "école ÉCOLE"),
        Doc(6, " ".join(QUESTION[::-1])),
    ]

    result = find_contamination(
        create_docs_df(spark, docs),
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string"),
    )

    expected = Counter(map(plain_overlap, docs))
    assert (
        tally(
            result,
            "doc_id",
            "n_words",
            "n_hit",
            array_join("items", ","),
            "contaminated",
        )
        == expected
    )
    assert {
        (3, 260, 13, "2", True),
        (4, 261, 13, "2", False),
        (5, 2, 1, "12", True),
    } <= expected.keys()


def test_drops_only_contaminated_rows(spark):
    docs_df = create_docs_df(spark, make_edge_case_docs())

    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )

    assert clean_df.dtypes == docs_df.dtypes
    assert tally(clean_df, *Doc._fields) == Counter(
        doc for doc in make_edge_case_docs() if not plain_overlap(doc)[-1]
    )


def test_proximity_search_applies_slop_relative_to_rarest_term(spark):
    rng = random.Random(0)
    texts = [rng.choices("abcde", [16, 8, 4, 2, 1], k=40) for _ in range(30)]
    phrases = [list("cae"), list("dbbac"), list("e"), list("az")]
    term_counts = Counter(term for text in texts for term in text)
    expected = Counter()
    for phrase in phrases:
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: term_counts[phrase[offset]]
        )
        for doc_id, text in enumerate(texts):
            for start in (
                pos - rarest_offset
                for pos, term in enumerate(text)
                if term == phrase[rarest_offset]
            ):
                if all(
                    term in text[max(pos - 1, 0) : max(pos + 2, 0)]
                    for pos, term in enumerate(phrase, start)
                ):
                    expected["".join(phrase), doc_id, start] += 1

    index = PositionalIndex.build(
        create_docs_df(spark, [Doc(n, " ".join(text)) for n, text in enumerate(texts)])
    )
    matches = index.search(
        spark.createDataFrame([(phrase,) for phrase in phrases], "terms array<string>"),
        slop=1,
    )

    assert (
        tally(
            matches.join(index.documents(), "doc"),
            array_join("terms", ""),
            "doc_id",
            "start",
        )
        == expected
    )
    assert {phrase for phrase, _, _ in expected} == {"cae", "dbbac", "e"}
