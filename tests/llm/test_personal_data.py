"""Tests for PII detection and redaction against a brute-force reference. All names, addresses and numbers are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex
from pyspark.sql.functions import array_max, size
from shutterlake.llm.disclosure import DisclosurePolicy
from shutterlake.llm.personal_data import (
    PII_RECOGNIZERS,
    PiiRecognizer,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    tally,
)

CARD_NUMBER = "4111 1111-1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def normalize_entity(kind: str, value: str):
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        return value.lower()
    if kind == "ip":
        octets = tuple(map(float, value.split(".")))
        return max(octets) <= 255 and octets
    if kind == "phone":
        return 9 <= len(digits) <= 15 and digits
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0 and digits


def reference_spans(
    texts: list[str], policy: DisclosurePolicy = DisclosurePolicy()
) -> dict[str, list[tuple]]:
    def get_word_forms(word: str) -> list[str]:
        return [
            word,
            *(f"{word[:length]}*" for length in policy.stems if len(word) > length),
        ]

    spans = {}
    words = {}
    inverted_index = defaultdict(set)
    text_counts = Counter(texts)
    for text in text_counts:
        words[text] = [
            (*word.span(), word[0].lower())
            for word in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
        ]
        spans[text] = []
        for kind, pattern in PATTERNS.items():
            for match in re.finditer(pattern, text):
                if entity := normalize_entity(kind, match[0]):
                    spans[text].append((kind, *match.span(), f"[{kind.upper()}]"))
                    context_start, context_end = (
                        match.start() - policy.context,
                        match.end() + policy.context,
                    )
                    context_words = [
                        word
                        for start, end, word in words[text]
                        if context_start <= start and end <= context_end
                    ]
                    for term in [
                        None,
                        *(
                            form
                            for word in context_words
                            for form in get_word_forms(word)
                        ),
                    ]:
                        inverted_index[(kind, entity), term].add(text)
        for term in {
            form for _, _, word in words[text] for form in get_word_forms(word)
        }:
            inverted_index[None, term].add(text)

    def doc_fraction(entity, term) -> float:
        return sum(text_counts[text] for text in inverted_index[entity, term]) / len(
            texts
        )

    unsafe_terms = {
        term
        for (entity, term), matching_texts in inverted_index.items()
        if entity
        and term
        and len(matching_texts) >= policy.min_texts
        and doc_fraction(entity, None) < 1
        if math.log(
            doc_fraction(entity, term)
            / doc_fraction(entity, None)
            / doc_fraction(None, term)
        )
        >= -policy.max_disclosure * math.log(doc_fraction(entity, None))
    }
    for text, pii_spans in spans.items():
        term_spans = []
        for start, end, word in words[text]:
            if word in unsafe_terms and not any(
                pii_start <= start and end <= pii_end
                for _, pii_start, pii_end, _ in pii_spans
            ):
                stem = next(
                    (form for form in get_word_forms(word) if form not in unsafe_terms),
                    "",
                )
                term_spans.append(
                    ("generalised" if stem else "removed", start, end, stem)
                )
        pii_spans += sorted(term_spans)
    return spans


def assert_matches_brute_force(spark, docs: list[Doc]) -> Counter:
    expected = reference_spans([doc.text or "" for doc in docs])

    actual = find_personal_data(create_docs_df(spark, docs)).collect()

    assert Counter((row.doc_id, *map(tuple, row.spans)) for row in actual) == Counter(
        (doc.doc_id, *expected[doc.text or ""]) for doc in docs
    )
    return Counter(span.kind for row in actual for span in row.spans)


def test_overlapping_identifiers_and_edge_cases_match_brute_force(spark):
    fragments = [
        *"@@..-+_( ) 0 9é😀𝐀\n",
        "a@b.c",
        "A@B.c",
        "1.2.3.4",
        "255.0.001.",
        "256",
        CARD_NUMBER,
        "+1 (555) 010-0199",
        "Ωx",
    ]
    rng = random.Random(0)
    docs = [
        Doc(i, "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for i in range(600)
    ]

    kind_counts = assert_matches_brute_force(spark, docs + make_edge_case_docs())

    assert kind_counts.keys() >= {*PATTERNS, "removed"}


def test_scans_long_runs_and_many_identifiers_without_truncation(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a@b" + ".c" * 100_000,
        "é 10.0.0.1 x" * 20_000,
    ]

    result_df = find_personal_data(
        create_docs_df(
            spark, [Doc(n, f"{text}, last@example.org") for n, text in enumerate(texts)]
        )
    )

    span_stats = tally(result_df, "doc_id", size("spans"), array_max("spans.end"))
    assert span_stats.keys() == {
        (n, count, len(texts[n]) + 18) for n, count in enumerate([1, 1, 1, 2, 20_001])
    }


def test_quasi_identifiers_are_generalised_or_removed_in_all_documents(
    spark, shuffle_output_keeps_vanishing
):
    redactions = {
        "Write to Wintergreen at wg@example.org": "Write to wint* at [EMAIL]",
        "é😀 WINTERGREEN of Quoxville: WG@example.org!": "é😀 wint* of : [EMAIL]!",
        f"Quoxville at wg@example.org, {CARD_NUMBER}": " at [EMAIL], [CARD]",
        "Write to wintergreen of Quoxville, wg@example.org": "Write to wint* of , [EMAIL]",
        "Wintergreen was here": "wint* was here",
        "Copied Zanzibar +44 20 7946 0000": "Copied Zanzibar [PHONE]",
    }
    non_pii_texts = [
        None,
        "",
        *(f"Write to {generate_text(9, i)} of winter at" for i in range(200)),
    ]
    texts = [*redactions, *["Copied Zanzibar +44 20 7946 0000"] * 5, *non_pii_texts]
    docs_df = create_docs_df(spark, [Doc(i, text) for i, text in enumerate(texts)])

    redacted_df = redact_personal_data(docs_df)

    expected = [redactions.get(text, text) for text in texts]
    assert redacted_df.dtypes == docs_df.dtypes
    assert tally(redacted_df, "doc_id", "text", "n_chars", "spans") == Counter(
        (i, text, None if text is None else len(text), "extra")
        for i, text in enumerate(expected)
    )


def test_custom_recognizer_redacts_more_at_lower_threshold(spark):
    texts = [
        "blorpitis needs Fizzex",
        "Fizzex for Blorpitis",
        "Fizzex costs",
        "buy Fizzex",
        *map(str, range(60)),
    ]
    docs_df = create_docs_df(spark, [Doc(i, text) for i, text in enumerate(texts)])
    recognizers = [*PII_RECOGNIZERS, PiiRecognizer("illness", r"(?i)\bblorpitis\b")]

    lenient, strict = (
        redact_personal_data(
            docs_df, recognizers, DisclosurePolicy(max_disclosure=threshold, stems=())
        )
        .filter("doc_id = 0")
        .first()
        .text
        for threshold in (0.81, 0.79)
    )

    # The illness carries 5 bits of information. Half of the drug's mentions co-occur with it, so the drug discloses 4.
    assert (lenient, strict) == ("[ILLNESS] needs Fizzex", "[ILLNESS] needs ")
