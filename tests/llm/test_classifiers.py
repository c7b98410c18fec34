"""Tests for the URL and toxicity classifiers on held-out data, and for their shared boosted trees and calibration."""

from __future__ import annotations

import math
import random
import string
from collections import Counter, defaultdict
from pathlib import PurePosixPath
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pyarrow as pa
import pytest

from shutterlake.llm.abuse_features import Lexicon, NormalizedWords
from shutterlake.llm.boosting import (
    BoostedTrees,
    BoostingParams,
    IsotonicCalibrator,
    bounded_sample,
)
from shutterlake.llm.corpus import read_table
from shutterlake.llm.toxicity import ToxicityModel
from shutterlake.llm.url_filter import SUFFIX_PRIOR, UrlModel, classify_urls
from tests.llm.corpora import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    tally,
    words,
)


def test_boosted_trees_learn_feature_interaction():
    x = np.random.default_rng(0).normal(size=(4_000, 5))
    labels = ((x[:, 0] > 0.5) ^ (x[:, 3] > -0.4)).astype(int)

    trees = BoostedTrees.fit(x[:3_000], labels[:3_000])

    assert ((trees.margins(x[3_000:]) > 0) == labels[3_000:]).mean() > 0.95


def test_stump_selects_highest_gain_split():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 20, (300, 4)).astype(float)
    labels = rng.integers(0, 2, 300)

    stump = BoostedTrees.fit(
        x, labels, BoostingParams(trees=1, depth=1, learning_rate=1)
    )

    prior_prob = 1 / (1 + math.exp(-stump.prior))

    def leaf_value(mask: np.ndarray) -> float:
        return (labels[mask] - prior_prob).sum() / (
            mask.sum() * prior_prob * (1 - prior_prob) + 1
        )

    def gain(left: np.ndarray) -> float:
        return sum(
            leaf_value(mask) * (labels[mask] - prior_prob).sum()
            for mask in (left, ~left)
        )

    best_split = max(
        (x[:, feature] <= threshold for feature in range(4) for threshold in range(20)),
        key=gain,
    )
    assert stump.margins(x) == pytest.approx(
        stump.prior
        + np.where(best_split, leaf_value(best_split), leaf_value(~best_split))
    )


def test_isotonic_calibration_matches_max_min_formula():
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 15, 200)
    labels = (rng.random(200) < scores / 15).astype(int)

    def positive_rate(low, high):
        return labels[(scores >= low) & (scores <= high)].mean()

    expected = [
        max(
            min(positive_rate(low, high) for high in range(score, 15))
            for low in range(score + 1)
        )
        for score in range(15)
    ]
    assert IsotonicCalibrator.fit(scores, labels).calibrate(
        np.arange(15)
    ) == pytest.approx(expected)


def test_sample_is_bounded_and_deterministic(spark):
    sample = tally(bounded_sample(spark.range(5_000), "id", 40), "id")

    assert len(sample) == 40
    assert (
        tally(bounded_sample(spark.range(5_000, numPartitions=3), "id", 40), "id")
        == sample
    )
    assert bounded_sample(spark.range(30), "id", 40).count() == 30


def made_up_url(number: int) -> tuple[int, str, bool]:
    rng, (name, section, title) = random.Random(number), words(3, number)
    blocked_urls = [
        f"http://{rng.getrandbits(48):x}.example/{section}/{title}",
        f"http://{name}.example/{section}?"
        + "&".join(f"{key}={rng.randrange(99)}" for key in words(6, number)),
        f"http://{name}.invalid/{section}/{title}",
    ]
    return (
        (number, blocked_urls[number % 8], True)
        if number % 8 < 3
        else (number, f"http://{name}.example/{title}", False)
    )


@pytest.fixture(scope="module")
def url_model(spark):
    rows = [
        *map(made_up_url, range(800)),
        (None, None, True),
        (0, "http://unlabelled.example/", None),
    ]
    return UrlModel.fit(
        spark.createDataFrame(rows, "page_id long, url string, blocked boolean"),
        max_examples=500,
    )


def test_classifies_held_out_urls_correctly(spark, url_model):
    held_out = [made_up_url(number) for number in range(1_000, 1_400)]

    predictions = classify_urls(
        spark.createDataFrame(held_out, "page_id long, url string, host boolean"),
        url_model,
    )

    expected = Counter(
        (page_id, "block" if blocked else "allow") for page_id, _, blocked in held_out
    )
    assert (tally(predictions, "page_id", "verdict") & expected).total() > 0.97 * len(
        held_out
    )


def test_url_scores_match_reference_implementation(spark, url_model):
    examples = {url: blocked for _, url, blocked in map(made_up_url, range(800))}

    def entropy(text: str) -> float:
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    def suffix_and_section(url: str) -> tuple[str, list[str]]:
        return (
            urlsplit(url).netloc.rpartition(".")[2],
            urlsplit(url).path.split("/")[1:-1][:1],
        )

    def group_stats(url: str, depth: int) -> tuple[float, float]:
        group_labels = [
            blocked
            for other, blocked in examples.items()
            if suffix_and_section(other)[:depth] == suffix_and_section(url)[:depth]
        ]
        excess = sum(group_labels) - len(group_labels) * np.mean(
            list(examples.values())
        )
        return len(group_labels) / len(examples), excess / (
            len(group_labels) + SUFFIX_PRIOR
        )

    def extract_features(url: str) -> list[float]:
        _, host, path, query, _ = urlsplit(url)
        suffix = host.rpartition(".")[2]
        token_lists = [
            host.split("."),
            path.split("/"),
            query.split("&"),
            parse_qsl(query),
        ]
        char_ratio_inputs = [
            (url, string.digits),
            (host, string.digits),
            (host, "aeiou"),
        ]
        return [
            *map(len, (url, host, path, query)),
            *(sum(map(bool, tokens)) for tokens in token_lists),
            *(
                sum(map(text.count, chars)) / len(text)
                for text, chars in char_ratio_inputs
            ),
            *(
                host.count("-"),
                url.count("%") + url.count("@"),
                entropy(url),
                entropy(host),
            ),
            *(
                len(PurePosixPath(path).suffix[1:]),
                len(suffix),
                *group_stats(url, 1),
                *group_stats(url, 2),
            ),
        ]

    urls = [made_up_url(number)[1] for number in range(2_000, 2_100)] + [
        "https://a-1.new/x%20/y.html?k=&l=@#m"
    ]

    predictions = classify_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
        url_model,
    )

    margins = url_model.trees.margins(np.array(list(map(extract_features, urls))))
    assert [
        row.score for row in predictions.orderBy("page_id").collect()
    ] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_lexicon_terms_and_weights_match_reference_implementation(spark):
    texts = {" ".join(words(12, number)): number % 7 == 0 for number in range(300)}
    docs = create_docs_df(
        spark, [Doc(number, text) for number, text in enumerate(texts)]
    )
    labels = spark.createDataFrame(
        list(enumerate(map(int, texts.values()))), "doc_id long, toxic int"
    )
    base_rate = np.mean(list(texts.values()))
    labels_by_term = defaultdict(list)
    for text, toxic in texts.items():
        for term in {form for word in text.split() for form in (word, f"{word[:5]}*")}:
            labels_by_term[term].append(toxic)

    def weight(term_labels: list[bool]) -> float:
        # The smaller root is the lower bound of the Wilson score interval with z = 2.
        n = len(term_labels)
        toxic_rate = np.mean(term_labels)
        return (
            min(np.roots([n + 4, -2 * n * toxic_rate - 4, n * toxic_rate**2]))
            - base_rate
        ) / (1 - base_rate)

    lexicon = ToxicityModel.fit(docs, labels).lexicon

    expected = {
        term: weight(term_labels)
        for term, term_labels in labels_by_term.items()
        if weight(term_labels) > 0
    }
    assert dict(zip(lexicon.terms.to_pylist(), lexicon.weights)) == pytest.approx(
        expected
    )
    assert min(expected.values()) < 0.05


def make_labeled_comment(number: int) -> tuple[Doc, int]:
    # The abusive text is synthetic; "grobnak" is a made-up insult that the model can learn only from the labels.
    endings = [
        "you idiot",
        "what a grobnak",
        "you m0r0n",
        "GET OUT OF HERE RIGHT NOW!!!!!",
        "thank you",
        "what a day",
    ]
    ending = endings[number % 10] if number % 10 < len(endings) else ""
    return Doc(number, f"{generate_text(20 + number % 37, number)} {ending}"), int(
        number % 10 < 4
    )


def test_scores_held_out_and_edge_case_texts_correctly(spark):
    comments = [make_labeled_comment(number) for number in range(900)]
    long_toxic_doc = Doc(5_000, f"{generate_text(30_000, 'long')} you idiot")
    docs = create_docs_df(
        spark, [*(doc for doc, _ in comments), *make_edge_case_docs(), long_toxic_doc]
    )
    labels = [(doc.doc_id, toxic) for doc, toxic in comments[:600]]
    labels += [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9008, 0),
        (9008, 0),
        (9009, 0),
        (77_777, 1),
    ]

    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), max_examples=550
    )
    rows = model.score(docs).collect()

    scores = dict(rows)
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([(scores[doc.doc_id] >= 0.7) == toxic for doc, toxic in comments[600:]])
        > 0.97
    )
    assert scores[long_toxic_doc.doc_id] >= 0.7 > scores[9001] == scores[9002]
    assert model.lexicon.weigh(pa.array(["grobnak", "thank"])).tolist() == [
        pytest.approx(0.9, abs=0.1),
        0,
    ]


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs = create_docs_df(spark, [Doc(1, "hello"), Doc(2, "you idiot")])

    model = ToxicityModel.fit(
        docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    )

    assert dict(model.score(docs).collect()) == {1: 0, 2: 0}


def test_normalizes_obfuscated_spellings():
    normalized = NormalizedWords(pa.array(["1d10t, s.t.u.p.i.d Looooser! $cum plain."]))

    assert normalized.plain.to_pylist() == ["idiot", "stupid", "loser", "scum", "plain"]
    assert normalized.disguised.tolist() == [True, True, True, True, False]


def test_features_depend_on_word_order_but_not_on_adjacent_texts():
    def extract_features(*texts):
        return (
            NormalizedWords(pa.array(texts)).features(Lexicon([], np.zeros(0))).tolist()
        )

    assert extract_features("thank you", "idiot a b c d e f you")[
        1:
    ] == extract_features("idiot a b c d e f you")
    assert extract_features("idiot you a b c d e f") != extract_features(
        "idiot a b c d e f you"
    )
