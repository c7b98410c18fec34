"""Estimate how much a word discloses about a protected entity from corpus statistics (Sánchez and Batet, 2016).

The information content of an entity ``e`` is ``-log2 p(e)`` bits. A term ``t`` reveals part of that, given by their
pointwise mutual information (PMI), ``log2 (p(e, t) / (p(e) * p(t)))`` bits. The *disclosure* score is the PMI divided
by the information content: 0 for a term that is independent of the entity, and 1 for one that never occurs without it.
Probabilities are fractions of all documents, and a term co-occurs with an entity when it appears in the context window
of a mention.

A word is generalized by truncating it to a prefix, as is done with postcodes. The resulting stem is scored like any
other term, so the same counts determine whether it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    log2,
    lower,
    max_by,
    regexp_extract_all,
    size,
    transform,
    try_divide,
    when,
)

from shutterlake.llm.corpus import write_working_table
from shutterlake.llm.matches import bind_once
from shutterlake.operators.joins import skew_safe_join, prefilter_by_keys

WORD_PATTERN = r"([\p{L}\p{M}\p{N}]++)"
# Skip the words at either edge of a context window, since they may be truncated.
INNER_WORD_PATTERN = rf"[^\p{{L}}\p{{M}}\p{{N}}]{WORD_PATTERN}(?!\z)"
STEM_WILDCARD = "*"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting words that identify an entity and for generalizing them."""

    # A term is unsafe if it discloses at least this fraction of any entity's information content.
    max_disclosure: float = 0.9
    # Minimum support in distinct texts. One text is not enough, however often it is duplicated, because every rare
    # word in it would appear to identify its entities.
    min_texts: int = 2
    # Size of the context window on each side of a mention, in characters.
    context: int = 100
    # Prefix lengths that a word may be truncated to.
    stems: Sequence[int] = (4, 2)


def distinct_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the distinct lowercased words of a text."""
    raw_words = array_distinct(regexp_extract_all(text, lit(pattern), 1))
    return array_distinct(transform(raw_words, lambda word: lower(word)))


def compute_disclosure_scores(
    texts_df: DataFrame,
    mentions_df: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Score each ``entity`` and ``term`` pair that co-occurs in at least ``policy.min_texts`` distinct texts.

    Returns the information content (``content``) and PMI (``mutual``) in bits, and their ratio (``disclosure``).

    Both inputs have one row per document. ``texts_df`` holds the ``text``. ``mentions_df`` holds the text hash
    (``version``) and a ``mentions`` array of structs with each mentioned ``entity`` and its ``context``.
    """
    mentions_by_text = mentions_df.filter(size("mentions") > 0).groupBy("version")
    mentions_by_text = mentions_by_text.agg(
        count("*").alias("copies"), first("mentions").alias("mentions")
    )
    exploded_df = write_working_table(
        mentions_by_text.select("version", "copies", inline("mentions"))
    )
    entity_counts_df = write_working_table(
        _filter_by_min_support(exploded_df, ["entity"], policy).withColumnRenamed(
            "documents", "with_entity"
        )
    )

    context_terms = explode(
        _words_and_stems(distinct_words(col("context"), INNER_WORD_PATTERN), policy)
    )
    cooccurrences_df = skew_safe_join(
        exploded_df, entity_counts_df, ["entity"]
    ).withColumn("term", context_terms)
    pair_counts_df = write_working_table(
        _filter_by_min_support(
            cooccurrences_df, ["entity", "with_entity", "term"], policy
        )
    )

    doc_terms_df = texts_df.select(
        explode(_words_and_stems(distinct_words(col("text")), policy)).alias("term")
    )
    candidates_df = write_working_table(pair_counts_df.select("term").distinct())
    term_counts_df = (
        prefilter_by_keys(doc_terms_df, candidates_df, ["term"])
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )

    information_content = log2(mentions_df.count() / col("with_entity"))
    pmi = information_content + log2(col("documents") / col("with_term"))
    return skew_safe_join(pair_counts_df, term_counts_df, ["term"]).select(
        "entity",
        "term",
        information_content.alias("content"),
        pmi.alias("mutual"),
        try_divide(pmi, information_content).alias("disclosure"),
    )


def find_revealing_words(
    scores_df: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each ``word`` at or above the disclosure threshold with its longest safe ``stem``, or null if none."""
    unsafe_df = write_working_table(
        scores_df.filter(col("disclosure") >= policy.max_disclosure)
        .select("term")
        .distinct()
    )
    words_df = unsafe_df.filter(~col("term").endswith(STEM_WILDCARD)).select(
        col("term").alias("word")
    )
    candidates_df = words_df.select(
        "word", explode(_words_and_stems(array("word"), policy)).alias("term")
    )
    flagged_df = skew_safe_join(
        candidates_df, unsafe_df.withColumn("unsafe", lit(True)), ["term"], "left"
    )
    safe_length = when(isnull("unsafe"), F.length("term"))
    return flagged_df.groupBy("word").agg(max_by("term", safe_length).alias("stem"))


def _words_and_stems(words: Column, policy: DisclosurePolicy) -> Column:
    """Append the distinct stems to an array of distinct words. Only words longer than the stem length are truncated."""

    def build_stems(unique_words: Column, length: int) -> Column:
        longer_words = F.filter(unique_words, lambda word: F.length(word) > length)
        return array_distinct(
            transform(
                longer_words,
                lambda word: concat(word.substr(1, length), lit(STEM_WILDCARD)),
            )
        )

    return bind_once(
        words,
        lambda unique_words: concat(
            unique_words,
            *(build_stems(unique_words, length) for length in set(policy.stems)),
        ),
    )


def _filter_by_min_support(
    df: DataFrame, keys: Sequence[str], policy: DisclosurePolicy
) -> DataFrame:
    """Return the keys found in at least ``policy.min_texts`` distinct texts, with their ``documents`` counts."""
    deduplicated_df = df.select(*keys, "version", "copies").distinct()
    counts_df = deduplicated_df.groupBy(*keys).agg(
        count("*").alias("texts"), F.sum("copies").alias("documents")
    )
    return counts_df.filter(col("texts") >= policy.min_texts).drop("texts")
