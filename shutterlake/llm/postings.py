"""A positional inverted index with phrase and proximity search.

A posting records that a ``term`` occurs at a ``position`` in a ``doc``. Subtracting the term's offset within a phrase
gives a candidate start, and a match is a start shared by all of the phrase's posting lists. The lists of the two rarest
terms are intersected first, so the long lists of common terms are read only for the remaining candidate documents.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from shutterlake.llm.corpus import DOC_KEY, select_keyed_docs, write_working_table
from shutterlake.operators.joins import skew_safe_join, prefilter_by_keys

# Every non-alphanumeric ASCII character is a term separator.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Sentinel term that never occurs in text. It is appended to every document to record the document and its length.
END_TOKEN = ""
LEADING_TERMS = 2


def tokenize_terms(text: Column) -> Column:
    """Split text into an ordered array of terms, lower-casing ASCII letters only."""
    normalized = translate(
        text,
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


@dataclass(frozen=True)
class PositionalIndex:
    """An index backed by a materialised ``postings`` table, which can be saved and reloaded for later searches."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> PositionalIndex:
        """Build the index without a shuffle, assigning each row a unique ``doc`` number.

        If all queries are known in advance, pass their terms as ``vocabulary`` to skip postings that no query needs.
        """
        numbered_docs = select_keyed_docs(docs).withColumn(
            "doc", monotonically_increasing_id()
        )
        terms = posexplode(
            concat(tokenize_terms(col("text")), array(lit(END_TOKEN)))
        ).alias("position", "term")
        postings = numbered_docs.select("doc", "doc_id", *DOC_KEY, terms)
        if vocabulary is not None:
            end_token_df = docs.sparkSession.range(1).select(lit(END_TOKEN))
            indexed_terms = write_working_table(
                vocabulary.select("term").union(end_token_df).distinct()
            )
            postings = prefilter_by_keys(postings, indexed_terms, ["term"])
        document = when(col("term") == END_TOKEN, struct("doc_id", *DOC_KEY)).alias(
            "document"
        )
        return cls(
            write_working_table(postings.select("term", "doc", "position", document))
        )

    def documents(self) -> DataFrame:
        """Return one row per ``doc`` with its ``doc_id``, document key and ``n_words``."""
        end_postings = self.postings.filter(col("term") == END_TOKEN)
        return end_postings.select(
            "doc", "document.*", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``terms``, ``doc`` and the ``start`` position for every occurrence of each distinct ``terms`` array.

        Each term may be up to ``slop`` positions from its expected position relative to the phrase's rarest term.
        """
        phrases = (
            phrases.select("terms")
            .distinct()
            .withColumn("phrase", monotonically_increasing_id())
        )
        phrases = write_working_table(phrases)
        phrase_terms = write_working_table(self._by_rarity(phrases))
        shift = explode(sequence(lit(-slop), lit(slop)))
        match_key = ["phrase", "size", "doc", "start"]

        rarest_terms = phrase_terms.filter(col("rarity") <= LEADING_TERMS)
        rarest_terms = rarest_terms.withColumn("shift", shift).filter(
            "rarity > 1 OR shift = 0"
        )
        rare_postings = prefilter_by_keys(self.postings, rarest_terms, ["term"]).join(
            rarest_terms, "term"
        )
        grouped_by_start = rare_postings.withColumn(
            "start", expr("position - offset - shift")
        ).groupBy(*match_key)
        rare_term_counts = grouped_by_start.agg(
            expr("bit_count(bit_or(shiftleft(1, rarity))) AS agreeing")
        )
        candidates = write_working_table(
            rare_term_counts.filter(f"agreeing = least(size, {LEADING_TERMS})").select(
                *match_key
            )
        )

        expected_postings = candidates.join(
            phrase_terms.drop("size"), "phrase"
        ).withColumn("shift", shift)
        expected_postings = expected_postings.withColumn(
            "position", expr("start + offset + shift")
        )
        candidate_postings = prefilter_by_keys(
            self.postings, candidates.select("doc").distinct(), ["doc"]
        )
        matched_postings = expected_postings.join(
            candidate_postings, ["doc", "position", "term"], "left_semi"
        )
        match_counts = matched_postings.groupBy(*match_key).agg(
            (count_distinct if slop else count)("offset").alias("found")
        )
        return (
            match_counts.filter("found = size")
            .join(phrases, "phrase")
            .select("terms", "doc", "start")
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase term's ``offset`` and ``rarity`` rank (1 is rarest), dropping phrases with unknown terms."""
        phrase_terms = phrases.select(
            "phrase",
            size("terms").alias("size"),
            posexplode("terms").alias("offset", "term"),
        )
        with_counts = skew_safe_join(
            phrase_terms, self.postings.groupBy("term").count(), ["term"]
        )
        phrase_window = Window.partitionBy("phrase")
        ranked = with_counts.withColumns(
            {
                "rarity": row_number().over(phrase_window.orderBy("count", "offset")),
                "known": count("*").over(phrase_window),
            }
        )
        return ranked.filter("known = size").drop("count", "known")
