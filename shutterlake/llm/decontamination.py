"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from shutterlake.llm.corpus import DOC_KEY, exclude_by_keys, write_working_table
from shutterlake.llm.postings import PositionalIndex, tokenize_terms

WINDOW_WORDS = 13
# A document is contaminated if at least 1/N of its words are hits, where N is this value.
MAX_HIT_RATIO_DENOMINATOR = 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_ratio_denominator: int = MAX_HIT_RATIO_DENOMINATOR,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's n-gram overlap with a benchmark.

    Returns one row per input row, with ``doc_id``, the document key, ``n_words``, ``n_hit``, the sorted IDs of the
    matched ``items`` and a ``contaminated`` flag.

    An n-gram is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A word is a
    hit if an n-gram match covers it; ``slop`` also allows matches whose words are slightly out of position. Documents
    and items with no words, including null texts, never match. An item with a null ``item_id`` produces hits but is
    not listed, and a duplicate item is listed once. Duplicate rows of ``docs`` get identical results.
    """
    ngrams_df = write_working_table(_benchmark_ngrams(benchmark, window_words))
    index = PositionalIndex.build(
        docs, ngrams_df.select(explode("terms").alias("term"))
    )
    matches_df = write_working_table(index.search(ngrams_df, slop))

    items_df = matches_df.select("doc", "terms").distinct().join(ngrams_df, "terms")
    items_df = items_df.groupBy("doc").agg(
        sort_array(collect_set("item")).alias("items")
    )
    n_hit = least(coalesce("covered", lit(0)), "n_words")
    return (
        index.documents()
        .join(_count_covered_words(matches_df).join(items_df, "doc"), "doc", "left")
        .select(
            "doc_id",
            *DOC_KEY,
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", array()).alias("items"),
            ((n_hit > 0) & (hit_ratio_denominator * n_hit >= col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    return exclude_by_keys(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _benchmark_ngrams(benchmark: DataFrame, length: int) -> DataFrame:
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item"),
        tokenize_terms(col("text")).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - length + 1, lit(1)))
    ngrams = explode(
        transform(starts, lambda start: F.slice("words", start, length))
    ).alias("terms")
    return items_df.filter(size("words") > 0).select("item", ngrams).distinct()


def _count_covered_words(matches_df: DataFrame) -> DataFrame:
    """Count the words covered by matches in each document.

    To count overlaps only once, each span contributes just the words past the furthest end of the preceding spans.
    """
    spans_df = matches_df.selectExpr("doc", "start", "start + size(terms) AS end")
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = col("end") - greatest(
        F.max("end").over(preceding_window), "start", lit(0)
    )
    return (
        spans_df.withColumn("added", newly_covered)
        .filter("added > 0")
        .groupBy("doc")
        .agg(F.sum("added").alias("covered"))
    )
