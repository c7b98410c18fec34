"""Quality filtering of documents whose statistics are outliers for their language and source.

Two fixed rules are applied first. Statistics of the remaining documents are transformed to be approximately normal, and
:mod:`shutterlake.llm.outliers` estimates their location and covariance. No labels are needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    size,
    sqrt,
    to_json,
)

from shutterlake.llm.arrays import run_start_mask, mix, sliding_reduce
from shutterlake.llm.batches import Columns, TokenizedTexts, map_slices
from shutterlake.llm.corpus import (
    DOC_KEY,
    select_keyed_docs,
    exclude_by_keys,
    write_working_table,
)
from shutterlake.llm.outliers import (
    SUPPORT_FRACTION,
    chi_square_quantile,
    fit_mcd,
    shrink_estimates,
    squared_mahalanobis,
)
from shutterlake.operators.joins import skew_safe_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Prior weight, in documents, used to shrink each source towards its language and each language towards the corpus.
PRIOR_DOCUMENTS = 300
# Statistics of short texts are noisier: their variance is assumed to be doubled at this word count.
SHORT_WORDS = 100
# Probability mass of a normal distribution beyond the rejection threshold.
TAIL_PROBABILITY = 1e-9

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Maps each count column to a character class. A word is counted if it contains a character of that class.
WORD_CLASSES = {
    "symbol_words": SYMBOL_PATTERN,
    "digit_words": r"\p{Nd}",
    "capital_words": r"\p{Lu}",
    "punctuated_words": r"\p{P}",
}
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    *WORD_CLASSES,
]

# Denominator for each count's ratio. Additive smoothing keeps a few words from dominating the ratios of a short text.
RATIO_DENOMINATORS = {
    **dict.fromkeys([*WORD_CLASSES, "n_stutters"], "n_words + 10"),
    "n_dup_lines": "n_lines + 5",
}
# Transformed features. Square roots stabilise the variance of the ratios. A mostly-zero count would have zero robust
# variance, so each count is jittered by a value in [0, 1) from one byte of the text hash (Machado and Silva, 2005).
FEATURE_EXPRS = [
    "ln((word_chars + 50) / (n_words + 10))",
    *(
        f"sqrt(({count_column} + (shiftright(version, {8 * byte_index}) & 255) / 256D) / ({denominator}))"
        for byte_index, (count_column, denominator) in enumerate(
            RATIO_DENOMINATORS.items()
        )
    ),
]


def score_quality(
    docs: DataFrame,
    tail: float = TAIL_PROBABILITY,
    support: float = SUPPORT_FRACTION,
    prior_documents: float = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, key, ``COUNT_COLUMNS``, ``base_failed``, Mahalanobis ``distance`` and ``kept``.

    A document fails the base rules if it is too short (including null and empty texts) or too repetitive. All others,
    regardless of length, are scored against the estimate for their ``lang`` and ``source``. Source estimates are shrunk
    towards the language estimate, and language estimates towards the corpus estimate, more strongly for smaller groups.
    A null language or source forms its own group. Duplicates count once when fitting, so they cannot bias an estimate,
    and they all get the same result.
    """
    count_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = map_slices(
        select_keyed_docs(docs, "lang", "source"),
        _count,
        count_schema,
        ["doc_id", *DOC_KEY, "lang", "source"],
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    doc_stats = write_working_table(counts).withColumn("base_failed", base_failed)

    training_df = (
        doc_stats.filter("NOT base_failed")
        .select("lang", "source", "version", *COUNT_COLUMNS)
        .distinct()
    )
    # Round the scales so that they do not depend on floating-point summation order.
    scales = training_df.selectExpr(
        *(f"round(stddev_pop({feature}), 6)" for feature in FEATURE_EXPRS)
    ).first()
    feature_vector = array(
        *(expr(feature) / (scale or 1) for feature, scale in zip(FEATURE_EXPRS, scales))
    ).alias("x")
    group_key = array(*(col(name).cast("string") for name in ("lang", "source")))
    models = _fit_hierarchical_estimates(
        training_df.select(group_key.alias("group"), feature_vector),
        support,
        prior_documents,
    )

    with_models = skew_safe_join(
        doc_stats.withColumns({"pool": to_json(group_key), "x": feature_vector}),
        models,
        ["pool"],
        "left",
    )
    reliability = col("n_words") / (col("n_words") + SHORT_WORDS)
    distance = sqrt(F.abs(squared_mahalanobis(len(FEATURE_EXPRS))) * reliability).alias(
        "distance"
    )
    is_inlier = (
        col("distance") <= chi_square_quantile(len(FEATURE_EXPRS), 1 - tail) ** 0.5
    )
    return with_models.select(
        "doc_id", *DOC_KEY, *COUNT_COLUMNS, "base_failed", distance
    ).withColumn("kept", ~col("base_failed") & is_inlier)


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Drop the rows rejected by :func:`score_quality`, preserving all columns."""
    return exclude_by_keys(docs, score_quality(docs, **options).filter("NOT kept"))


def _fit_hierarchical_estimates(
    vectors: DataFrame, support: float, prior_documents: float
) -> DataFrame:
    """Fit the corpus, language and source estimates together, then shrink each towards its parent, top down."""
    pool_keys = array(*(to_json(F.slice("group", 1, depth)) for depth in range(3)))
    points = write_working_table(vectors.select(explode(pool_keys).alias("pool"), "x"))
    estimates = write_working_table(fit_mcd(points, len(FEATURE_EXPRS), support))
    pool_path = from_json("pool", "array<string>")
    models = estimates.filter(size(pool_path) == 0)
    for depth in (1, 2):
        level_estimates = estimates.filter(size(pool_path) == depth).withColumn(
            "parent", to_json(F.slice(pool_path, 1, depth - 1))
        )
        models = write_working_table(
            shrink_estimates(
                level_estimates, models, len(FEATURE_EXPRS), prior_documents
            )
        )
    return models


def _count(part: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(part["text"])
    line_counts, distinct_line_counts = _count_lines(part["text"])
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_lines": line_counts,
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": np.bincount(
            words.rows[~run_start_mask(words.rows, words.codes)], minlength=len(part)
        ),
        "n_symbols": words.count_matches(SYMBOL_PATTERN),
        **{
            name: words.total(pc.match_substring_regex(words.vocabulary, pattern))
            for name, pattern in WORD_CLASSES.items()
        },
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    row_indices = pc.list_parent_indices(lines_per_text).filter(is_non_blank).to_numpy()
    distinct_keys = np.unique(
        row_indices << 32
        | lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(row_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Hash matches are verified by comparing the words."""
    starts = words.window_starts(REPEAT_WINDOW)
    word_keys = (words.rows << 32 | words.codes).astype(np.uint64)
    hashes = sliding_reduce(word_keys, REPEAT_WINDOW, mix)[starts]
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    left, right = (
        starts[order[hash_matches + side]][:, None] + np.arange(REPEAT_WINDOW)
        for side in (0, 1)
    )
    is_duplicate = (word_keys[left] == word_keys[right]).all(axis=1)
    covered = np.zeros(len(word_keys), bool)
    covered[left[is_duplicate]] = covered[right[is_duplicate]] = True
    return np.bincount(words.rows[covered], minlength=len(words.counts))
