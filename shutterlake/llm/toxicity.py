"""Score texts for toxicity using boosted trees on dense features, calibrated with isotonic regression.

A fixed list of insults cannot cover every language in a corpus, so a lexicon is also learned from the labels. Examples
are assigned to folds by their text. Each example's features come from an out-of-fold lexicon, and its calibration score
from out-of-fold trees, which prevents target leakage in both steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from shutterlake.llm.abuse_features import Lexicon, NormalizedWords
from shutterlake.llm.arrays import run_start_mask
from shutterlake.llm.batches import Columns, map_slices
from shutterlake.llm.boosting import (
    BoostedTrees,
    BoostingParams,
    IsotonicCalibrator,
    bounded_sample,
)
from shutterlake.llm.corpus import select_keyed_docs, write_working_table

MAX_EXAMPLES = 20_000
NUM_FOLDS = 4
# The z-score for the lower confidence bound on a term's toxic rate. The term's weight is that bound rescaled so that
# the base rate maps to 0 and a rate of 100% maps to 1.
CAUTION = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> ToxicityModel:
        """Train on the full text of up to ``max_examples`` documents with a ``toxic`` value of 0 or 1 in ``labels``.

        The lexicon includes all their terms with a positive weight. Labels with a null or no matching document are
        dropped. Identical texts are deduplicated and count as toxic if any of their labels is. If there are no toxic
        examples, every score is zero.
        """
        examples = write_working_table(
            _build_training_examples(docs, labels, max_examples)
        )
        base_rate = examples.agg(avg("label")).first()[0] or 0.0
        *fold_lexicons, lexicon = _fit_lexicons(examples, base_rate)

        def extract_features(part: pa.RecordBatch) -> Columns:
            features = np.empty(len(part), object)
            for fold, out_of_fold_lexicon in enumerate(fold_lexicons):
                rows = np.flatnonzero(part["fold"].to_numpy() == fold)
                for row, vector in zip(
                    rows,
                    NormalizedWords(part["text"].take(rows)).features(
                        out_of_fold_lexicon
                    ),
                ):
                    features[row] = vector
            return {"features": features}

        features_df = map_slices(
            examples,
            extract_features,
            "features array<double>",
            ["version", "fold", "label"],
        )
        table = features_df.toArrow().sort_by("version")
        x = np.array(table["features"].to_numpy().tolist())
        y = table["label"].to_numpy()
        folds = table["fold"].to_numpy()
        out_of_fold_margins = np.zeros(len(x))
        for is_holdout in (folds == fold for fold in np.unique(folds)):
            out_of_fold_margins[is_holdout] = BoostedTrees.fit(
                x[~is_holdout], y[~is_holdout], boosting_params
            ).margins(x[is_holdout])
        return cls(
            lexicon,
            BoostedTrees.fit(x, y, boosting_params),
            IsotonicCalibrator.fit(out_of_fold_margins, y),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that it is toxic based only on its full text.

        Null texts are scored as empty strings. Identical texts get the same score regardless of their ids.
        """
        lexicon = self.lexicon
        trees = self.trees
        calibration = self.calibration

        def score_slice(part: pa.RecordBatch) -> Columns:
            return {
                "score": calibration.calibrate(
                    trees.margins(NormalizedWords(part["text"]).features(lexicon))
                )
            }

        return map_slices(
            select_keyed_docs(docs).select("doc_id", "text"),
            score_slice,
            "score double",
            ["doc_id"],
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("label")
    )
    matched_labels = write_working_table(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    texts = select_keyed_docs(docs)
    labeled_docs = texts.join(
        broadcast(bounded_sample(matched_labels, "doc_id", limit)), "doc_id"
    )
    # Keep one text per id so that duplicate ids cannot exceed the limit. Only the selected texts are then shuffled.
    doc_versions = labeled_docs.groupBy("doc_id", "label").agg(
        F.min("version").alias("version")
    )
    selected_versions = doc_versions.groupBy("version").agg(
        F.max("label").alias("label"), F.min("doc_id").alias("doc_id")
    )
    examples = texts.join(
        broadcast(selected_versions), ["doc_id", "version"]
    ).dropDuplicates(["version"])
    return examples.select(
        "version", "text", "label", pmod("version", NUM_FOLDS).alias("fold")
    )


def _fit_lexicons(examples: DataFrame, base_rate: float) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all examples."""
    term_counts = map_slices(
        examples, _count_terms, "term string, fold long, texts long, toxic long"
    )

    def compute_weight(holdout_fold: int) -> Column:
        text_count, toxic_count = (
            F.sum(when(col("fold") != holdout_fold, col(name)))
            for name in ("texts", "toxic")
        )
        # Lower bound of the Wilson score interval.
        margin = CAUTION * sqrt(
            toxic_count * (text_count - toxic_count) / text_count + CAUTION**2 / 4
        )
        lower_bound = (toxic_count + CAUTION**2 / 2 - margin) / (
            text_count + CAUTION**2
        )
        excess_rate = try_divide(lower_bound - base_rate, lit(1 - base_rate))
        return greatest(excess_rate, lit(0.0))

    term_weights = term_counts.groupBy("term").agg(
        array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights")
    )
    table = term_weights.filter(array_max("weights") > 0).toArrow()
    weights = pc.list_flatten(table["weights"]).to_numpy().reshape(-1, NUM_FOLDS + 1)
    terms = table["term"].combine_chunks()
    return [
        Lexicon(terms.filter(fold_weights > 0), fold_weights[fold_weights > 0])
        for fold_weights in weights.T
    ]


def _count_terms(part: pa.RecordBatch) -> Columns:
    """Count the texts and the toxic texts that contain each term (word or stem), per fold."""
    normalized = NormalizedWords(part["text"])
    terms = pa.concat_arrays([normalized.plain, normalized.stems]).dictionary_encode()
    term_codes_by_word = terms.indices.to_numpy().astype(np.int64).reshape(2, -1)
    term_row_keys = np.sort(
        (
            term_codes_by_word[:, normalized.words.codes] << 32 | normalized.words.rows
        ).ravel()
    )
    codes, rows = np.divmod(term_row_keys[run_start_mask(term_row_keys)], 1 << 32)
    term_fold_keys = codes * NUM_FOLDS + part["fold"].to_numpy()[rows]
    text_counts = np.bincount(term_fold_keys)
    toxic_counts = np.bincount(
        term_fold_keys[part["label"].to_numpy()[rows] == 1], minlength=len(text_counts)
    )
    observed_keys = np.flatnonzero(text_counts)
    return {
        "term": terms.dictionary.take(observed_keys // NUM_FOLDS),
        "fold": observed_keys % NUM_FOLDS,
        "texts": text_counts[observed_keys],
        "toxic": toxic_counts[observed_keys],
    }
