"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

A negative that scores as high as the positive is often a mislabelled positive, while one that scores far lower gives
no training signal. Each positive therefore defines a score window, and its negatives are the top-scoring rows in that
window. Both searches are exact and use :mod:`shutterlake.llm.multi_index`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, collect_list, floor, lit, sort_array, transform

from shutterlake.llm.multi_index import MAX_LENGTH, IndexConfig, MultiIndex
from shutterlake.llm.vectors import QuantizationGrid

DEFAULT_GRID = QuantizationGrid(scale=256)
NUM_POSITIVES = 5
NUM_NEGATIVES = 10
# Lower and upper bounds on a negative's score, as percentages of its positive's score.
NEGATIVE_WINDOW = (30, 90)


def mine_hard_negatives(
    embeddings_df: DataFrame,
    anchors_df: DataFrame,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    window: tuple[int, int] = NEGATIVE_WINDOW,
    grid: QuantizationGrid = DEFAULT_GRID,
    layout: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``embeddings_df`` needs ``vec_id``, an integer ``label`` and ``embedding``; ``anchors_df`` needs ``vec_id``. Other
    columns are ignored. The score is the inner product with the anchor after quantization to ``grid``. Rows are ranked
    by descending score, then ascending id. An anchor's positives are the top-ranked other rows with the same label.

    Rows with nulls, non-finite components or a magnitude that could overflow the score are dropped. Shorter vectors
    are zero-padded, and rows are deduplicated by id. A positive with a negative score has an empty window and produces
    no triplets. Anchors without positives and empty inputs also produce none.
    """
    if min(num_positives, num_negatives) < 1:
        raise ValueError("A triplet needs a positive and a negative.")
    index = MultiIndex.build(embeddings_df, grid, layout)
    indexed_anchors_df = index.rows.join(
        anchors_df.selectExpr("bigint(vec_id) AS id"), "id", "left_semi"
    )
    queries_df = indexed_anchors_df.selectExpr("id AS query", "label", "vector")

    unbounded_window = {
        "floors": lit([-2 * MAX_LENGTH**2]),
        "ceilings": lit([2 * MAX_LENGTH**2]),
    }
    positives_df = index.search(
        queries_df.withColumns(unbounded_window), num_positives, same_label=True
    )
    pairs_df = positives_df.selectExpr(
        "query",
        "position - 1 AS window",
        "id AS positive_id",
        "score AS positive_score",
    )

    scores = sort_array(collect_list("positive_score"), asc=False)
    windows_df = pairs_df.groupBy("query").agg(
        transform(
            scores, lambda score: ceil(_percent_of(score, window[0])).cast("long")
        ).alias("floors"),
        transform(
            scores, lambda score: floor(_percent_of(score, window[1])).cast("long")
        ).alias("ceilings"),
    )
    negatives_df = index.search(
        queries_df.join(windows_df, "query"), num_negatives, same_label=False
    )
    return negatives_df.join(pairs_df, ["query", "window"]).selectExpr(
        "query AS anchor_id",
        "positive_id",
        "position AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _percent_of(score: Column, percent: int) -> Column:
    return score.cast("decimal(19, 0)") * percent / 100
