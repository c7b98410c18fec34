"""Train/holdout splitting by post, and reporting of holdout metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from shutterlake.sources.table import publish

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def held_out(post_id_col: str) -> Column:
    """Flag rows in the holdout set. The split is by post to avoid leakage between a post's similar images."""
    return (col(post_id_col) % HOLDOUT_MODULUS == 0).alias("held_out")


def report_holdout_metrics(
    predictions: DataFrame,
    metric_name: str,
    model_score: Column,
    baseline_score: Column,
    folder: str,
) -> None:
    """Compute the model and baseline scores on the holdout set, then write and log them."""
    scores = predictions.filter("held_out").agg(
        lit(metric_name).alias("metric"),
        count("*").alias("rows"),
        model_score.alias("model"),
        baseline_score.alias("baseline"),
    )
    log.info(
        "Held-out %s over %d rows: model %s, baseline %s",
        *publish(scores, f"{folder}/metrics").first(),
    )
