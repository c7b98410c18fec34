"""Exact percentiles for large groups, without sorting or collecting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, shiftright, when

from shutterlake.operators.joins import skew_safe_join


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    bucket_bits: int = 16,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column ``value_col`` for each key.

    ``percents`` maps output column names to percentages. A coarse histogram locates the bucket containing each
    percentile, and only those buckets are then counted by value. A window partition therefore holds one row per
    bucket, or at most ``2 ** bucket_bits`` rows; using about half the bit width of the value range balances the two.
    """
    df = df.filter(isnotnull(value_col)).select(
        *keys, value_col, shiftright(value_col, bucket_bits).alias("bucket")
    )
    targets_df = _find_percentile_buckets(
        df.groupBy(*keys, "bucket").count(), keys, sorted(set(percents.values()))
    )

    counts_df = (
        skew_safe_join(df, targets_df, [*keys, "bucket"])
        .groupBy(*keys, "percent", "place", value_col)
        .count()
    )
    rank_reached = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    ) >= col("place")
    agg_exprs = [
        F.min(when(col("percent") == percent, col(value_col))).alias(name)
        for name, percent in percents.items()
    ]
    return (
        counts_df.withColumn("reached", rank_reached)
        .filter("reached")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _find_percentile_buckets(
    histogram_df: DataFrame, keys: Sequence[str], percents: list[int]
) -> DataFrame:
    """Return the bucket containing each key's percentiles, and each one's rank (``place``) within that bucket."""
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum("count").over(key_window.orderBy("bucket")) - col("count")
    return (
        histogram_df.withColumns(
            {"before": preceding_count, "total": F.sum("count").over(key_window)}
        )
        .withColumn("percent", explode(lit(percents)))
        .withColumn(
            "place", expr("greatest((total * percent + 99) div 100, 1) - before")
        )
        .filter(col("place").between(1, col("count")))
        .select(*keys, "bucket", "percent", "place")
    )
