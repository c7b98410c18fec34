"""Per-group selection of the latest or earliest row, the most frequent value, or the top-k rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Each task shuffles only one row per key."""
    return _pick_row_per_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` for each key."""
    return _pick_row_per_key(df, keys, order_by, min_by)


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order_by))
    # This is a sort-based aggregate. A leading hash resolves most comparisons, unlike URLs with a common prefix.
    return (
        df.groupBy(xxhash64(*keys), *keys)
        .agg(selected_row.alias("winner"))
        .select(*keys, "winner.*")
    )


def most_frequent(
    value_col: str, count_col: str, among: Column | None = None
) -> Column:
    """Return an aggregate for the ``value_col`` with the highest ``count_col``; ties go to the smallest value."""
    candidate = struct(-col(count_col), col(value_col).alias("value"))
    return F.min(candidate if among is None else when(among, candidate))["value"]


def top_k_with_ties(
    df: DataFrame, keys: Sequence[str], metric_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by descending ``metric_col`` with their ``rank``, including ties.

    The filter directly follows the window so that Spark also applies the group limit before the shuffle.
    """
    ranked_df = df.withColumn(
        "rank", rank().over(Window.partitionBy(*keys).orderBy(desc(metric_col)))
    )
    return ranked_df.filter(col("rank") <= k).withColumn(
        "rank", col("rank").cast("long")
    )


def first_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group with their ``position``. The limit also applies before the shuffle."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
