"""Join helpers for skewed keys and for joining a small batch against a large or wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, xxhash64

from shutterlake.operators.membership import MAX_BROADCAST_KEYS, key_filter


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key lookup table to a DataFrame with potentially skewed keys, using null-safe equality.

    Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a shuffle, which is
    not the case when ``lookup_df`` was just grouped by the same keys. Adding a hash of the keys to the join
    condition forces a new shuffle on both sides, so AQE can spread a hot key across many tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    hash_match = xxhash64(*aliases) == xxhash64(*aliases.values())
    keys_match = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(
        lookup_df.withColumnsRenamed(aliases), hash_match & keys_match, how
    ).drop(*aliases.values())


def semi_join_batch(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table_df`` whose key appears in ``batch_df``.

    Pass a batch read directly from files so that Spark knows its size and can broadcast it when it is small,
    instead of shuffling the table.
    """
    return skew_safe_join(
        table_df, batch_df.select(*keys).distinct(), keys, "left_semi"
    )


def anti_join_table(
    batch_df: DataFrame, table_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``table_df``.

    A plain anti-join would shuffle the whole table even for a small batch, so a semi-join prefilters the table.
    """
    return batch_df.join(
        semi_join_batch(table_df.select(*keys), batch_df, keys), list(keys), "left_anti"
    )


def new_key_lower_bound_filter(
    current_df: DataFrame, previous_df: DataFrame, key: str
) -> Column:
    """Build a lower-bound predicate that keeps every row of ``current_df`` whose ``key`` is not in ``previous_df``.

    Only the key columns are compared, to find the minimum new key. When keys increase over time, the predicate skips
    old files using their footer statistics, leaving few full rows for a subsequent exact join to shuffle.
    """
    new_keys_df = current_df.select(key).join(previous_df.select(key), key, "left_anti")
    return isnull(key) | (col(key) >= new_keys_df.agg(F.min(key)).scalar())


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter ``df`` (e.g. pages or files) to the rows whose key may be in ``keys_df``, without shuffling it.

    There are no false negatives for non-null keys. Above ``limit`` keys, the false positive rate is about 1%
    regardless of the key count; see :mod:`shutterlake.operators.membership`.
    """
    return key_filter(keys_df, keys, limit).select(df)


def sparse_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`skew_safe_join` on non-null keys, optimised for wide rows that mostly have no match.

    Scans ``df`` twice so that only the rows that might match are shuffled.
    """
    lookup_filter = key_filter(lookup_df, keys)
    joined_df = skew_safe_join(lookup_filter.select(df), lookup_df, keys, "left")
    return joined_df.unionByName(
        lookup_filter.select(df, passing=False), allowMissingColumns=True
    )
