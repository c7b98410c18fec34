"""Surrogate key generation without a central sequence.

Rows are assigned to buckets and numbered within each bucket in parallel. Unlike a hash of the natural key, the ids
cannot collide, and unlike ``monotonically_increasing_id``, they are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from shutterlake.sources.folders import materialize

# The minimum and maximum id in use; both are None if there are no ids.
IdRange = tuple[int | None, int | None]

NUM_ID_BUCKETS = 1 << 16
# Contiguous numbering collects every bucket's row count to the driver, so it uses fewer buckets.
NUM_COUNTED_BUCKETS = 1 << 10
MAX_ID = (1 << 63) - 1


def unique_row_id(natural_key: Sequence[str]) -> Column:
    """Generate a unique non-negative id per row in one pass, with gaps. ``natural_key`` must be unique."""
    bucket = pmod(xxhash64(*natural_key), NUM_ID_BUCKETS)
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*natural_key))
    return (row_number.cast("long") - 1) * NUM_ID_BUCKETS + bucket


def with_fresh_ids(
    df: DataFrame,
    natural_key: Sequence[str],
    id_range: IdRange,
    new: Column | None = None,
) -> DataFrame:
    """Materialize ``df`` and assign an ``id`` outside ``id_range`` to the rows matching ``new`` (default: all rows).

    Those rows must be unique on ``natural_key``. The ids are contiguous and deterministic across retries.
    """
    bucket = pmod(xxhash64(*natural_key), NUM_COUNTED_BUCKETS)
    numbered_df, count = _assign_row_numbers(
        df, bucket, natural_key, lit(True) if new is None else new
    )
    return numbered_df.withColumn(
        "id", col("_number") + find_free_id_start(id_range, count)
    ).drop("_number")


def with_sequential_ids(df: DataFrame, sort_col: str, id_col: str) -> DataFrame:
    """Materialize ``df`` and add ``id_col``, numbered from 1 by ascending ``sort_col``, which must be unique."""
    numbered_df, _ = _assign_row_numbers(
        df.repartitionByRange(sort_col), spark_partition_id(), [sort_col], lit(True)
    )
    return numbered_df.withColumn(id_col, col("_number") + 1).drop("_number")


def find_free_id_start(id_range: IdRange, count: int) -> int:
    """Return the first of ``count`` free ids: just above ``id_range``, or just below it on 64-bit overflow."""
    min_used_id, max_used_id = id_range
    if max_used_id is None or not count:
        return 1
    if max_used_id + count <= MAX_ID:
        return max_used_id + 1
    if min_used_id - count >= -MAX_ID - 1:
        return min_used_id - count
    raise OverflowError("The stored ids leave no free range at either end of 64 bits.")


def _assign_row_numbers(
    df: DataFrame, bucket: Column, order_by: Sequence[str], include: Column
) -> tuple[DataFrame, int]:
    """Number the rows matching ``include`` from 0 in bucket order; return the DataFrame and the number of matches."""
    row_number = F.row_number().over(
        Window.partitionBy("_lane", "_counts").orderBy(*order_by)
    )
    bucketed_df = df.withColumns({"_lane": bucket.cast("int"), "_counts": include})
    ranked_df = materialize(
        bucketed_df.withColumn("_place", when(col("_counts"), row_number - 1)).drop(
            "_counts"
        )
    )

    bucket_sizes = dict(ranked_df.groupBy("_lane").agg(F.count("_place")).collect())
    offsets = list(
        accumulate(
            (bucket_sizes.get(i, 0) for i in range(max(bucket_sizes, default=0) + 1)),
            initial=0,
        )
    )
    bucket_offset = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        col("_lane")
    ]
    return (
        ranked_df.withColumn("_number", bucket_offset + col("_place")).drop(
            "_lane", "_place"
        ),
        offsets[-1],
    )
