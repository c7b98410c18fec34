"""Compute ordered running totals without shuffling an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shutterlake.llm.corpus import write_working_table
from shutterlake.operators.joins import skew_safe_join


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each group's ``total`` weight and the cumulative weight ``before`` each row (its rank, if weights are 1).

    Rows are range-partitioned into similarly sized partitions, so a hot group spans several. Each partition is summed
    independently, then shifted by a per-group, per-partition offset. Ties in ``order_by`` are broken arbitrarily.
    """
    # Range boundaries are sampled, so materialize the partition ids before they are used twice.
    partitioned_df = write_working_table(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(*keys, "slice")
        .agg(F.sum(weight).alias("weight"))
        .select(
            *keys,
            "slice",
            (F.sum("weight").over(group_window.orderBy("slice")) - col("weight")).alias(
                "before"
            ),
            F.sum("weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_weight = col("before") + F.sum(weight).over(running_window) - weight
    return (
        skew_safe_join(partitioned_df, offsets_df, [*keys, "slice"])
        .withColumn("before", preceding_weight)
        .drop("slice")
    )
