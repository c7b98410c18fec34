"""Run-length encoding of ordered rows, without sending all rows for a key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from shutterlake.sources.folders import checkpoint


def collapse_runs(
    df: DataFrame, key: str, time_col: str, tiebreaker: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run, using null-safe equality.

    Rows are ordered by ``time_col``, then ``tiebreaker``. The result contains the key, ``run`` (1-based), the structs
    ``value`` and ``previous_value``, ``rows``, ``started``, ``ended`` and ``next_started``.

    The input is range-partitioned into evenly sized slices, so a hot key spans many slices. Runs are detected
    within each slice, then merged across slice boundaries using one summary row per key and slice.
    """
    df = df.select(key, time_col, tiebreaker, struct(*value_cols).alias("value"))
    # Range bounds are sampled, so checkpoint to keep the slices stable when they are read twice.
    sliced_df = checkpoint(
        df.repartitionByRange(key, time_col, tiebreaker).withColumn(
            "slice", spark_partition_id()
        )
    )
    partial_runs_df = _find_runs_per_slice(sliced_df, key, time_col, tiebreaker)
    joined_df = partial_runs_df.join(
        _compute_slice_boundaries(partial_runs_df, key), [key, "slice"]
    )
    return joined_df.groupBy(
        key, (col("runs_before") + col("piece")).cast("int").alias("run")
    ).agg(
        any_value("value").alias("value"),
        min_by(coalesce("previous_value", "value_before"), "slice").alias(
            "previous_value"
        ),
        F.sum("rows").alias("rows"),
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        max_by(coalesce("next_started", "started_after"), "slice").alias(
            "next_started"
        ),
    )


def _find_runs_per_slice(
    sliced_df: DataFrame, key: str, time_col: str, tiebreaker: str
) -> DataFrame:
    """Return the runs within each slice, numbered from 1, with the previous run's value and next run's start."""
    row_window = Window.partitionBy(key, "slice").orderBy(time_col, tiebreaker)
    run_window = Window.partitionBy(key, "slice").orderBy("piece")
    value_changed = ~col("value").eqNullSafe(lag("value").over(row_window))
    partial_runs_df = (
        sliced_df.withColumn("changed", value_changed)
        .withColumn("piece", count_if("changed").over(row_window))
        .groupBy(key, "slice", "piece", "value")
        .agg(
            count("*").alias("rows"),
            F.min(time_col).alias("started"),
            F.max(time_col).alias("ended"),
        )
    )
    return partial_runs_df.withColumns(
        {
            "previous_value": lag("value").over(run_window),
            "next_started": lead("started").over(run_window),
        }
    )


def _compute_slice_boundaries(partial_runs_df: DataFrame, key: str) -> DataFrame:
    """Return the run number offset, previous slice's last value and next slice's start for each key and slice."""
    slice_window = Window.partitionBy(key).orderBy("slice")
    slices_df = (
        partial_runs_df.groupBy(key, "slice")
        .agg(
            F.max("piece").alias("pieces"),
            F.min("started").alias("started"),
            min_by("value", "piece").alias("first_value"),
            max_by("value", "piece").alias("last_value"),
        )
        .withColumn("value_before", lag("last_value").over(slice_window))
    )
    new_run_count = col("pieces") - col("first_value").eqNullSafe(
        col("value_before")
    ).cast("int")
    return slices_df.select(
        key,
        "slice",
        "value_before",
        lead("started").over(slice_window).alias("started_after"),
        (F.sum(new_run_count).over(slice_window) - col("pieces")).alias("runs_before"),
    )
