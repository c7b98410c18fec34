"""Sessionization: group each key's events into sessions separated by more than a maximum inactivity gap.

Events in the same gap-length time slot always belong to the same session, so they are pre-aggregated per slot.
A key's window partition then holds at most one row per slot, regardless of how many events it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, unix_micros

from shutterlake.functions.dates import floor_timestamp


def summarise_slots(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, *aggs: Column
) -> DataFrame:
    """Aggregate events to one row per key and ``slot``, with ``started``, ``ended`` and ``aggs``.

    Also supports streaming DataFrames. ``gap`` must be at least one second.
    """
    slot = floor_timestamp(time_col, int(gap.total_seconds())).alias("slot")
    return df.groupBy(*keys, slot).agg(
        F.min(time_col).alias("started"), F.max(time_col).alias("ended"), *aggs
    )


def time_span_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the overall ``started`` and ``ended`` of a group of summarised slots."""
    return F.min("started").alias("started"), F.max("ended").alias("ended")


def assign_session_numbers(
    slots_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a per-key ``session`` number to summarised slots."""
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    idle_micros = unix_micros("started") - unix_micros(lag("ended").over(slot_window))
    flagged_df = slots_df.withColumn(
        "_opens", idle_micros > gap // timedelta(microseconds=1)
    )
    return flagged_df.withColumn("session", count_if("_opens").over(slot_window)).drop(
        "_opens"
    )
