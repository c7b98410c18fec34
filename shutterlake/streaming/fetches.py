"""Streaming jobs that monitor a running crawl from its fetch events.

Both jobs deduplicate and aggregate in Spark's state store and write only the groups updated by each micro-batch.
They set no watermark, since duplicates can arrive days late. State therefore grows by one id per fetch, which is why
:func:`shutterlake.session.build_session` uses the RocksDB state store on a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    max_by,
    octet_length,
    struct,
)

from shutterlake.extract.pages import deduplicate_fetches
from shutterlake.functions.dates import SECONDS_PER_HOUR, floor_timestamp
from shutterlake.functions.urls import host
from shutterlake.operators.sessions import (
    assign_session_numbers,
    summarise_slots,
    time_span_aggregates,
)
from shutterlake.reports.facts import total_bytes
from shutterlake.sources.schemas import FETCH_ORDER, TIMESTAMP, LONG, STRING, columns
from shutterlake.sources.table import Table
from shutterlake.streaming.job import StreamJob

HOURLY_STATS_SCHEMA = columns(
    host=STRING,
    hour_start=TIMESTAMP,
    **dict.fromkeys(
        [
            "fetches",
            "failures",
            "not_found",
            "server_errors",
            "no_answer",
            "html_bytes",
        ],
        LONG,
    ),
)
SLOTS_SCHEMA = columns(
    host=STRING,
    slot=TIMESTAMP,
    started=TIMESTAMP,
    ended=TIMESTAMP,
    fetches=LONG,
    failures=LONG,
    last_url=STRING,
)


def _deduplicate_fetches(pages_df: DataFrame) -> DataFrame:
    """Deduplicate fetches, replacing the HTML with its byte length before the shuffle."""
    derived_columns = host("url").alias("host"), octet_length("html").alias(
        "html_bytes"
    )
    fetches_df = pages_df.select(*FETCH_ORDER, "url", "http_status", *derived_columns)

    # Streaming deduplication has no map-side step, so deduplicate each Arrow batch first to limit skew from hot keys.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["fetch_id"], return_index=True)[1])

    return deduplicate_fetches(
        fetches_df.mapInArrow(deduplicate_batches, fetches_df.schema)
    )


class FetchHealth(StreamJob):
    """Aggregate fetch counts, failures and HTML bytes per host and UTC hour."""

    output_mode = "update"

    def __init__(self, folder: str, spark: SparkSession):
        super().__init__(folder)
        self.hours = Table(
            spark,
            f"{folder}/fetch_health",
            HOURLY_STATS_SCHEMA,
            key=["host", "hour_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status = col("http_status")
        hour_start = floor_timestamp("fetched_at", SECONDS_PER_HOUR).alias("hour_start")
        return (
            _deduplicate_fetches(stream_df)
            .groupBy("host", hour_start)
            .agg(
                count("*").alias("fetches"),
                count_if(isnull("html_bytes")).alias("failures"),
                count_if(status == 404).alias("not_found"),
                count_if(status.between(500, 599)).alias("server_errors"),
                count_if(status.isNull()).alias("no_answer"),
                total_bytes("html_bytes").alias("html_bytes"),
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.hours.add(batch_df, label)

    def result(self) -> DataFrame:
        return self.hours.read()


class CrawlRuns(StreamJob):
    """Sessionize each host's fetches into crawl runs, split by periods of inactivity longer than ``gap``.

    The stream aggregates into fixed time slots, which are merged into runs at read time. A late fetch that bridges
    two runs therefore only upserts a slot, and no retraction is needed.
    """

    output_mode = "update"

    def __init__(
        self, folder: str, spark: SparkSession, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(folder)
        self.gap = gap
        self.slots = Table(
            spark, f"{folder}/crawl_slots", SLOTS_SCHEMA, key=["host", "slot"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return summarise_slots(
            _deduplicate_fetches(stream_df),
            ["host"],
            "fetched_at",
            self.gap,
            count("*").alias("fetches"),
            count_if(isnull("html_bytes")).alias("failures"),
            max_by("url", struct(*FETCH_ORDER)).alias("last_url"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.slots.add(batch_df, label)

    def result(self) -> DataFrame:
        runs = assign_session_numbers(self.slots.read(), ["host"], self.gap).groupBy(
            "host", "session"
        )
        return runs.agg(
            *time_span_aggregates(),
            F.sum("fetches").alias("fetches"),
            F.sum("failures").alias("failures"),
            max_by("last_url", "slot").alias("last_url"),
        ).drop("session")
