"""A request/response shuffle that computes a boolean flag for each record in a block from the records of all blocks.

Records are packed many per shuffle row and sent to their hash bucket, which returns one flag per record. Each sender
pre-aggregates its records, so it sends each distinct record only once. When there are too many buckets to keep the
shuffle rows well filled, records are routed through relays, each of which serves a subset of the blocks and hashes and
aggregates again. A record that occurs in all ``n`` blocks then reaches its bucket roughly ``sqrt(n)`` times.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from shutterlake.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    find_runs,
    unpack_binary,
)
from shutterlake.llm.batches import Columns, arrow_schema, map_groups, map_slices

REQUEST_SCHEMA = "sender long, bucket long, records binary"
RESPONSE_SCHEMA = "sender long, bucket long, flags binary"


class RecordAggregator:
    """Base class for local pre-aggregation of records.

    ``order`` sorts the records so that equal ones are adjacent, and ``settled`` marks those that can be flagged from
    local data alone. Later stages use the deduplicated records in ``distinct``, with their ``counts`` and their 64-bit
    ``hashes`` in ascending order.
    """

    RECORD: np.dtype
    # The dtype of a record as delivered to its bucket, which may be narrower than RECORD.
    DELIVERED: np.dtype

    order: np.ndarray
    settled: np.ndarray
    distinct: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray

    def questions(
        self, sender: pa.Scalar, num_buckets: int, record_dtype: np.dtype
    ) -> Columns:
        bucket_ids = ((self.hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
            np.int64
        )
        run_starts, counts = find_runs(bucket_ids)
        records = pack_binary(
            self.distinct.astype(record_dtype), sizes_to_offsets(counts)
        )
        return {
            "sender": pa.repeat(sender, len(run_starts)),
            "bucket": bucket_ids[run_starts],
            "records": records,
        }

    def flags(self, responses: pa.Table | None = None) -> np.ndarray:
        """Return each record's flag in input order, merging in any responses to the requests from :meth:`questions`."""
        flags = np.empty(len(self.order), bool)
        flags[self.order] = self.settled
        if responses is not None:
            flags[self.order] |= unpack_binary(
                responses.sort_by("bucket")["flags"], bool
            )[0].repeat(self.counts)
        return flags


class DuplicateHashCheck(RecordAggregator):
    """Flags hashes that occur more than once. Buckets see only the low 32 bits, so a few false positives occur."""

    RECORD, DELIVERED = np.dtype("<u8"), np.dtype("<u4")

    def __init__(self, records: np.ndarray):
        self.order = np.argsort(records)
        run_starts, self.counts = find_runs(records[self.order])
        self.distinct = self.hashes = records[self.order[run_starts]]
        self.settled = (self.counts > 1).repeat(self.counts)


class EarlierOwnerCheck(RecordAggregator):
    """Flags records whose 128-bit hash also occurs with a smaller owner ID."""

    RECORD = DELIVERED = np.dtype([("high", "<u8"), ("low", "<u8"), ("owner", "<i8")])

    def __init__(self, records: np.ndarray):
        self.order = np.lexsort([records["low"], records["high"]])
        run_starts, self.counts = find_runs(
            records["high"][self.order], records["low"][self.order]
        )
        owners = records["owner"][self.order]
        self.distinct = records[self.order[run_starts]]
        self.distinct["owner"] = np.minimum.reduceat(owners, run_starts)
        self.hashes = self.distinct["high"]
        self.settled = owners > self.distinct["owner"].repeat(self.counts)


class Requester(Protocol):
    """A deserialized block. It must contain at least one record and produce the same records every time it is read."""

    def tally(self) -> RecordAggregator: ...

    def conclude(self, flags: np.ndarray) -> Columns: ...


def exchange_flags(
    blocks_df: DataFrame,
    read_block: Callable[[pa.Scalar], Requester],
    aggregator_cls: type[RecordAggregator],
    num_buckets: int,
    max_fan_out: int,
    schema_ddl: str,
) -> DataFrame:
    """Run the exchange and return the columns in ``schema_ddl`` that each block computes from its flags.

    Each block has a unique ``sender`` and a ``payload`` for ``read_block`` to deserialize. Relays are used when
    ``num_buckets`` exceeds ``max_fan_out``.
    """
    use_relays = num_buckets > max_fan_out
    fan_out, record_dtype = (
        (math.isqrt(num_buckets - 1) + 1, aggregator_cls.RECORD)
        if use_relays
        else (num_buckets, aggregator_cls.DELIVERED)
    )

    def build_requests(block: pa.RecordBatch) -> Columns:
        return (
            read_block(block["payload"][0])
            .tally()
            .questions(block["sender"][0], fan_out, record_dtype)
        )

    def apply_responses(block: pa.Table, responses: pa.Table) -> Columns:
        requester = read_block(block["payload"][0])
        return requester.conclude(requester.tally().flags(responses))

    requests_df = map_slices(
        blocks_df, build_requests, REQUEST_SCHEMA, column="payload", size=1
    )
    responses_df = (
        _relay_requests(requests_df, aggregator_cls, fan_out)
        if use_relays
        else _process_requests(requests_df, aggregator_cls, num_buckets)
    )
    return _cogroup_responses(
        blocks_df, "sender", responses_df, apply_responses, schema_ddl, num_buckets
    )


def _process_requests(
    requests_df: DataFrame, aggregator_cls: type[RecordAggregator], num_buckets: int
) -> DataFrame:
    partitioned_df = _repartition_by_bucket(requests_df, "bucket", num_buckets)
    return map_groups(
        partitioned_df,
        ["task"],
        lambda requests: _build_response(
            requests, aggregator_cls, aggregator_cls.DELIVERED
        ),
        RESPONSE_SCHEMA,
    )


def _repartition_by_bucket(
    df: DataFrame, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Give each bucket its own partition. The bucket count scales with the input bytes, so task size stays bounded."""
    return df.withColumn("task", col(bucket_col).cast("int")).repartitionById(
        max(num_buckets, 1), "task"
    )


def _relay_requests(
    requests_df: DataFrame, aggregator_cls: type[RecordAggregator], fan_out: int
) -> DataFrame:
    def forward_requests(requests: pa.Table) -> Columns:
        return aggregator_cls(
            unpack_binary(requests["records"], aggregator_cls.RECORD)[0]
        ).questions(requests["relay"][0], fan_out**2, aggregator_cls.DELIVERED)

    def forward_responses(requests: pa.Table, responses: pa.Table) -> Columns:
        return _build_response(
            requests, aggregator_cls, aggregator_cls.RECORD, responses
        )

    routed_df = requests_df.withColumn(
        "relay", col("bucket") * fan_out + pmod(xxhash64("sender"), fan_out)
    )
    forwarded_df = map_groups(
        _repartition_by_bucket(routed_df, "relay", fan_out**2),
        ["task"],
        forward_requests,
        REQUEST_SCHEMA,
    )
    return _cogroup_responses(
        routed_df,
        "relay",
        _process_requests(forwarded_df, aggregator_cls, fan_out**2),
        forward_responses,
        RESPONSE_SCHEMA,
        fan_out**2,
    )


def _build_response(
    requests: pa.Table,
    aggregator_cls: type[RecordAggregator],
    record_dtype: np.dtype,
    responses: pa.Table | None = None,
) -> Columns:
    records, offsets = unpack_binary(requests["records"], record_dtype)
    return {
        "sender": requests["sender"],
        "bucket": requests["bucket"],
        "flags": pack_binary(aggregator_cls(records).flags(responses), offsets),
    }


def _cogroup_responses(
    senders_df: DataFrame,
    key: str,
    responses_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema_ddl: str,
    num_buckets: int,
) -> DataFrame:
    # Senders are hash-partitioned, so use extra partitions to keep any one task from getting more than a few.
    schema = arrow_schema(schema_ddl)
    num_partitions = 2 * num_buckets + 1
    cogrouped = (
        senders_df.repartition(num_partitions, key)
        .groupBy(key)
        .cogroup(responses_df.repartition(num_partitions, "sender").groupBy("sender"))
    )
    return cogrouped.applyInArrow(
        lambda sender_rows, responses: pa.table(func(sender_rows, responses), schema),
        schema_ddl,
    )
